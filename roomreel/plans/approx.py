"""Approximate distinct counts and quantiles with mergeable sketches.

Distinct renters are counted with HyperLogLog sketches built per inventory copy, merged
per film, and only then estimated: the sketch is a few kilobytes whatever the number of
rentals, so no (copy, customer) pairs are ever shuffled.  Sketch sizes follow the accuracy
each report needs (the relative standard error of an HLL sketch with 2^k slots is about
1.04 / sqrt(2^k)).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomreel.functions.temporal import elapsed_micros, hours_double
from roomreel.plans.rental_paths import film_category_names


def sketch_size_for(max_relative_error: float, sigmas: float = 5.0) -> int:
    """log2 of the HLL slots whose standard error keeps ``sigmas`` deviations within
    ``max_relative_error`` (bounded to the supported 4..21)."""
    slots = (1.04 * sigmas / max_relative_error) ** 2
    return max(4, min(21, math.ceil(math.log2(slots))))


def distinct_renters_per_film(rental: DataFrame, inventory: DataFrame,
                              max_relative_error: float = 0.05) -> DataFrame:
    """(film_id, renters_estimate): estimated distinct customers among each film's rentals."""
    k = sketch_size_for(max_relative_error)
    per_copy = rental.groupBy("inventory_id").agg(
        F.hll_sketch_agg("customer_id", k).alias("sketch"))
    per_film = (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("film_id").agg(F.hll_union_agg("sketch").alias("sketch")))
    return per_film.select("film_id",
                           F.hll_sketch_estimate("sketch").cast("double").alias("renters_estimate"))


def daily_distinct_customers(rental: DataFrame, max_relative_error: float = 0.02) -> DataFrame:
    """(day, customers_estimate): estimated distinct customers renting on each day."""
    k = sketch_size_for(max_relative_error)
    return (rental.groupBy(F.col("rental_date").cast("date").alias("day"))
            .agg(F.hll_sketch_agg("customer_id", k).alias("sketch"))
            .select("day", F.hll_sketch_estimate("sketch").cast("double")
                    .alias("customers_estimate")))


def rental_hours_quantiles(rental: DataFrame, inventory: DataFrame, film_category: DataFrame,
                           category: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """(category_name, p50_hours, p90_hours) over returned rentals credited to every
    category of the film; ``accuracy`` bounds the rank error to 1/accuracy of the group."""
    returned = (rental.where(F.col("return_date").isNotNull())
                .select("inventory_id", hours_double(elapsed_micros(
                    F.col("rental_date"), F.col("return_date"))).alias("hours")))
    credited = (returned.join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .join(film_category_names(film_category, category), "film_id"))
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return (credited.groupBy("category_name").agg(q.alias("q"))
            .select("category_name", F.col("q")[0].alias("p50_hours"),
                    F.col("q")[1].alias("p90_hours")))
