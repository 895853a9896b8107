"""The seven film-rental reports.

Every report is a function of DataFrames.  Thresholds and labels are parameters with the
business's usual values as defaults.  Ties are broken explicitly so results are
deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomreel.functions.patterns import CITY_GROUPS, any_city_group, city_group_match
from roomreel.functions.temporal import hours_2dp
from roomreel.operators.ranking import top_dense_ranks, top_k, top_rows_per_group
from roomreel.plans.rental_paths import (city_category_hours, film_category_names,
                                         paid_per_film, rentals_per_film)
from roomreel.schemas import TOTAL


def films_per_category(category: DataFrame, film_category: DataFrame) -> DataFrame:
    """Films per category name, most first; namesake categories merge, empty ones drop."""
    per_id = film_category.groupBy("category_id").agg(F.count("film_id").alias("n"))
    return (per_id.join(category.select("category_id", "name"), "category_id")
            .groupBy(F.col("name").alias("category_name"))
            .agg(F.sum("n").cast("bigint").alias("movie_count"))
            .orderBy(F.desc("movie_count"), F.asc_nulls_last("category_name")))


def most_rented_actors(actor: DataFrame, film_actor: DataFrame, inventory: DataFrame,
                       rental: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` actors whose films were rented most; a rental counts once per cast member."""
    per_actor = (rentals_per_film(rental, inventory)
                 .join(film_actor.select("actor_id", "film_id"), "film_id")
                 .groupBy("actor_id").agg(F.sum("rentals").cast("bigint").alias("rental_count")))
    named = per_actor.join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
    return top_k(named.select("actor_id", "first_name", "last_name", "rental_count"),
                 [F.desc("rental_count"), F.asc("actor_id")], k)


def revenue_per_category_name(category: DataFrame, film_category: DataFrame,
                              inventory: DataFrame, rental: DataFrame,
                              payment: DataFrame) -> DataFrame:
    """(category_name, total_spent): payments credited in full to each category of the film."""
    return (paid_per_film(payment, rental, inventory)
            .join(film_category_names(film_category, category), "film_id")
            .groupBy("category_name")
            .agg(F.sum("amount").cast(TOTAL).alias("total_spent")))


def top_revenue_category(category: DataFrame, film_category: DataFrame, inventory: DataFrame,
                         rental: DataFrame, payment: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` category names with the largest payment totals."""
    totals = revenue_per_category_name(category, film_category, inventory, rental, payment)
    return top_k(totals, [F.desc_nulls_first("total_spent"),
                          F.asc_nulls_last("category_name")], k)


def films_not_in_inventory(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Titles of films with no inventory copy; films sharing a title each give a row."""
    stocked = inventory.select("film_id").distinct()
    return film.join(stocked, "film_id", "left_anti").select("title")


def top_actors_in_category(actor: DataFrame, film_actor: DataFrame, film_category: DataFrame,
                           category: DataFrame, name: str = "Children",
                           n: int = 3) -> DataFrame:
    """Actors holding one of the ``n`` highest film counts in the categories named ``name``.

    A film listed under two matching categories counts twice, as the joined pairs do.
    """
    matching = category.where(F.col("name") == F.lit(name)).select("category_id")
    per_film = (film_category.join(matching, "category_id")
                .groupBy("film_id").agg(F.count(F.lit(1)).alias("pairs")))
    per_actor = (film_actor.select("actor_id", "film_id").join(per_film, "film_id")
                 .groupBy("actor_id").agg(F.sum("pairs").cast("bigint").alias("movie_count")))
    named = per_actor.join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
    return top_dense_ranks(named, "movie_count", n).select(
        "first_name", "last_name", "movie_count")


def customer_activity_by_city(city: DataFrame, address: DataFrame,
                              customer: DataFrame) -> DataFrame:
    """Active (flag 1) and inactive (flag 0) customers per city id, most inactive first."""
    per_address = customer.groupBy("address_id").agg(
        F.count_if(F.col("active") == 1).alias("active_customers"),
        F.count_if(F.col("active") == 0).alias("inactive_customers"))
    per_city = (per_address.join(address.select("address_id", "city_id"), "address_id")
                .groupBy("city_id")
                .agg(F.sum("active_customers").cast("bigint").alias("active_customers"),
                     F.sum("inactive_customers").cast("bigint").alias("inactive_customers")))
    return (per_city.join(city.select("city_id", "city"), "city_id")
            .orderBy(F.desc("inactive_customers"), F.asc("city_id"))
            .select("city", "active_customers", "inactive_customers"))


def city_category_winners(hours: DataFrame) -> DataFrame:
    """Per city id, the category name with the largest exact hour total (ties by name)."""
    return top_rows_per_group(hours, ["city_id"],
                              [F.desc("micros"), F.asc_nulls_last("category_name")], 1)


def top_category_by_city_hours(city: DataFrame, address: DataFrame, customer: DataFrame,
                               rental: DataFrame, inventory: DataFrame,
                               film_category: DataFrame, category: DataFrame) -> DataFrame:
    """For cities starting with 'A' or holding '-', the category with the most rental hours.

    Cities are filtered before the joins, since the city id decides the label.  A city in
    both groups gives one row per group.
    """
    qualifying = city.where(any_city_group(F.col("city")))
    winners = city_category_winners(city_category_hours(
        qualifying, address, customer, rental, inventory, film_category, category))
    winners = winners.select("city", "category_name",
                             hours_2dp(F.col("micros")).alias("total_hours"))
    parts = [winners.where(city_group_match(label, F.col("city")))
             .select(F.lit(label).alias("city_group"), "city", "category_name", "total_hours")
             for label in CITY_GROUPS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
