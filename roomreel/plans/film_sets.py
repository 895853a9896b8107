"""Sets of films, of any size, that the same customers rent.

A set counts if enough customers rented all of it, both in number and as a share of those who
rented its most popular film.  Whatever holds for a set holds for every smaller set in it, so
sets grow film by film: two sets that differ in their last film are joined into a larger one for
every customer who rented both, and it is kept if these are enough.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomreel.plans.recommendations import films_rented
from roomreel.session import Staging

# films_rented_together as DuckDB SQL, for sets of two films.
FILM_PAIRS_RENTED_TOGETHER_SQL = """
WITH rented AS (
    SELECT DISTINCT customer_id, film_id FROM rental JOIN inventory USING (inventory_id)
    WHERE customer_id IS NOT NULL AND film_id IS NOT NULL),
popular AS (SELECT film_id, COUNT(*) AS customers FROM rented GROUP BY film_id)
SELECT [a.film_id, b.film_id] AS films, COUNT(*) AS renters,
       COUNT(*) / GREATEST(ANY_VALUE(p.customers), ANY_VALUE(q.customers)) AS share
FROM rented a JOIN rented b ON a.customer_id = b.customer_id AND a.film_id < b.film_id
JOIN popular p ON p.film_id = a.film_id JOIN popular q ON q.film_id = b.film_id
GROUP BY a.film_id, b.film_id
HAVING COUNT(*) >= 10 AND COUNT(*) / GREATEST(ANY_VALUE(p.customers), ANY_VALUE(q.customers)) >= 0.2
"""


def _pairs_worth_counting(rented: DataFrame, popular: DataFrame, min_customers: int, min_share: float) -> DataFrame:
    """(a, b, top) film pairs that may have enough common customers; ``top`` are those of ``b``, the
    more popular film.

    Two films with ``min_customers`` common ones still share one when each leaves out one fewer of
    its customers, if all films leave out the busiest first.  So a customer who rented nearly
    everything doesn't turn into a pair of every two films.  As the order is the same for all films,
    the common customers missed are all among those that one of the two films left out.
    """
    left_out = min_customers - 1
    busy = rented.groupBy("customer_id").agg(F.count(F.lit(1)).alias("busy"))
    busiest_first = Window.partitionBy("film_id").orderBy(F.desc("busy"), "customer_id")
    skipped = (rented.join(busy, "customer_id").withColumn("place", F.row_number().over(busiest_first))
               .where(F.col("place") <= left_out).select("film_id", "customer_id"))
    rest = rented.join(skipped, ["film_id", "customer_id"], "left_anti").join(popular, "film_id")
    a = rest.select("customer_id", F.col("film_id").alias("a"), F.col("customers").alias("n_a"))
    b = rest.select("customer_id", F.col("film_id").alias("b"), F.col("customers").alias("n_b"))
    less_popular = F.struct("n_a", "a") < F.struct("n_b", "b")
    return (a.join(b, "customer_id").where(less_popular & (F.col("n_a") / F.col("n_b") >= min_share))
            .groupBy("a", "b", F.col("n_b").alias("top")).agg(F.count(F.lit(1)).alias("common"))
            .where((F.col("common") + left_out) / F.col("top") >= min_share)
            .select("a", "b", "top"))


def films_rented_together(spark: SparkSession, rental: DataFrame, inventory: DataFrame,
                          min_customers: int = 10, min_share: float = 0.2) -> DataFrame:
    """(films, renters, share) for every set of two or more films that at least ``min_customers``
    customers rented as a whole, and ``min_share`` of those who rented its most popular film.

    Repeated rentals count once; rentals without a customer or of unknown copies don't count.
    """
    staging = Staging(spark, "film-sets")
    all_rented = films_rented(rental, inventory).select("customer_id", "film_id").dropna()
    rented = staging.table(all_rented, "rented")
    popular = staging.table(rented.groupBy("film_id").agg(F.count(F.lit(1)).alias("customers"))
                            .where(F.col("customers") >= min_customers), "popular")
    rented = staging.table(rented.join(popular.select("film_id"), "film_id", "left_semi"), "rented-popular")
    pairs = staging.table(_pairs_worth_counting(rented, popular, min_customers, min_share), "pairs")
    # Each set that may be large enough, with every customer who rented all of it.
    grown = (pairs.join(rented.withColumnRenamed("film_id", "a"), "a")
             .join(rented.withColumnRenamed("film_id", "b"), ["b", "customer_id"], "left_semi")
             .select(F.sort_array(F.array("a", "b")).alias("films"), "customer_id", "top"))
    found = [spark.createDataFrame([], "films array<bigint>, renters bigint, top bigint")]
    while True:
        grown = staging.table(grown, "renters")
        sets = staging.table(grown.groupBy("films", "top").agg(F.count(F.lit(1)).alias("renters")).where(
            (F.col("renters") >= min_customers) & (F.col("renters") / F.col("top") >= min_share))
            .select("films", "renters", "top"), "sets")
        if sets.isEmpty():
            break
        found.append(sets)
        renters = grown.join(sets, "films", "left_semi").select(
            "customer_id", F.expr("slice(films, 1, size(films) - 1)").alias("start"),
            F.element_at("films", -1).alias("last"), "top")
        grown = (renters.alias("a").join(renters.alias("b"), ["customer_id", "start"])
                 .where(F.col("a.last") < F.col("b.last"))
                 .select(F.concat("start", F.array("a.last", "b.last")).alias("films"), "customer_id",
                         F.greatest("a.top", "b.top").alias("top")))
    return reduce(DataFrame.unionByName, found).select(
        "films", "renters", (F.col("renters") / F.col("top")).alias("share"))
