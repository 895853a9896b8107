"""Actor co-appearance reports over film_actor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomreel.operators.graph import bfs_levels, min_label_components, shared_group_pairs
from roomreel.session import Staging


def actor_costar_pairs(film_actor: DataFrame, min_shared: int = 3) -> DataFrame:
    """(actor_a, actor_b, shared_films) for actor pairs sharing at least ``min_shared`` films."""
    cast = film_actor.select("actor_id", "film_id").distinct()
    return shared_group_pairs(cast, "actor_id", "film_id", min_shared).select(
        F.col("a").alias("actor_a"), F.col("b").alias("actor_b"),
        F.col("shared").cast("bigint").alias("shared_films"))


def actor_separation(spark: SparkSession, film_actor: DataFrame, source: int = 1) -> DataFrame:
    """(actor_id, degree): links on the shortest chain of shared films from ``source``."""
    levels = bfs_levels(spark, film_actor, "actor_id", "film_id", source)
    return levels.select(F.col("node").alias("actor_id"), F.col("degree").cast("int").alias("degree"))


def actor_costar_components(spark: SparkSession, actor: DataFrame,
                            film_actor: DataFrame) -> DataFrame:
    """(actor_id, component): the smallest actor id connected through shared films; actors
    without films are their own component."""
    comps = min_label_components(spark, film_actor, "actor_id", "film_id")
    return (actor.select("actor_id")
            .join(comps.select(F.col("node").alias("actor_id"), "component"), "actor_id", "left")
            .select("actor_id", F.coalesce("component", "actor_id").cast("bigint").alias("component")))


ACTOR_COSTAR_PAIRS_SQL = """
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, CAST(COUNT(DISTINCT a.film_id) AS BIGINT) AS shared_films
FROM film_actor a JOIN film_actor b ON a.film_id = b.film_id AND a.actor_id < b.actor_id
GROUP BY 1, 2 HAVING COUNT(DISTINCT a.film_id) >= 3
"""


def actor_centrality(spark: SparkSession, actor: DataFrame, film_actor: DataFrame, damping: float = 0.85,
                     precision: float = 0.0005) -> DataFrame:
    """(actor_id, centrality): how central each actor is among co-stars, 1 on average.

    Everyone starts with ``1 - damping`` and passes ``damping`` of their centrality on, split among
    co-stars by the number of shared films; actors without co-stars split theirs among all.  What
    actors pass on is added up per film, so co-star pairs are never listed.  Rounds go on until
    every value is surely within ``precision`` of the exact one.  No round broadcasts a table:
    over all rounds that would send many times their size through the driver.
    """
    staging = Staging(spark, "centrality")
    cast = film_actor.select("actor_id", "film_id").distinct().join(actor.hint("merge"), "actor_id", "left_semi")
    sizes = cast.groupBy("film_id").agg((F.count(F.lit(1)) - 1).alias("others")).where("others > 0")
    links = staging.table(cast.join(sizes.hint("merge"), "film_id"), "links").hint("merge")
    linked = staging.table(links.groupBy("actor_id").agg(
        F.sum("others").alias("strength"), F.count(F.lit(1)).alias("films")), "linked")
    everyone = actor.count()
    # Actors without co-stars all have this value; what they pass on is the same in every round.
    alone = (1 - damping) / (1 - damping * (everyone - linked.count()) / max(everyone, 1))

    now = linked.withColumn("centrality", F.lit(1.0))
    while True:
        before = now
        for _ in range(3):
            share = now.select("actor_id", (F.col("centrality") / F.col("strength")).alias("share"))
            films = links.join(share, "actor_id").groupBy("film_id").agg(F.sum("share").alias("passed"))
            received = links.join(films, "film_id").groupBy("actor_id").agg(F.sum("passed").alias("received"))
            own = F.col("films") * F.col("centrality") / F.col("strength")
            now = now.join(received.hint("merge"), "actor_id").select(
                "actor_id", "strength", "films", (alone + damping * (F.col("received") - own)).alias("centrality"))
        now = staging.table(now, "round")
        # Changes for an actor's strength shrink by ``damping`` a round at least.
        moved = now.join(before.select("actor_id", F.col("centrality").alias("old")).hint("merge"), "actor_id").agg(
            F.max(F.abs(F.col("centrality") - F.col("old")) / F.col("strength")).alias("most"),
            F.min(F.col("centrality") / F.col("strength")).alias("least")).first()
        if moved.most is None or moved.most * damping**3 / (1 - damping**3) <= precision * moved.least:
            break
    return actor.select("actor_id").join(now, "actor_id", "left").select(
        "actor_id", F.coalesce("centrality", F.lit(alone)).alias("centrality"))
