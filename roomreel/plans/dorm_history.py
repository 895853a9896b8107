"""Every version of the dorm's records, with the period in which it was valid.

A load never changes a stored record.  Later accepted files may still carry other values for it;
the history applies them in the order of the runs, so that records can be read as of any date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomreel.functions.temporal import as_of_column

VALUES = ("name", "birthday", "room", "sex")


def record_history(elements: DataFrame, runs: DataFrame) -> DataFrame:
    """(kind, id, name, birthday, room, sex, valid_from, valid_to): the longest periods in which a
    stored room or student kept its values; ``valid_to`` is exclusive, and null for the last one.

    ``elements`` are parsed elements and ``runs`` the run log.  Only accepted runs count.  Within a
    run the lowest position decides, between runs of one instant the last run.
    """
    accepted = runs.where("accepted").select("run_id", F.col("run_at").alias("valid_from"))
    given = (elements.join(accepted, "run_id").groupBy("kind", "id", "valid_from").agg(
        F.min_by(F.struct(*VALUES), F.struct(-F.col("run_id"), F.col("pos"))).alias("values")))
    by_time = Window.partitionBy("kind", "id").orderBy("valid_from")
    earlier = F.lag(F.struct("values")).over(by_time)
    versions = given.withColumn("earlier", earlier).where(
        F.col("earlier").isNull() | ~F.col("earlier.values").eqNullSafe(F.col("values")))
    return versions.select("kind", "id", "values.*", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"))


def records_as_of(history: DataFrame, instant) -> DataFrame:
    """(kind, id, name, birthday, room, sex): all rooms and students as they read at ``instant``."""
    at = as_of_column(instant)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(
        "kind", "id", *VALUES)
