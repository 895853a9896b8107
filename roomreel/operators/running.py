"""Distributed running totals over an ordered key.

A running sum over one ordered partition puts all of a group's rows in one task.  Here the
order is cut into time buckets: bucket totals are summed in order (a table of only
buckets-per-group rows), and each bucket's rows take a running sum within the bucket plus
the offset of the buckets before it.  Only the per-bucket table is ever ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, group: str, order: str, delta: str,
                  bucket_unit: str = "hour") -> DataFrame:
    """``df`` with ``level``: the running sum of ``delta`` over ``order`` within ``group``,
    counting all rows at or before each row's position (``order`` values must be unique per
    group, e.g. pre-aggregated per instant)."""
    b = df.withColumn("_bucket", F.date_trunc(bucket_unit, F.col(order)))
    totals = b.groupBy(group, "_bucket").agg(F.sum(delta).alias("_bucket_total"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, "_bucket",
                            F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, "_bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (b.withColumn("_inside", F.sum(delta).over(inside))
            .join(offsets, [group, "_bucket"])
            .withColumn("level", F.col("_offset") + F.col("_inside"))
            .drop("_bucket", "_inside", "_offset"))


def running_peak(df: DataFrame, group: str, order: str, delta: str) -> DataFrame:
    """(group, peak, first_reached): the highest running level of each group and the first
    ``order`` value at which it is reached; groups whose level never exceeds 0 drop out."""
    levels = running_total(df, group, order, delta)
    # The row with the highest level and, among those, the earliest position.
    first = F.min_by(F.col(order), F.struct((-F.col("level")).alias("l"), F.col(order).alias("o")))
    return (levels.groupBy(group).agg(F.max("level").alias("peak"), first.alias("first_reached"))
            .where(F.col("peak") > 0))
