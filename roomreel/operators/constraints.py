"""Key and reference checks over whole tables.

Parquet tables declare no keys, so the values of every key are counted first.  These counts tell
both which keys are repeated and which references lead nowhere.  Only the failing values are then
looked up in a table's rows, in one pass for all of its checks; whole rows needn't be shuffled
for that as long as these values are few.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeyCheck:
    """A row fails if its ``keys`` are among ``values``, (key_1, key_2) without repeats or nulls."""
    name: str
    keys: Sequence[str]
    values: DataFrame


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(key_1, key_2, copies): rows that hold each value of one or two whole-number columns, nulls left out."""
    named = [F.col(k).cast("bigint").alias(f"key_{i}") for i, k in enumerate(keys, 1)]
    counts = df.select(*named).dropna().groupBy([f"key_{i}" for i in range(1, len(keys) + 1)]).agg(
        F.count(F.lit(1)).alias("copies"))
    return counts.select("key_1", "key_2" if len(keys) > 1 else F.lit(None).cast("bigint").alias("key_2"), "copies")


def repeated_values(counts: DataFrame) -> DataFrame:
    """(key_1, key_2): the counted values that several rows hold."""
    return counts.where(F.col("copies") > 1).select("key_1", "key_2")


def orphan_values(df: DataFrame, key: str, counts: DataFrame) -> DataFrame:
    """(key_1, key_2): values of a whole-number column that aren't among the counted ones; key_2 is null."""
    values = df.select(F.col(key).cast("bigint").alias("key_1")).dropna().distinct()
    return values.join(counts.select("key_1"), "key_1", "left_anti").select("key_1", F.lit(None).cast("bigint").alias("key_2"))


def failing_rows(df: DataFrame, conditions: Mapping[str, Column], lookups: Sequence[KeyCheck]) -> DataFrame:
    """(check, row): every row of ``df``, as JSON, once for each check it fails.

    A row fails a condition that is true for it, and a lookup as the KeyCheck says.
    """
    row = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    failed = [F.when(condition, F.lit(name)) for name, condition in conditions.items()]
    marked = df
    for i, check in enumerate(lookups):
        found = f"_found_{i}"
        values = check.values.select(*[F.col(f"key_{j}").alias(f"_{i}_{j}") for j in range(1, len(check.keys) + 1)],
                                     F.lit(True).alias(found))
        same = F.lit(True)
        for j, key in enumerate(check.keys, 1):
            same = same & (F.col(key) == F.col(f"_{i}_{j}"))
        marked = marked.join(values, same, "left")
        failed.append(F.when(F.col(found), F.lit(check.name)))
    checks = F.array_compact(F.array(*failed))
    return marked.where(F.size(checks) > 0).select(F.explode(checks).alias("check"), row.alias("row"))


def repeated_rows(df: DataFrame) -> DataFrame:
    """(row, copies): one row, as JSON, for each group of identical rows."""
    row = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
    return groups.select(row.alias("row"), F.col("_copies").alias("copies"))
