"""Top-k, dense-rank and first-row-per-group selections.

Each helper keeps the selection inside Spark's optimised operators: ``orderBy`` followed by
``limit`` plans as ``TakeOrderedAndProject`` (each task keeps only its best k rows), and a
rank compared with a literal plans as ``WindowGroupLimit`` on both sides of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; add a unique tie-break to make the cut exact."""
    return df.orderBy(*order).limit(k)


def top_dense_ranks(df: DataFrame, by: str, n: int) -> DataFrame:
    """Rows whose dense rank by falling ``by`` is at most ``n``: ties share a rank, ranks have no
    gaps, so more than ``n`` rows may come back.

    Only the distinct values of ``by`` are put in order; ties stay where they are."""
    best = df.select(by).distinct().orderBy(F.desc(by)).limit(n)
    return df.join(best, by, "left_semi")


def top_rows_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                       n: int = 1, number_col: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (row numbers, so ties are cut).

    Keeps the row number as ``number_col`` when given."""
    col = number_col or "_row_number"
    numbered = df.withColumn(col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    kept = numbered.where(F.col(col) <= n)
    return kept if number_col else kept.drop(col)


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
             value_cols: Sequence[str]) -> DataFrame:
    """For each key, the values of the row that comes first in ``order``.

    Uses ``min_by`` on a struct, which aggregates partially before the shuffle, so a hot key
    costs one small buffer per task instead of all its rows in one place.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    picked = F.min_by(F.struct(*[F.col(c) for c in value_cols]), F.struct(*order_cols))
    return (df.groupBy(*keys).agg(picked.alias("_first"))
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in value_cols]))
