"""Export report batches as labelled JSON records.

Each report is written by the executors to its own folder (``query_1``, ``query_2`` ...) as
JSON Lines, replacing any earlier export; an empty report still gets its folder.  Null
fields are written as ``null`` rather than dropped, dates as ``yyyy-MM-dd``, decimals as
numbers with their scale, and non-ASCII text unescaped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def label_reports(reports: Sequence[DataFrame]) -> list[tuple[str, DataFrame]]:
    """Label reports ``query_1`` to ``query_N`` by position."""
    return [(f"query_{i}", df) for i, df in enumerate(reports, start=1)]


def as_records(label: str, report: DataFrame) -> DataFrame:
    """(report, record) rows: each report row as one JSON object keyed by column name."""
    record = F.to_json(F.struct(*[F.col(c) for c in report.columns]),
                       {"ignoreNullFields": "false"})
    return report.select(F.lit(label).alias("report"), record.alias("record"))


def export_reports(spark: SparkSession, reports: Sequence[tuple[str, DataFrame]],
                   out_dir: str) -> DataFrame:
    """Write each labelled report to ``out_dir/<label>`` and return the exported records,
    read back from the written folders, as (report, record)."""
    for label, df in reports:
        (df.write.mode("overwrite").option("ignoreNullFields", "false")
         .option("dateFormat", "yyyy-MM-dd").json(f"{out_dir}/{label}"))
    parts = [spark.read.text(f"{out_dir}/{label}")
             .select(F.lit(label).alias("report"), F.col("value").alias("record"))
             for label, _ in reports]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
