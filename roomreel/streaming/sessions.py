"""User sessions kept current as events arrive, in whatever order.

The stream's state holds each user's sessions and the marks of the events counted so far.  An
event may lengthen a session or join two, however late it is, so no event is ever too late and
no session is ever closed for good.  Each micro-batch writes the sessions of the users it
touched; readers take every user's latest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.utils import AnalysisException

from roomreel.streaming.jobs import AVAILABLE_NOW, open_stream, run_to_end

_SESSIONS = "user_id bigint, starts array<bigint>, ends array<bigint>, counts array<bigint>"
_STATE = "starts binary, ends binary, counts binary, marks binary"


def merge_sessions(starts: np.ndarray, ends: np.ndarray, counts: np.ndarray, pause: int,
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join spans of time that lie at most ``pause`` apart, adding up their events."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1] + pause]))
    return starts[first], reach[np.append(first[1:], len(starts)) - 1], np.add.reduceat(counts[order], first)


def _update(pause: int):
    def update(key: tuple[Any, ...], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, ends, counts, marks = (
            np.frombuffer(part, np.int64) for part in (state.get if state.exists else (b"", b"", b"", b"")))
        for batch in batches:
            fresh = ~np.isin(batch["mark"].to_numpy(), marks) & ~batch["mark"].duplicated().to_numpy()
            new, times = batch["mark"].to_numpy()[fresh], batch["micros"].to_numpy()[fresh]
            if len(new):
                marks = np.concatenate([marks, new])
                starts, ends, counts = merge_sessions(
                    np.concatenate([starts, times]), np.concatenate([ends, times]),
                    np.concatenate([counts, np.ones(len(new), np.int64)]), pause)
        state.update(tuple(part.tobytes() for part in (starts, ends, counts, marks)))
        yield pd.DataFrame({"user_id": [key[0]], "starts": [starts], "ends": [ends], "counts": [counts]})

    return update


def start_user_sessions(spark: SparkSession, event_source: str, schema, out_dir: str, checkpoint_dir: str,
                        pause_minutes: int = 30, trigger: dict | None = None,
                        files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the session stream; see ``user_sessions``."""
    events = open_stream(spark, schema, event_source, files_per_trigger)
    # Nulls are marked apart, as hashing skips them.
    mark = F.xxhash64(*(part for c in events.columns for part in (F.col(c).isNull(), F.col(c))))
    seen = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.unix_micros(F.col("ts").cast("timestamp")).alias("micros"), mark.alias("mark"))
    sessions = seen.groupBy("user_id").applyInPandasWithState(
        _update(pause_minutes * 60_000_000), _SESSIONS, _STATE, "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        # A batch that is repeated after a failure replaces what it wrote.
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return (sessions.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
            .foreachBatch(write).trigger(**(trigger or AVAILABLE_NOW)).start())


def read_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """(user_id, session_start, session_end, events) as of the last finished micro-batch."""
    try:
        written = spark.read.parquet(out_dir)
    except AnalysisException:  # no batch yet
        written = spark.createDataFrame([], _SESSIONS + ", batch bigint")
    latest = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("batch")))
    at = lambda name: F.timestamp_micros(F.col(f"s.{name}")).cast("timestamp_ntz")
    return (written.withColumn("latest", latest).where("latest = 1")
            .select("user_id", F.explode(F.arrays_zip("starts", "ends", "counts")).alias("s"))
            .select("user_id", at("starts").alias("session_start"), at("ends").alias("session_end"),
                    F.col("s.counts").alias("events")))


def user_sessions(spark: SparkSession, event_source: str, schema, out_dir: str, checkpoint_dir: str,
                  pause_minutes: int = 30, files_per_trigger: int | None = None) -> DataFrame:
    """Sessions of all users after reading every event that is there: events of one user that
    follow each other within ``pause_minutes`` belong together.

    Rows equal in every column count once.  Rows without a user or time are left out.  The
    result doesn't depend on the order of arrival.
    """
    run_to_end(start_user_sessions(spark, event_source, schema, out_dir, checkpoint_dir, pause_minutes,
                                   files_per_trigger=files_per_trigger))
    return read_sessions(spark, out_dir)
