"""Landed JSON array files read back as elements (file contents made up for the test)."""

import json
import os

from pyspark.sql import functions as F

from roomreel.session import fresh_dir
from roomreel.sources.dorm_docs import date_part, elements_from_files, is_int32, parse_elements


def test_array_files_round_trip_to_elements(spark):
    root = fresh_dir(spark, "landing").removeprefix("file:")
    rooms = [{"id": 1, "name": "A"}, None, {"id": "2", "name": "Ü"}]
    os.makedirs(f"{root}/run-1", exist_ok=True)
    with open(f"{root}/run-1/rooms.json", "w", encoding="utf-8") as f:
        json.dump(rooms, f, indent=2, ensure_ascii=False)
    with open(f"{root}/run-1/students.json", "w", encoding="utf-8") as f:
        f.write('[{"id": 1, "name": "B", "birthday": null, "room": 1, "sex": "F"}, {"id": 2, "na')
    got = elements_from_files(spark, f"{root}/run-1/*.json")
    by_kind = {}
    for r in got.collect():
        by_kind.setdefault(r.kind, []).append((r.pos, r.doc))
    assert [p for p, _ in sorted(by_kind["rooms"])] == [0, 1, 2]
    docs = dict(by_kind["rooms"])
    assert json.loads(docs[0]) == {"id": 1, "name": "A"}
    assert docs[1] in (None, "null")
    assert json.loads(docs[2]) == {"id": "2", "name": "Ü"}
    assert len(by_kind["students"]) == 1
    checked = (got.selectExpr("1L as run_id", "timestamp_ntz'2024-01-01 00:00:00' as run_at", "file",
                              "kind", "pos", "doc", "timestamp_ntz'2024-01-01 00:00:00' as received_at"))
    rules = {(r.kind, r.pos): list(r.rules) for r in parse_elements(checked).collect()}
    assert rules[("rooms", 0)] == [] and rules[("rooms", 1)] == ["not_object"]
    assert rules[("students", 0)] == ["not_object"]


def test_landed_files_load_end_to_end(spark):
    from pyspark.sql import functions as F

    from roomreel.plans import dorm_load as dl

    root = fresh_dir(spark, "landing-e2e").removeprefix("file:")
    os.makedirs(f"{root}/run-1", exist_ok=True)
    with open(f"{root}/run-1/rooms.json", "w", encoding="utf-8") as f:
        json.dump([{"id": 1, "name": "A"}, {"id": 1, "name": "Later"}], f)
    with open(f"{root}/run-1/students.json", "w", encoding="utf-8") as f:
        json.dump([{"id": "5", "name": "Zoé", "birthday": "2004-02-29", "room": 1, "sex": "f"}], f)
    elements = elements_from_files(spark, f"{root}/run-1/*.json")
    docs = elements.select(F.lit(1).cast("bigint").alias("run_id"),
                           F.lit("2024-01-01 00:00:00").cast("timestamp_ntz").alias("run_at"),
                           "file", "kind", F.col("pos").cast("int").alias("pos"), "doc",
                           F.lit("2024-01-01 00:00:05").cast("timestamp_ntz").alias("received_at"))
    store = dl.DormStore(fresh_dir(spark, "landing-store"))
    decisions = [tuple(r) for r in dl.load_runs(spark, docs, store).select(
        "accepted", "rooms_added", "students_added").collect()]
    assert decisions == [(True, 1, 1)]
    assert [tuple(r) for r in dl.stored_rooms(spark, store).collect()] == [(1, "A")]
    import datetime as dt
    assert [tuple(r) for r in dl.stored_students(spark, store).collect()] == [
        (5, "Zoé", dt.date(2004, 2, 29), 1, "f")]


def test_line_breaks_after_ids_and_dates(spark):
    texts = ["7", "7\n", "-7", "7 ", "2000-01-01", "2000-01-01\n", "2000-01-01T00:00\n00", "2000-01-01 x", "2000-01-01x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (r.i, r.d is not None) for r in df.select("t", is_int32(F.col("t")).alias("i"), date_part(F.col("t")).alias("d")).collect()}
    assert [t for t in texts if got[t][0]] == ["7", "-7"]
    assert [t for t in texts if got[t][1]] == ["2000-01-01", "2000-01-01T00:00\n00", "2000-01-01 x"]
