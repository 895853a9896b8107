"""Streaming jobs over files that land one after another (all rows made up)."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from roomreel.schemas import RENTAL_TABLES
from roomreel.session import fresh_dir
from roomreel.streaming import jobs as sj

T0 = dt.datetime(2024, 3, 1, 10, 0)


def rental_rows(ids, hour_offsets):
    return [(i, T0 + dt.timedelta(hours=h, minutes=7), 1, 1, None, 1, T0 + dt.timedelta(days=30))
            for i, h in zip(ids, hour_offsets)]


_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "timestamp_ntz": pa.timestamp("us"),
          "decimal(12,2)": pa.decimal128(12, 2), "string": pa.string(), "date": pa.date32()}


def land(spark, folder, name, rows, schema):
    """Land one Parquet file in ``folder``, as an upstream writer would."""
    fields = [(f.name, _ARROW[f.dataType.simpleString()]) for f in schema.fields]
    table = pa.Table.from_pylist([dict(zip([n for n, _ in fields], r)) for r in rows],
                                 schema=pa.schema(fields))
    path = folder.removeprefix("file:")
    os.makedirs(path, exist_ok=True)
    pq.write_table(table, f"{path}/{name}.parquet")


def test_late_rows_update_old_hours_and_restart_counts_once(spark):
    root = fresh_dir(spark, "stream-test")
    src, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    schema = RENTAL_TABLES["rental"]
    land(spark, src, "a", rental_rows([1, 2, 3], [0, 0, 5]), schema)
    first = {r.window_start: r.rentals for r in sj.hourly_rental_counts(spark, src, out, ckpt).collect()}
    assert first == {T0: 2, T0 + dt.timedelta(hours=5): 1}
    # A later file holds a row for the first hour, months after it.
    land(spark, src, "b", rental_rows([4, 5], [0, 9]), schema)
    second = {r.window_start: r.rentals for r in sj.hourly_rental_counts(spark, src, out, ckpt).collect()}
    assert second == {T0: 3, T0 + dt.timedelta(hours=5): 1, T0 + dt.timedelta(hours=9): 1}
    # Restarting with nothing new changes nothing.
    third = {r.window_start: r.rentals for r in sj.hourly_rental_counts(spark, src, out, ckpt).collect()}
    assert third == second


def test_category_revenue_stream_counts_repeats(spark):
    root = fresh_dir(spark, "stream-revenue")
    src = f"{root}/in"
    rental = spark.createDataFrame([(1, 10), (2, 20)], "rental_id bigint, inventory_id bigint")
    inventory = spark.createDataFrame([(10, 1), (20, 2)], "inventory_id bigint, film_id bigint")
    film_category = spark.createDataFrame([(1, 1), (2, 1), (2, 2)], "film_id bigint, category_id bigint")
    category = spark.createDataFrame([(1, "Drama"), (2, None)], "category_id bigint, name string")
    day = dt.datetime(2024, 1, 2, 9)
    pay = [(1, 1, 1, 1, Decimal("2.00"), day), (1, 1, 1, 1, Decimal("2.00"), day),
           (2, 1, 1, 2, Decimal("1.50"), day), (3, 1, 1, None, Decimal("9.99"), day),
           (4, 1, 1, 77, Decimal("5.00"), day)]
    land(spark, src, "a", pay[:3], RENTAL_TABLES["payment"])
    land(spark, src, "b", pay[3:], RENTAL_TABLES["payment"])
    references = lambda: (rental, inventory, film_category, category)
    got = sj.daily_category_revenue(spark, src, references, f"{root}/out", f"{root}/ckpt", files_per_trigger=1)
    assert {tuple(r) for r in got.collect()} == {(day.date(), "Drama", Decimal("5.50")),
                                                 (day.date(), None, Decimal("1.50"))}


def test_dorm_stream_applies_runs_in_landing_order_across_restarts(spark):
    import json

    from roomreel.plans.dorm_load import DormStore, stored_rooms
    from roomreel.schemas import DORM_DOCS
    from tests import dorm_oracle

    def run(run_id, run_at, landed, rooms, students):
        rows = []
        for kind, items in (("rooms", rooms), ("students", students)):
            for pos, item in enumerate(items):
                rows.append((run_id, run_at, f"landing/{run_id}/{kind}.json", kind, pos,
                             json.dumps(item), landed + dt.timedelta(seconds=pos)))
        return rows

    day = dt.datetime(2024, 5, 1)
    s = lambda i, room: {"id": i, "name": f"S{i}", "birthday": "2001-02-03", "room": room, "sex": "F"}
    # Run 2 was made after run 1 but lands first; run 3 needs run 1's room 10.
    r1 = run(1, day, day + dt.timedelta(days=5), [{"id": 10, "name": "Ten"}], [s(1, 10)])
    r2 = run(2, day + dt.timedelta(days=1), day + dt.timedelta(days=2), [], [s(1, None), s(2, 10)])
    r3 = run(3, day + dt.timedelta(days=6), day + dt.timedelta(days=7), [], [s(3, 10)])
    root = fresh_dir(spark, "dorm-stream-test")
    src = f"{root}/in"
    store = DormStore(f"{root}/store")
    land(spark, src, "a", r2, DORM_DOCS)
    land(spark, src, "b", r1, DORM_DOCS)
    sj.continuous_dorm_load(spark, src, store, f"{root}/ckpt", files_per_trigger=1)
    land(spark, src, "c", r3, DORM_DOCS)
    got = sj.continuous_dorm_load(spark, src, store, f"{root}/ckpt", files_per_trigger=1)
    rows = [dict(zip(DORM_DOCS.fieldNames(), r)) for r in r1 + r2 + r3]
    _, students, decisions, _ = dorm_oracle.load(rows, by_landing=True)
    assert {r.id: tuple(r)[1:] for r in got.collect()} == students
    assert decisions[2] == (False, 0, 0) and decisions[1][0] and decisions[3][0]
    assert {r.id for r in stored_rooms(spark, store).collect()} == {10}
    again = sj.continuous_dorm_load(spark, src, store, f"{root}/ckpt")
    assert {r.id: tuple(r)[1:] for r in again.collect()} == students


def test_dorm_stream_decides_runs_that_arrive_in_pieces(spark, data_root):
    """One landed file per kind and run gives the same students as all rows at once."""
    import random

    from roomreel.plans.dorm_load import DormStore
    from roomreel.schemas import DORM_DOCS
    from tests import dorm_oracle

    rows = pq.read_table(f"{data_root}/sf0.001/dorm_docs.parquet").to_pylist()
    _, students, _, _ = dorm_oracle.load(rows, by_landing=True)
    root = fresh_dir(spark, "dorm-pieces")
    store = DormStore(f"{root}/store")
    pieces = [[], [], [], []]
    piece = {}
    rng = random.Random(3)
    for r in rows:
        at = piece.setdefault((r["run_id"], r["kind"]), rng.randrange(4))
        pieces[at].append(tuple(r[c] for c in DORM_DOCS.fieldNames()))
    for i, part in enumerate(pieces):
        land(spark, f"{root}/in", f"part{i}", part, DORM_DOCS)
        if i % 2:  # two files a start, then a restart
            got = sj.continuous_dorm_load(spark, f"{root}/in", store, f"{root}/ckpt", files_per_trigger=1)
    assert {r.id: tuple(r)[1:] for r in got.collect()} == students
