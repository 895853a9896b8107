"""Return curves, revenue levels, actor centrality, dorm history and user sessions against plain versions."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomreel.plans import costars
from roomreel.plans.costars import actor_centrality
from roomreel.plans.dorm_history import record_history, records_as_of
from roomreel.plans.durations import RENTAL_RETURN_CURVE_SQL, rental_return_curve, steady_periods, store_revenue_levels
from roomreel.session import fresh_dir
from roomreel.streaming.sessions import user_sessions
from tests.helpers import duckdb_over, rows_of, same_rows


def test_return_curve_matches_sql(spark, sf001):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    got = rental_return_curve(read("rental"), read("inventory"), read("film_category"), read("category"), dt.datetime(2025, 2, 28))
    assert same_rows(rows_of(got), duckdb_over(sf001).execute(RENTAL_RETURN_CURVE_SQL).fetchall())


def test_rentals_still_out_count_for_the_time_known(spark):
    day = lambda d, h=0: dt.datetime(2024, 1, d, h)
    rental = spark.createDataFrame([
        (1, day(1), day(3)), (1, day(1), day(2, 23)), (1, day(8), None), (1, day(7), day(11)), (1, day(5), day(4)),
        (1, day(10), None), (9, day(1), day(2))], "inventory_id bigint, rental_date timestamp_ntz, return_date timestamp_ntz")
    inventory = spark.createDataFrame([(1, 1)], "inventory_id bigint, film_id bigint")
    film_category = spark.createDataFrame([(1, 1), (1, 2)], "film_id bigint, category_id bigint")
    category = spark.createDataFrame([(1, "Drama"), (2, None)], "category_id bigint, name string")
    got = rental_return_curve(rental, inventory, film_category, category, day(10)).collect()
    # Out for 2, 1, 2+ and 3+ days; the fifth came back before it left, the sixth begins at the instant.
    expected = [(1, 1, 4, 0.75), (2, 1, 3, 0.5)]
    assert sorted(map(tuple, got), key=str) == sorted(((n, *e) for n in ("Drama", None) for e in expected), key=str)


def plain_periods(values):
    """Every way to split the series."""
    n = len(values)
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (2 * (n - 1)) if n > 1 else 0
    def cost(starts):
        total = (len(starts) - 1) * 3 * noise * np.log(n)
        for a, b in zip(starts, [*starts[1:], n]):
            mean = sum(values[a:b]) / (b - a)
            total += sum((v - mean) ** 2 for v in values[a:b])
        return round(total, 6), len(starts), starts
    return list(min(cost((0, *rest)) for k in range(n) for rest in itertools.combinations(range(1, n), k))[2])


def test_periods_are_the_best_of_all():
    rng = random.Random(2)
    for n in (1, 2, 3, 7, 11):
        for _ in range(12):
            values = [rng.choice([0, 0, 50, 51, 90]) for _ in range(n)]
            assert steady_periods(np.array(values, float)) == plain_periods(values)
    assert steady_periods(np.r_[np.ones(30) * 5, np.ones(40) * 9, np.ones(9) * 5]) == [0, 30, 70]


def test_revenue_levels_of_stores(spark):
    first = dt.datetime(2024, 2, 27, 12)
    payment = [(1, 10.0, first + dt.timedelta(days=d)) for d in range(40)]
    payment += [(1, 50.0, first + dt.timedelta(days=d)) for d in range(20, 40)]
    payment += [(2, 3.0, first), (2, 3.0, first), (2, 3.0, first + dt.timedelta(days=2)), (None, 9.0, first), (7, 9.0, first)]
    rental = spark.createDataFrame([(1, 1), (2, 2)], "rental_id bigint, inventory_id bigint")
    inventory = spark.createDataFrame([(1, 1), (2, 2)], "inventory_id bigint, store_id int")
    got = store_revenue_levels(spark.createDataFrame(payment, "rental_id bigint, amount double, payment_date timestamp_ntz")
                               .withColumn("amount", F.col("amount").cast("decimal(12,2)")), rental, inventory)
    day = lambda d: first.date() + dt.timedelta(days=d)
    assert sorted(map(tuple, got.collect())) == [(1, day(0), day(19), 10.0), (1, day(20), day(39), 60.0), (2, day(0), day(2), 3.0)]


@pytest.mark.parametrize("seed", [1, 2])
def test_centrality_solves_its_equation(spark, seed):
    rng = random.Random(seed)
    actors = list(range(1, 60))
    cast = {(min(int(rng.expovariate(0.08)) + 1, 50), f) for f in range(60) for _ in range(rng.randint(1, 6))}
    cast |= {(55, 100), (56, 101), (57, 101), (99, 100)}  # 55 plays alone, 99 is nobody
    got = {r.actor_id: r.centrality for r in actor_centrality(
        spark, spark.createDataFrame([(a,) for a in actors], "actor_id bigint"),
        spark.createDataFrame([*cast, *list(cast)[:5]], "actor_id bigint, film_id bigint")).collect()}
    shared = np.zeros((59, 59))
    for (a, f), (b, g) in itertools.product(cast, cast):
        if f == g and a != b and max(a, b) < 60:
            shared[b - 1, a - 1] += 1
    total = shared.sum(axis=0)
    passed = np.where(total > 0, shared / np.maximum(total, 1), 1 / 59)
    exact = np.linalg.solve(np.eye(59) - 0.85 * passed, np.full(59, 0.15))
    assert np.allclose([got[a] for a in actors], exact, rtol=1e-3, atol=0) and abs(exact.mean() - 1) < 1e-9


def test_centrality_rounds_send_no_table_through_the_driver(spark, monkeypatch):
    plans = []

    class Watched(costars.Staging):
        def table(self, df, name):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return super().table(df, name)

    monkeypatch.setattr(costars, "Staging", Watched)
    actor_centrality(spark, spark.createDataFrame([(1,), (2,), (3,)], "actor_id bigint"),
                     spark.createDataFrame([(1, 1), (2, 1), (2, 2), (3, 2)], "actor_id bigint, film_id bigint"))
    assert len(plans) > 2 and not any("Broadcast" in plan for plan in plans)


def test_dorm_history_reads_as_of_any_date(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    element = lambda run, pos, i, name, room=None: (run, "students", pos, i, name, None, room, "F")
    elements = spark.createDataFrame([
        element(1, 0, 1, "A"), element(1, 1, 1, "not first"), element(2, 0, 1, "A"), element(3, 0, 1, "B", 5),
        element(4, 0, 1, "rejected"), element(5, 0, 1, None, 5), element(6, 0, 1, "B", 5), element(7, 0, 1, "A"),
        element(7, 1, 2, "new")],
        "run_id bigint, kind string, pos int, id int, name string, birthday date, room int, sex string")
    runs = spark.createDataFrame([(r, day(at), r != 4) for r, at in ((1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 5), (7, 8))],
                                 "run_id bigint, run_at timestamp_ntz, accepted boolean")
    history = record_history(elements, runs).cache()
    got = sorted((r.id, r.name, r.room, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.collect())
    assert got == [(1, "A", None, 1, 3), (1, "A", None, 8, None), (1, "B", 5, 3, 8), (2, "new", None, 8, None)]
    for at, names in ((day(1) - dt.timedelta(seconds=1), []), (day(1), ["A"]), (day(3), ["B"]), (day(8), ["A", "new"])):
        assert sorted(r.name for r in records_as_of(history, at).collect()) == names


EVENT = "event_id bigint, ts timestamp_ntz, user_id bigint, kind string"


def plain_sessions(events):
    found = []
    for user in {e[2] for e in events if e[2] is not None}:
        times = sorted(t for _, t, u, _ in set(events) if u == user and t is not None)
        for t in times:
            if found and found[-1][0] == user and t - found[-1][2] <= dt.timedelta(minutes=30):
                found[-1] = (user, found[-1][1], t, found[-1][3] + 1)
            else:
                found.append((user, t, t, 1))
    return found


def test_sessions_are_the_same_for_every_order_of_arrival(spark):
    rng = random.Random(5)
    start = dt.datetime(2024, 3, 1)
    events = [(i % 70, start + dt.timedelta(minutes=rng.randrange(0, 900, 10)), rng.choice([1, 1, 1, 2, 3, None]),
               rng.choice(["view", None])) for i in range(120)]
    events += [(1, None, 1, "view"), (500, start - dt.timedelta(hours=9), 4, None)] + events[:20]
    for order in range(2):
        rng.shuffle(events)
        root = fresh_dir(spark, "sessions-test")
        for part in range(4):
            rows = spark.createDataFrame(events[part::4], EVENT)
            rows.coalesce(1).write.mode("append").parquet(f"{root}/in")
            if part % 2:  # more files, then a restart
                got = user_sessions(spark, f"{root}/in", rows.schema, f"{root}/out", f"{root}/checkpoint", files_per_trigger=1)
        assert sorted(map(tuple, got.collect())) == sorted(plain_sessions(events))
