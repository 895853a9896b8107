"""Randomised dorm loads against the run-at-a-time oracle (all elements made up).

Scenarios mix rule-breaking elements, rooms delivered only by runs that get rejected,
student ids repeated across runs and runs that land after later runs, so rejections
cascade through room references and through which run first stores an id.
"""

import datetime as dt
import json
import random

import pytest

from roomreel.plans import dorm_load as dl
from roomreel.schemas import DORM_DOCS
from roomreel.session import fresh_dir
from tests import dorm_oracle

START = dt.datetime(2023, 1, 1)


def scenario(seed, runs=14):
    rnd = random.Random(seed)
    rows = []
    for run_id in range(1, runs + 1):
        run_at = START + dt.timedelta(days=run_id)
        landed = run_at + dt.timedelta(days=rnd.choice([0, 0, 0, 3, 9]))
        rooms = [{"id": rnd.randint(1, 12), "name": f"R{rnd.randint(1, 99)}"} for _ in range(rnd.randint(0, 3))]
        students = []
        for _ in range(rnd.randint(1, 5)):
            students.append({"id": rnd.randint(1, 25), "name": "S", "birthday": "2001-05-06",
                             "room": rnd.choice([None, rnd.randint(1, 12)]), "sex": "F"})
        if rnd.random() < 0.15:
            students.append({"id": rnd.randint(1, 25), "name": "S", "birthday": "2001-02-30",
                             "room": None, "sex": "M"})
        items = [("rooms", rooms), ("students", students)]
        for kind, elems in items:
            for pos, e in enumerate(elems):
                rows.append((run_id, run_at, f"in/{run_id}/{kind}.json", kind, pos, json.dumps(e),
                             landed + dt.timedelta(seconds=pos)))
    return rows


@pytest.mark.parametrize("seed", [3, 11, 29])
@pytest.mark.parametrize("by_landing", [False, True])
def test_random_loads_match_oracle(spark, seed, by_landing):
    rows = scenario(seed)
    dicts = [dict(zip(DORM_DOCS.fieldNames(), r)) for r in rows]
    rooms, students, decisions, _ = dorm_oracle.load(dicts, by_landing)
    store = dl.DormStore(fresh_dir(spark, "dorm-random"))
    got = dl.load_runs(spark, spark.createDataFrame(rows, DORM_DOCS), store, by_landing=by_landing)
    assert {r.run_id: (r.accepted, r.rooms_added, r.students_added) for r in got.collect()} == decisions
    assert {r.id: r.name for r in dl.stored_rooms(spark, store).collect()} == rooms
    assert {r.id: tuple(r)[1:] for r in dl.stored_students(spark, store).collect()} == students
