"""Dorm load rules, stored tables and reports.

Small inputs are built here as received JSON elements (all made up); the large inputs are
checked against a plain-Python, run-at-a-time statement of the same rules.
"""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from roomreel.plans import dorm_load as dl
from roomreel.plans import dorm_reports as dr
from roomreel.plans.export import export_reports, label_reports
from roomreel.schemas import DORM_DOCS
from roomreel.session import Staging, fresh_dir
from roomreel.sources.dorm_docs import element_violations, parse_elements
from roomreel.sources.tables import read_table
from tests import dorm_oracle

AS_OF = dt.datetime(2025, 2, 28)
ROOMS = [{"id": 1, "name": "A"}, {"id": 2, "name": "É"}, {"id": 3, "name": "É"},
         {"id": 4, "name": "Empty"}, {"id": 1, "name": "Duplicate"}]
STUDENTS = [
    {"id": 1, "name": "Ann", "birthday": "2004-02-29T00:00:00.000000", "room": 1, "sex": "F"},
    {"id": 2, "name": "Bo", "birthday": "2000-02-28", "room": 1, "sex": "M"},
    {"id": 3, "name": "Cy", "birthday": "2003-12-31", "room": 2, "sex": "M", "extra": 1},
    {"id": 4, "name": "Di", "birthday": "2004-03-01", "room": 2, "sex": None},
    {"id": 5, "name": "Ed", "birthday": None, "room": 3, "sex": "F"},
    {"id": 6, "name": "Flo", "birthday": "2006-01-01", "room": None, "sex": "M"},
    {"id": 1, "name": "Duplicate", "birthday": "1990-01-01", "room": 99, "sex": "M"}]


def docs_rows(run_id, rooms, students, run_at=None, raw=False):
    run_at = run_at or dt.datetime(2024, 1, 1) + dt.timedelta(days=run_id)
    rows = []
    for kind, items in (("rooms", rooms), ("students", students)):
        for pos, item in enumerate(items):
            doc = item if raw else json.dumps(item, ensure_ascii=False)
            rows.append((run_id, run_at, f"landing/run-{run_id}/{kind}.json", kind, pos, doc,
                         run_at + dt.timedelta(seconds=pos)))
    return rows


def load(spark, rows, store=None):
    store = store or dl.DormStore(fresh_dir(spark, "dorm-test"))
    docs = spark.createDataFrame(rows, DORM_DOCS)
    decisions = {r.run_id: (r.accepted, r.rooms_added, r.students_added)
                 for r in dl.load_runs(spark, docs, store).collect()}
    return store, decisions


def stored(spark, store):
    rooms = {r.id: r.name for r in dl.stored_rooms(spark, store).collect()}
    students = {r.id: tuple(r)[1:] for r in dl.stored_students(spark, store).collect()}
    return rooms, students


@pytest.fixture(scope="module")
def golden(spark):
    store, decisions = load(spark, docs_rows(1, ROOMS, STUDENTS))
    return store, decisions


def test_golden_load(spark, golden):
    store, decisions = golden
    assert decisions == {1: (True, 4, 6)}
    rooms, students = stored(spark, store)
    assert rooms == {1: "A", 2: "É", 3: "É", 4: "Empty"}
    assert students[1] == ("Ann", dt.date(2004, 2, 29), 1, "F")
    assert sorted(students) == [1, 2, 3, 4, 5, 6]


def test_golden_reports(spark, golden):
    store, _ = golden
    rooms, students = dl.stored_rooms(spark, store), dl.stored_students(spark, store)
    assert [tuple(r) for r in dr.room_occupancy(rooms, students).collect()] == [
        ("É", 1), ("A", 2), ("É", 2)]
    assert [tuple(r) for r in dr.youngest_rooms(students, AS_OF).collect()] == [
        (None, 19), (2, 20), (1, 22), (3, None)]
    assert [tuple(r) for r in dr.widest_age_gap_rooms(students).collect()] == [
        (3, None), (1, 4), (2, 0), (None, 0)]
    assert [tuple(r) for r in dr.mixed_sex_rooms(students).collect()] == [(1,)]
    ages = {r.id: r.age for r in dr.student_ages(students, AS_OF).collect()}
    assert ages == {1: 20, 2: 25, 3: 21, 4: 20, 5: None, 6: 19}
    assert [tuple(r) for r in dr.empty_rooms(rooms, students).collect()] == [(4, "Empty")]
    hist = {r.age: r.students for r in dr.age_histogram(students, AS_OF).collect()}
    assert hist == {19: 1, 20: 2, 21: 1, 25: 1, None: 1}
    profile = {r.room: r for r in dr.room_age_profile(students, AS_OF).collect()}
    assert profile[1].avg_age == 22.5 and profile[2].sexes == 1 and profile[3].known_birthdays == 0


def test_export_writes_one_folder_per_report(spark, golden):
    store, _ = golden
    students = dl.stored_students(spark, store)
    out = fresh_dir(spark, "export-test")
    reports = [dr.youngest_rooms(students, AS_OF), dr.mixed_sex_rooms(students.limit(0))]
    records = export_reports(spark, label_reports(reports), out).collect()
    parsed = [(r.report, json.loads(r.record)) for r in records]
    assert ("query_1", {"room": None, "avg_age": 19}) in parsed
    assert not [p for p in parsed if p[0] == "query_2"]
    assert spark.read.text(f"{out}/query_2").count() == 0


CASES = [
    ("same files again", ROOMS, STUDENTS, True, 0, 0),
    ("empty files", [], [], True, 0, 0),
    ("stored id with new name", [{"id": 2, "name": "New"}], [], True, 0, 0),
    ("new id twice, first wins", [{"id": 7, "name": "First"}, {"id": 7, "name": "Second"}], [], True, 1, 0),
    ("student in room of same load", [{"id": 8, "name": "R8"}],
     [{"id": 20, "name": "S", "birthday": None, "room": 8, "sex": "F"}], True, 1, 1),
    ("quoted integer id", [], [{"id": "7", "name": "S", "birthday": None, "room": None, "sex": None}],
     True, 0, 1),
    ("missing sex key", [], [{"id": 21, "name": "S", "birthday": None, "room": None}], False, 0, 0),
    ("null id", [{"id": None, "name": "R"}], [], False, 0, 0),
    ("id beyond 32 bits", [{"id": 2147483648, "name": "R"}], [], False, 0, 0),
    ("51-letter name", [{"id": 9, "name": "x" * 51}], [], False, 0, 0),
    ("two-letter sex", [], [{"id": 22, "name": "S", "birthday": None, "room": None, "sex": "MF"}],
     False, 0, 0),
    ("impossible date on a duplicate id", [],
     [{"id": 1, "name": "S", "birthday": "2004-02-30", "room": None, "sex": None}], False, 0, 0),
    ("unknown room rejects the whole run", [{"id": 10, "name": "R10"}],
     [{"id": 23, "name": "S", "birthday": None, "room": 99, "sex": "M"}], False, 0, 0),
    ("name longer only through blanks is cut", [{"id": 11, "name": "y" * 50 + "   "}], [], True, 1, 0),
]


@pytest.mark.parametrize("label,rooms,students,accepted,r_added,s_added", CASES,
                         ids=[c[0] for c in CASES])
def test_load_cases(spark, label, rooms, students, accepted, r_added, s_added):
    rows = docs_rows(1, ROOMS, STUDENTS) + docs_rows(2, rooms, students)
    store, decisions = load(spark, rows)
    assert decisions[1] == (True, 4, 6)
    if rooms or students:
        assert decisions[2] == (accepted, r_added, s_added)
    got_rooms, got_students = stored(spark, store)
    assert got_rooms[2] == "É"
    if label.startswith("name longer"):
        assert got_rooms[11] == "y" * 50
    if label.startswith("new id twice"):
        assert got_rooms[7] == "First"
    if not accepted:
        assert len(got_rooms) == 4 and len(got_students) == 6


def test_invalid_json_elements_are_rejected(spark):
    # Made-up broken elements: a truncated object, a JSON null and an array.
    bad = docs_rows(2, ['{"id": 12, "name": "R", "na', "null", "[1]"], [], raw=True)
    rows = docs_rows(1, ROOMS, STUDENTS) + bad
    store, decisions = load(spark, rows)
    assert decisions[2] == (False, 0, 0)
    docs = spark.createDataFrame(bad, DORM_DOCS)
    rules = {(r.pos, r.rule) for r in element_violations(parse_elements(docs)).collect()}
    assert rules == {(0, "not_object"), (1, "not_object"), (2, "not_object")}


def test_rerun_and_restart_change_nothing(spark):
    rows = docs_rows(1, ROOMS, STUDENTS) + docs_rows(2, [{"id": 5, "name": "R5"}], [
        {"id": 30, "name": "S", "birthday": "2001-01-01", "room": 5, "sex": "F"}])
    store, first = load(spark, rows)
    before = stored(spark, store)
    _, again = load(spark, rows, store)
    assert again == {} and stored(spark, store) == before


@pytest.mark.parametrize("writes", [1, 3, 4])
def test_a_stopped_load_leaves_nothing_behind(spark, monkeypatch, writes):
    """Run 2 is rejected, as it names room 5, which only run 3 brings; a stop after any of the
    load's writes must not make room 5 look stored."""
    student = {"id": 30, "name": "S", "birthday": "2001-01-01", "room": 5, "sex": "F"}
    rows = (docs_rows(1, ROOMS, STUDENTS) + docs_rows(2, [], [student])
            + docs_rows(3, [{"id": 5, "name": "R5"}], []))
    append, done = dl._append, []

    def stop_after(*args):
        if len(done) == writes:
            raise KeyboardInterrupt
        done.append(args)
        append(*args)

    store = dl.DormStore(fresh_dir(spark, "dorm-stopped"))
    monkeypatch.setattr(dl, "_append", stop_after)
    with pytest.raises(KeyboardInterrupt):
        load(spark, rows, store)
    monkeypatch.setattr(dl, "_append", append)
    assert stored(spark, store) == ({}, {})
    _, decisions = load(spark, rows, store)
    assert decisions == {1: (True, 4, 6), 2: (False, 0, 0), 3: (True, 1, 0)}
    rooms, students = stored(spark, store)
    assert sorted(rooms) == [1, 2, 3, 4, 5] and sorted(students) == [1, 2, 3, 4, 5, 6]
    assert [tuple(r)[:4] for r in dl.quarantined(spark, store).collect()] == [(2, "students", 0, "unknown_room")]


def decided(spark, rows):
    """Decisions about ``rows`` on an empty store, and the folder of intermediate tables."""
    staging, none = Staging(spark, "dorm-decisions"), spark.createDataFrame([], "id int")
    elements = parse_elements(spark.createDataFrame(rows, DORM_DOCS))
    return dl.decide_runs(spark, elements, none, none, staging), staging.root


def test_failed_room_checks_name_their_element_without_another_lookup(spark):
    student = {"id": 1, "name": "S", "birthday": None, "room": 1, "sex": None}
    rows = docs_rows(1, [{"id": 1, "name": "A"}], [student, student | {"id": 2, "room": 9}, student | {"id": 2}])
    quarantine = decided(spark, rows)[0]["quarantine"]
    assert [tuple(r)[:4] for r in quarantine.collect()] == [(1, "students", 1, dl.UNKNOWN_ROOM)]
    assert not [f for f in quarantine.inputFiles() if "first-students" in f]


def test_room_checks_compare_only_deliveries_before_the_last_check(spark):
    # Student 1 names an unknown room in its second and third run, which the first run's delivery excuses.
    student = {"id": 1, "name": "S", "birthday": None, "room": None, "sex": None}
    rows = [r for run, s in enumerate([student, student | {"room": 9}, student | {"room": 9}, student | {"id": 2, "room": 8}], 1)
            for r in docs_rows(run, [], [s])]
    decisions, folder = decided(spark, rows)
    assert {r.run_id: r.accepted for r in decisions["runs"].collect()} == {1: True, 2: True, 3: True, 4: False}
    sources = spark.read.parquet(f"{folder}/*-dorm-student-sources")
    assert sorted((r.run_id, r.id) for r in sources.collect()) == [(1, 1), (2, 1)]


def test_outdated_records(spark):
    rows = (docs_rows(1, ROOMS, STUDENTS)
            + docs_rows(2, [{"id": 2, "name": "e"}, {"id": 2, "name": "later copy"}, {"id": 4, "name": "Full"}],
                        [STUDENTS[1] | {"room": 2, "sex": None}])
            + docs_rows(3, [{"id": 4, "name": "Empty"}], [])
            + docs_rows(4, [{"id": 3, "name": "rejected"}, {"id": None, "name": "R"}], []))
    store, _ = load(spark, rows)
    got = dl.outdated_records(parse_elements(spark.createDataFrame(rows, DORM_DOCS)), dl.run_log(spark, store),
                              dl.stored_rooms(spark, store), dl.stored_students(spark, store))
    assert {tuple(r) for r in got.collect()} == {
        ("rooms", 2, "name", "É", "e", 2), ("students", 2, "room", "1", "2", 2),
        ("students", 2, "sex", "M", None, 2)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("by_landing", [False, True])
def test_load_matches_run_at_a_time_rules(spark, data_root, folder, by_landing):
    data_dir = f"{data_root}/{folder}"
    rows = pq.read_table(f"{data_dir}/dorm_docs.parquet").to_pylist()
    rooms, students, decisions, violations = dorm_oracle.load(rows, by_landing)
    store = dl.DormStore(fresh_dir(spark, "dorm-oracle"))
    got = dl.load_runs(spark, read_table(spark, data_dir, "dorm_docs"), store, by_landing=by_landing)
    assert {r.run_id: (r.accepted, r.rooms_added, r.students_added) for r in got.collect()} == decisions
    got_rooms, got_students = stored(spark, store)
    assert got_rooms == rooms and got_students == students
    got_violations = {tuple(r) for r in element_violations(
        parse_elements(read_table(spark, data_dir, "dorm_docs"))).collect()}
    assert got_violations == violations


def test_layouts_hold_the_stored_students(spark, golden):
    store, _ = golden
    students = {tuple(r) for r in dl.stored_students(spark, store).collect()}
    by_room = dl.students_by_room(spark, store)
    assert {tuple(r) for r in by_room.select("id", "name", "birthday", "room", "sex").collect()} == students
    plan = by_room.groupBy("room").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    in_range = dr.birthday_range(dl.students_by_birthday(spark, store), "2000-01-01", "2004-02-29")
    assert {r.id for r in in_range.collect()} == {1, 2, 3}
    assert "PushedFilters: [IsNotNull(birthday), GreaterThanOrEqual(birthday" in \
        in_range._jdf.queryExecution().executedPlan().toString()


def test_each_run_gets_its_own_folder(spark):
    assert fresh_dir(spark, "x") != fresh_dir(spark, "x")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_audit_matches_run_at_a_time_rules(spark, data_root, folder):
    from roomreel import jobs

    data_dir = f"{data_root}/{folder}"
    audit = {}
    dorm_oracle.load(pq.read_table(f"{data_dir}/dorm_docs.parquet").to_pylist(), audit=audit)
    got = {(r.run_id, r.kind, r.pos): r.outcome for r in jobs.dorm_run_audit(spark, data_dir).collect()}
    assert got == audit
