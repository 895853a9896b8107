"""Loading two JSON files by path; all file contents are made up for the tests."""

import json

import pytest
from pyspark.errors import AnalysisException

from roomreel.__main__ import main
from roomreel.plans.dorm_files import load_two_files, read_array_file, stored_records
from roomreel.plans.dorm_load import DormStore


def test_two_files_add_to_a_lasting_store(spark, tmp_path):
    a, b = tmp_path / "a.txt", tmp_path / "b.txt"
    student = {"id": 5, "name": "Ann", "birthday": "2004-02-29", "room": 1, "sex": "F"}
    store, out = DormStore(str(tmp_path / "store")), str(tmp_path / "out")
    a.write_text(json.dumps([{"id": 1, "name": "A"}]))
    b.write_text(json.dumps([student]))
    records = load_two_files(spark, str(a), str(b), store, out).collect()
    assert {r.report for r in records} == {"query_1", "query_2", "query_3"}
    assert "A" in json.loads(records[0].record).values()
    a.write_text("[]")
    b.write_text(json.dumps([student | {"name": "Changed"}, student | {"id": 6, "room": 9}]))
    with pytest.raises(ValueError, match="unknown_room"):
        load_two_files(spark, str(a), str(b), store, out)
    assert {tuple(r)[:3] for r in stored_records(spark, store).collect()} == {
        ("rooms", 1, "A"), ("students", 5, "Ann")}


@pytest.mark.parametrize("text", ["", '{"id": 1, "name": "A"}', '[{"id": 1}', "[] x", "null"])
def test_files_without_one_array_are_refused(spark, tmp_path, text):
    path = tmp_path / "rooms"
    path.write_text(text)
    with pytest.raises(ValueError):
        read_array_file(spark, str(path), "rooms")


def test_folder_of_array_files_is_read_in_order_of_names(spark, tmp_path):
    for name, text in (("b", '[{"id": 3}]'), ("a", '[\n{"id": 1}\n,{"id": 2}\n]'), ("c", "[]")):
        (tmp_path / name).write_text(text)
    got = sorted((r.pos, json.loads(r.doc)["id"]) for r in read_array_file(spark, str(tmp_path), "rooms").collect())
    assert got == [(0, 1), (1, 2), (2, 3)]
    (tmp_path / "d").write_text("")
    with pytest.raises(ValueError):
        read_array_file(spark, str(tmp_path), "rooms")


def test_missing_file_is_refused(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_array_file(spark, str(tmp_path / "none"), "rooms")


def test_command_loads_two_files(spark, tmp_path):
    a, b, out = tmp_path / "a", tmp_path / "b", tmp_path / "out"
    a.write_text('[{"id": 1, "name": "A"}]')
    b.write_text("[]")
    assert main(["load_files", str(a), "--students", str(b), "--store", str(tmp_path / "s"), "--out", str(out)]) == 0
    assert len(list(out.iterdir())) == 4
    assert stored_records(spark, DormStore(str(tmp_path / "s"))).count() == 1
