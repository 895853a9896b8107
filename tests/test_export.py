"""Labelled JSON exports of report batches."""

import json
import re

from roomreel import jobs
from roomreel.plans.export import export_reports, label_reports
from roomreel.session import fresh_dir


def test_rental_export_labels_and_records(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    records = jobs.rental_report_export(spark, data_dir).collect()
    by_label = {}
    for r in records:
        by_label.setdefault(r.report, []).append(r.record)
    assert set(by_label) <= {f"query_{i}" for i in range(1, 8)}
    assert len(by_label["query_1"]) == jobs.films_per_category(spark, data_dir).count()
    assert len(by_label["query_3"]) == 1
    top = json.loads(by_label["query_3"][0])
    assert set(top) == {"category_name", "total_spent"}
    assert re.search(r'"total_spent":-?[0-9]+\.[0-9]{2}[,}]', by_label["query_3"][0])
    for rec in by_label.get("query_7", []):
        assert set(json.loads(rec)) == {"city_group", "city", "category_name", "total_hours"}


def test_export_replaces_previous_export(spark):
    out = fresh_dir(spark, "export-replace")
    first = spark.createDataFrame([(1, "a"), (2, None)], "n int, s string")
    export_reports(spark, label_reports([first]), out)
    second = spark.createDataFrame([(3, "é")], "n int, s string")
    got = [(r.report, json.loads(r.record)) for r in export_reports(spark, label_reports([second]), out).collect()]
    assert got == [("query_1", {"n": 3, "s": "é"})]
    raw = spark.read.text(f"{out}/query_1").collect()[0].value
    assert "é" in raw


def test_null_fields_are_written(spark):
    out = fresh_dir(spark, "export-nulls")
    df = spark.createDataFrame([(None, "x")], "room int, s string")
    rec = export_reports(spark, label_reports([df]), out).collect()[0].record
    assert json.loads(rec) == {"room": None, "s": "x"}
