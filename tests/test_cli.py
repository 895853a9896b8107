"""The command-line runner."""

import pytest

from roomreel.__main__ import job_names, main
from roomreel.session import fresh_dir


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert names == job_names()
    assert {"dorm_load", "top_category_by_city_hours", "rental_integrity_report"} <= set(names)
    assert "loaded_dorm_store" not in names


def test_runs_a_job_into_a_folder(spark, data_root):
    out = fresh_dir(spark, "cli")
    assert main(["films_per_category", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["category_name", "movie_count"]
    assert spark.range(1).count() == 1


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere", "--out", "/nowhere"])
