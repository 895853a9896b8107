"""Physical plan shape of the reports, and results independent of partitioning."""

import pytest

from roomreel import jobs
from tests.helpers import rows_of, same_rows

REPORTS = ["films_per_category", "most_rented_actors", "top_revenue_category",
           "films_not_in_inventory", "top_actors_in_category", "customer_activity_by_city",
           "top_category_by_city_hours", "category_hours_by_city", "revenue_by_category_month",
           "customer_rental_gaps", "peak_concurrent_rentals", "top_films_per_category",
           "actor_costar_pairs", "distinct_renters_per_film_approx", "monthly_cohort_retention"]


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian_operators(spark, sf001, name):
    plan = executed_plan(getattr(jobs, name)(spark, sf001))
    for op in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in plan


def test_top_k_keeps_k_rows_per_task(spark, sf001):
    plan = getattr(jobs, "most_rented_actors")(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_ties_are_not_ranked_in_one_task(spark, sf001):
    plan = executed_plan(jobs.top_actors_in_category(spark, sf001))
    assert "Window" not in plan and "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = executed_plan(jobs.films_per_category(spark, sf001))
    assert "last_update" not in plan.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("name", ["top_category_by_city_hours", "customer_rental_gaps",
                                  "peak_concurrent_rentals", "room_occupancy"])
def test_results_do_not_depend_on_partition_count(spark, data_root, name):
    data_dir = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of(getattr(jobs, name)(spark, data_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        many = rows_of(getattr(jobs, name)(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert same_rows(few, many)


def test_fixed_dates_do_not_depend_on_the_session_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = rows_of(jobs.open_rentals(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert same_rows(shifted, rows_of(jobs.open_rentals(spark, sf001)))
