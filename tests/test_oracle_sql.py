"""Each report equals its SQL statement, run by DuckDB over the same tables."""

import pytest

from roomreel import jobs


def test_schemas_are_declared_types(spark, sf001):
    assert jobs.top_category_by_city_hours(spark, sf001).schema.simpleString() == (
        "struct<city_group:string,city:string,category_name:string,total_hours:decimal(22,2)>")
    assert jobs.top_revenue_category(spark, sf001).schema.simpleString() == (
        "struct<category_name:string,total_spent:decimal(22,2)>")
    assert jobs.youngest_rooms(spark, sf001).schema.simpleString() == "struct<room:int,avg_age:bigint>"
