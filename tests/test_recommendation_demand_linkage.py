"""Recommendations, demand forecasts and record linkage, judged on what really happened."""

import datetime as dt
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roomreel.plans.demand import forecast_demand
from tests.helpers import duckdb_over

AS_OF = dt.datetime(2024, 7, 1)


def test_forecast_beats_recent_mean_and_last_year(spark, sf001):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    got = forecast_demand(spark, read("rental"), read("inventory"), AS_OF, 8).toPandas()
    assert not got.duplicated(["film_id", "store_id", "week_start"]).any() and (got["expected_rentals"] >= 0).all()
    con = duckdb_over(sf001)
    con.register("got", got)
    ours, recent, year_ago, rows, shelves = con.execute("""
        WITH w AS (SELECT film_id, store_id, CAST(date_trunc('week', rental_date) AS DATE) AS week, count(*) AS n
                   FROM rental JOIN inventory USING (inventory_id) GROUP BY ALL),
        f AS (SELECT g.*, coalesce(r.n, 0) AS real, coalesce(y.n, 0) AS year_ago,
                     coalesce((SELECT sum(n) FROM w WHERE w.film_id = g.film_id AND w.store_id = g.store_id
                               AND week BETWEEN DATE '2024-06-03' AND DATE '2024-06-24'), 0) / 4 AS recent
              FROM got g LEFT JOIN w r ON (r.film_id, r.store_id, r.week) = (g.film_id, g.store_id, g.week_start)
              LEFT JOIN w y ON (y.film_id, y.store_id, y.week) = (g.film_id, g.store_id, CAST(g.week_start - INTERVAL 364 DAY AS DATE)))
        SELECT sum((expected_rentals - real) ** 2), sum((recent - real) ** 2), sum((year_ago - real) ** 2), count(*),
               (SELECT count(*) FROM (SELECT DISTINCT film_id, store_id FROM inventory)) FROM f""").fetchone()
    assert rows == 8 * shelves and ours < min(recent, year_ago)


def test_forecast_without_history(spark):
    inventory = spark.createDataFrame([(1, 1, 1), (2, 1, 1)], "inventory_id bigint, film_id bigint, store_id int")
    rental = spark.createDataFrame([(1, dt.datetime(2024, 6, 25))], "inventory_id bigint, rental_date timestamp_ntz")
    for rows, expected in ((rental, 1.0), (rental.limit(0), 0.0)):
        got = forecast_demand(spark, rows, inventory, dt.datetime(2024, 6, 29), 2).collect()
        assert [(r.week_start.day, r.expected_rentals) for r in got] == [(1, expected), (8, expected)]


PERSON = "record_id string, first_name string, last_name string, email string, address string, postal_code string, phone string"
