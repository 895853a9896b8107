"""Weekly demand per film and store: a smoothed level times the season of the whole business.

Single films are rented too rarely to show a season of their own, so the season comes from all
rentals: how a week compared with the year around it, a year earlier.  How fast older weeks lose
weight, and how much of the season counts, is chosen by forecasting the last known weeks.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomreel.functions.temporal import as_of_column
from roomreel.session import Staging

HALF_LIVES = (13.0, 26.0, 52.0, 104.0)  # weeks until a week counts half
SEASON_SHARES = (0.0, 0.5, 1.0)


def _weekly(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """(film_id, store_id, week, rentals); weeks are Mondays."""
    per_copy = rental.groupBy("inventory_id", F.trunc("rental_date", "week").alias("week")).agg(
        F.count(F.lit(1)).alias("rentals"))
    return (per_copy.join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
            .groupBy("film_id", "store_id", "week").agg(F.sum("rentals").alias("rentals")))


def _levels(weekly: DataFrame, until: dt.date, first: dt.date) -> list[Column]:
    """Per half-life, the weighted mean of rentals a week before ``until``; weeks without rentals count."""
    weeks = max(1, (until - first).days // 7)
    age = (F.datediff(F.lit(until), "week") / 7 - 1).cast("double")
    known = F.col("week") < F.lit(until)
    return [F.coalesce(F.sum(F.when(known, F.col("rentals") * F.pow(F.lit(0.5), age / h))), F.lit(0.0))
            / sum(0.5 ** (k / h) for k in range(weeks)) for h in HALF_LIVES]


def _seasons(totals: dict[dt.date, int], start: dt.date, weeks: int) -> list[float]:
    """For each week from ``start`` on, the same week a year ago (three weeks' mean) against the
    mean week of the year before ``start``."""
    back = lambda day, n: totals.get(day - dt.timedelta(weeks=n), 0)
    mean = sum(back(start, n) for n in range(1, 53)) / 52
    days = [start + dt.timedelta(weeks=k) for k in range(weeks)]
    complete = min(totals, default=start) <= start - dt.timedelta(weeks=53)
    return [sum(back(day, n) for n in (51, 52, 53)) / 3 / mean if complete and mean else 1.0 for day in days]


def forecast_demand(spark: SparkSession, rental: DataFrame, inventory: DataFrame, as_of: dt.datetime,
                    weeks: int) -> DataFrame:
    """(film_id, store_id, week_start, expected_rentals) for every film in every store that has it,
    and each of the ``weeks`` weeks from the first Monday on or after ``as_of``, before which rentals are known."""
    start = as_of.date() + dt.timedelta(days=-as_of.weekday() % 7)
    staging = Staging(spark, "demand")
    weekly = staging.table(_weekly(rental.where(F.col("rental_date") < as_of_column(as_of)), inventory), "weekly")
    shelves = inventory.select("film_id", "store_id").distinct()
    totals = {r.week: r.n for r in weekly.groupBy("week").agg(F.sum("rentals").alias("n")).collect()}
    first = min(totals, default=start)

    # Forecast the last known weeks from those before, with every choice of settings.
    tried = start - dt.timedelta(weeks=weeks)
    seasons = _seasons(totals, tried, weeks)
    names = [f"level{i}" for i in range(len(HALF_LIVES))]
    real = [F.sum(F.when(F.col("week") == F.lit(tried + dt.timedelta(weeks=k)), F.col("rentals")).otherwise(0))
            .alias(f"week{k}") for k in range(weeks)]
    past = weekly.groupBy("film_id", "store_id").agg(
        *(level.alias(n) for level, n in zip(_levels(weekly, tried, first), names)), *real)
    choices = list(product(range(len(HALF_LIVES)), SEASON_SHARES))
    errors = past.agg(*(F.sum(sum(
        F.pow(F.col(names[i]) * (1 + share * (season - 1)) - F.col(f"week{k}"), F.lit(2.0))
        for k, season in enumerate(seasons))) for i, share in choices)).first()
    best, share = min(zip(errors, choices), key=lambda e: (e[0] is None, e[0] or 0.0))[1]

    level = weekly.groupBy("film_id", "store_id").agg(_levels(weekly, start, first)[best].alias("level"))
    season = F.explode(F.array(*(F.struct(
        F.lit(start + dt.timedelta(weeks=k)).alias("week_start"), F.lit(1 + share * (s - 1)).alias("factor"))
        for k, s in enumerate(_seasons(totals, start, weeks)))))
    return (shelves.join(level, ["film_id", "store_id"], "left")
            .select("film_id", "store_id", F.coalesce("level", F.lit(0.0)).alias("level"), season.alias("s"))
            .select("film_id", "store_id", "s.week_start", (F.col("level") * F.col("s.factor")).alias("expected_rentals")))
