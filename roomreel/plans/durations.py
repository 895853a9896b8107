"""How long rentals stay out, and on which days a store's revenue settled at another level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomreel.functions.temporal import MICROS_PER_DAY, as_of_column, elapsed_micros
from roomreel.plans.rental_paths import film_category_names


def rental_return_curve(rental: DataFrame, inventory: DataFrame, film_category: DataFrame,
                        category: DataFrame, as_of) -> DataFrame:
    """(category_name, day, returned, at_risk, still_out): the share of a category's rentals that is
    still out after each number of whole days (the Kaplan-Meier estimate).

    Rentals that are out at ``as_of`` count among those at risk up to the days they have been out.
    Rentals returned before they began are left out.
    """
    now = as_of_column(as_of)
    back = F.col("return_date") <= now
    end = F.when(back, F.col("return_date")).otherwise(now)
    day = F.floor(elapsed_micros(F.col("rental_date"), end) / MICROS_PER_DAY).cast("int")
    begun = rental.where((F.col("rental_date") < now) & (
        F.col("return_date").isNull() | (F.col("return_date") >= F.col("rental_date"))))
    # Few rows are left per copy, film and category before the next table is joined.
    counts = [F.sum("returned").alias("returned"), F.sum("rentals").alias("rentals")]
    per_copy = begun.groupBy("inventory_id", day.alias("day")).agg(
        F.count_if(back).alias("returned"), F.count(F.lit(1)).alias("rentals"))
    per_film = (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("film_id", "day").agg(*counts))
    per_day = (per_film.join(film_category_names(film_category, category), "film_id")
               .groupBy("category_name", "day").agg(*counts))
    # From here on there is one row a category and day.
    by_day = Window.partitionBy("category_name").orderBy("day")
    later = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = per_day.withColumn("at_risk", F.sum("rentals").over(later)).where("returned > 0")
    stay = F.product(1 - F.col("returned") / F.col("at_risk")).over(by_day)
    return at_risk.select("category_name", "day", "returned", "at_risk", stay.alias("still_out"))


RENTAL_RETURN_CURVE_SQL = """
WITH r AS (
  SELECT c.name AS category_name, coalesce(r.return_date <= TIMESTAMP '2025-02-28', false) AS back,
         CAST(floor((epoch_us(CASE WHEN r.return_date <= TIMESTAMP '2025-02-28' THEN r.return_date
              ELSE TIMESTAMP '2025-02-28' END) - epoch_us(r.rental_date)) / 86400000000) AS INTEGER) AS day
  FROM rental r JOIN inventory USING (inventory_id) JOIN film_category USING (film_id)
  JOIN category c USING (category_id)
  WHERE r.rental_date < TIMESTAMP '2025-02-28' AND (r.return_date IS NULL OR r.return_date >= r.rental_date)),
d AS (
  SELECT category_name, day, count(*) FILTER (back) AS returned,
         sum(count(*)) OVER (PARTITION BY category_name ORDER BY day DESC) AS at_risk
  FROM r GROUP BY category_name, day)
SELECT category_name, day, returned, CAST(at_risk AS BIGINT) AS at_risk,
       product(1 - returned / at_risk) OVER (PARTITION BY category_name ORDER BY day) AS still_out
FROM d WHERE returned > 0
"""


def steady_periods(values: np.ndarray) -> list[int]:
    """First positions of the periods that split a series at the least cost.

    The cost is the squared distance of all values from their period's mean, plus three times the
    noise's variance times log(n) for every period after the first.  Of equal costs the one with
    fewer periods is taken, then the one whose periods start earlier.
    """
    n = len(values)
    noise = (np.diff(values) ** 2).mean() / 2 if n > 1 else 0.0
    penalty = 3 * noise * np.log(n)
    values = values - values.mean()  # smaller numbers lose less in the sums below
    sums, squares = np.append(0, np.cumsum(values)), np.append(0, np.cumsum(values**2))
    slack = 1e-9 * (squares[-1] + penalty)  # costs this close are equal but for rounding
    # Best cost and number of periods of the first i values, and where the last period starts.
    best, periods, last = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0] = -penalty
    starts: list[tuple[int, ...]] = [()]
    for i in range(1, n + 1):
        at = np.arange(i)
        cost = best[:i] + penalty + squares[i] - squares[:i] - (sums[i] - sums[:i]) ** 2 / (i - at)
        near = np.flatnonzero(cost <= cost.min() + slack)
        near = near[periods[near] == periods[near].min()]
        chosen = min(near.tolist(), key=lambda j: (*starts[j], j)) if len(near) > 1 else int(near[0])
        best[i], periods[i], last[i] = cost[chosen], periods[chosen] + 1, chosen
        starts.append((*starts[chosen], chosen))
    return list(starts[n])


def _split(days: pd.DataFrame) -> pd.DataFrame:
    """One store's days with payments, as periods of steady revenue."""
    revenue = days.set_index(pd.to_datetime(days["day"]))["revenue"].astype(float)
    revenue = revenue.reindex(pd.date_range(revenue.index.min(), revenue.index.max()), fill_value=0.0)
    first = steady_periods(revenue.to_numpy())
    ends = [*first[1:], len(revenue)]
    return pd.DataFrame({"store_id": days["store_id"].iloc[0], "first_day": revenue.index[first].date,
                         "last_day": revenue.index[[e - 1 for e in ends]].date,
                         "daily_mean": [revenue.iloc[a:b].mean() for a, b in zip(first, ends)]})


def store_revenue_levels(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """(store_id, first_day, last_day, daily_mean): periods in which a store's daily revenue kept
    one level.  Spark sums the payments; what is split is one number a store and calendar day."""
    per_copy = (payment.where(F.col("rental_id").isNotNull())
                .groupBy("rental_id", F.col("payment_date").cast("date").alias("day")).agg(F.sum("amount").alias("amount"))
                .join(rental.select("rental_id", "inventory_id"), "rental_id")
                .groupBy("inventory_id", "day").agg(F.sum("amount").alias("amount")))
    daily = (per_copy.join(inventory.select("inventory_id", "store_id"), "inventory_id")
             .groupBy("store_id", "day").agg(F.sum("amount").cast("double").alias("revenue")))
    return daily.groupBy("store_id").applyInPandas(
        _split, "store_id int, first_day date, last_day date, daily_mean double")
