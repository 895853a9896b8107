"""Rental activity: days, open and late rentals, gaps, concurrency, cohorts, customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomreel.functions.temporal import (MICROS_PER_DAY, as_of_column, elapsed_micros, hours_2dp,
                                        micros_for_sum, month_start, whole_days)
from roomreel.operators.running import running_peak, running_total
from roomreel.schemas import TOTAL

AsOf = dt.datetime | str | None


def rentals_per_day(rental: DataFrame) -> DataFrame:
    """(day, rentals, returns): rentals started and returned on each calendar day."""
    events = rental.select(F.explode(F.array(
        F.struct(F.col("rental_date").cast("date").alias("day"), F.lit(1).alias("r"),
                 F.lit(0).alias("b")),
        F.struct(F.col("return_date").cast("date").alias("day"), F.lit(0).alias("r"),
                 F.lit(1).alias("b")))).alias("e")).where(F.col("e.day").isNotNull())
    return (events.groupBy(F.col("e.day").alias("day"))
            .agg(F.sum("e.r").cast("bigint").alias("rentals"),
                 F.sum("e.b").cast("bigint").alias("returns")))


RENTALS_PER_DAY_SQL = """
WITH e AS (
  SELECT CAST(rental_date AS DATE) AS day, 1 AS r, 0 AS b FROM rental
  UNION ALL SELECT CAST(return_date AS DATE), 0, 1 FROM rental WHERE return_date IS NOT NULL)
SELECT day, CAST(SUM(r) AS BIGINT) AS rentals, CAST(SUM(b) AS BIGINT) AS returns FROM e GROUP BY day
"""


def open_rentals(rental: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Rentals not returned, with whole 24-hour days out until ``as_of``."""
    return (rental.where(F.col("return_date").isNull())
            .select("rental_id", "customer_id", "inventory_id", "rental_date",
                    whole_days(F.col("rental_date"), as_of_column(as_of)).alias("days_out")))


OPEN_RENTALS_SQL = """
SELECT rental_id, customer_id, inventory_id, rental_date,
       CAST(trunc((epoch_us(TIMESTAMP '2025-02-28 00:00:00') - epoch_us(rental_date)) / 86400000000.0) AS BIGINT) AS days_out
FROM rental WHERE return_date IS NULL
"""


def overdue_rentals(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                    as_of: AsOf = None) -> DataFrame:
    """Rentals returned after, or still out past, rental_date plus the film's
    rental_duration days; ``hours_late`` to 2 decimals."""
    now = as_of_column(as_of)
    due = (rental.join(inventory.select("inventory_id", "film_id"), "inventory_id")
           .join(film.select("film_id", "rental_duration"), "film_id")
           .withColumn("due_date", F.timestamp_add("DAY", F.col("rental_duration"),
                                                   F.col("rental_date"))))
    returned = F.col("return_date").isNotNull()
    end = F.when(returned, F.col("return_date")).otherwise(now)
    late = F.when(returned, F.col("return_date") > F.col("due_date")).otherwise(F.col("due_date") < now)
    return (due.where(late)
            .select("rental_id", "customer_id", "due_date", returned.alias("returned"),
                    hours_2dp(elapsed_micros(F.col("due_date"), end)).alias("hours_late")))


OVERDUE_RENTALS_SQL = """
WITH d AS (
  SELECT r.rental_id, r.customer_id, r.rental_date + f.rental_duration * INTERVAL 1 DAY AS due_date, r.return_date
  FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id),
l AS (
  SELECT *, epoch_us(COALESCE(return_date, TIMESTAMP '2025-02-28 00:00:00')) - epoch_us(due_date) AS us FROM d
  WHERE (return_date IS NOT NULL AND return_date > due_date) OR (return_date IS NULL AND due_date < TIMESTAMP '2025-02-28 00:00:00'))
SELECT rental_id, customer_id, due_date, return_date IS NOT NULL AS returned,
       CAST(CAST(sign(us) * ((abs(us) + 18000000) // 36000000) AS DECIMAL(22,0)) * 0.01 AS DECIMAL(22,2)) AS hours_late
FROM l
"""


def unpaid_rentals(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Rentals whose id appears in no payment row."""
    paid = payment.where(F.col("rental_id").isNotNull()).select("rental_id").distinct()
    return rental.join(paid, "rental_id", "left_anti").select("rental_id", "customer_id", "rental_date")


UNPAID_RENTALS_SQL = """
SELECT rental_id, customer_id, rental_date FROM rental r
WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = r.rental_id)
"""


def negative_duration_rentals(rental: DataFrame) -> DataFrame:
    """Rentals recorded as returned before they were rented."""
    return (rental.where(F.col("return_date") < F.col("rental_date"))
            .select("rental_id", "rental_date", "return_date"))


NEGATIVE_DURATION_RENTALS_SQL = """
SELECT rental_id, rental_date, return_date FROM rental WHERE return_date < rental_date
"""


def customers_without_rentals(customer: DataFrame, rental: DataFrame) -> DataFrame:
    """Customers who never rented anything, with their active flag."""
    renters = rental.select("customer_id").distinct()
    return customer.join(renters, "customer_id", "left_anti").select("customer_id", "active")


CUSTOMERS_WITHOUT_RENTALS_SQL = """
SELECT customer_id, active FROM rental_customer c
WHERE NOT EXISTS (SELECT 1 FROM rental r WHERE r.customer_id = c.customer_id)
"""


def inactive_customer_rentals(customer: DataFrame, rental: DataFrame) -> DataFrame:
    """Customers not flagged active (flag not 1, null included) who rented: count and last
    rental."""
    per_customer = rental.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rentals"),
                                                     F.max("rental_date").alias("last_rental"))
    inactive = customer.where(~F.coalesce(F.col("active") == 1, F.lit(False)))
    return (inactive.select("customer_id", "active").join(per_customer, "customer_id")
            .select("customer_id", "active", "rentals", "last_rental"))


INACTIVE_CUSTOMER_RENTALS_SQL = """
SELECT c.customer_id, c.active, CAST(COUNT(*) AS BIGINT) AS rentals, MAX(r.rental_date) AS last_rental
FROM rental_customer c JOIN rental r ON r.customer_id = c.customer_id
WHERE c.active IS DISTINCT FROM 1
GROUP BY 1, 2
"""


def customer_summary(customer: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Per customer: rentals, open rentals, first and last rental, total paid (0.00 if none)."""
    rentals = rental.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count_if(F.col("return_date").isNull()).alias("open_rentals"),
        F.min("rental_date").alias("first_rental"), F.max("rental_date").alias("last_rental"))
    paid = payment.groupBy("customer_id").agg(F.sum("amount").alias("total_paid"))
    return (customer.select("customer_id").join(rentals, "customer_id", "left")
            .join(paid, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
                    F.coalesce("open_rentals", F.lit(0)).cast("bigint").alias("open_rentals"),
                    "first_rental", "last_rental",
                    F.coalesce(F.col("total_paid"), F.lit(0)).cast(TOTAL).alias("total_paid")))


CUSTOMER_SUMMARY_SQL = """
WITH r AS (SELECT customer_id, COUNT(*) AS rentals, COUNT(*) FILTER (WHERE return_date IS NULL) AS open_rentals,
                  MIN(rental_date) AS first_rental, MAX(rental_date) AS last_rental FROM rental GROUP BY 1),
p AS (SELECT customer_id, SUM(amount) AS total_paid FROM payment GROUP BY 1)
SELECT c.customer_id, CAST(COALESCE(r.rentals, 0) AS BIGINT) AS rentals,
       CAST(COALESCE(r.open_rentals, 0) AS BIGINT) AS open_rentals, r.first_rental, r.last_rental,
       CAST(COALESCE(p.total_paid, 0) AS DECIMAL(22,2)) AS total_paid
FROM rental_customer c LEFT JOIN r ON r.customer_id = c.customer_id LEFT JOIN p ON p.customer_id = c.customer_id
"""


def copies_out_at(rental: DataFrame, inventory: DataFrame, t: dt.datetime | str) -> DataFrame:
    """(film_id, out_rentals): rentals of each film out at instant ``t``."""
    at = as_of_column(t)
    out = rental.where((F.col("rental_date") <= at)
                       & (F.col("return_date").isNull() | (F.col("return_date") > at)))
    per_copy = out.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .groupBy("film_id").agg(F.sum("n").cast("bigint").alias("out_rentals")))


COPIES_OUT_AT_SQL = """
SELECT i.film_id, CAST(COUNT(*) AS BIGINT) AS out_rentals
FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
WHERE r.rental_date <= TIMESTAMP '2024-06-30 12:00:00'
  AND (r.return_date IS NULL OR r.return_date > TIMESTAMP '2024-06-30 12:00:00')
GROUP BY 1
"""


def peak_concurrent_rentals(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per store, the most rentals out at one instant and the first instant it was reached.

    A rental is out on [rental_date, return_date); open rentals stay out; rentals returned
    no later than they started are never out.
    """
    counted = rental.where(F.col("return_date").isNull()
                           | (F.col("return_date") > F.col("rental_date")))
    events = counted.select("inventory_id", F.explode(F.array(
        F.struct(F.col("rental_date").alias("t"), F.lit(1).alias("d")),
        F.struct(F.col("return_date").alias("t"), F.lit(-1).alias("d")))).alias("e")
    ).where(F.col("e.t").isNotNull()).select("inventory_id", "e.t", "e.d")
    # Instants are nearly unique per copy, so events go straight to their store's totals.
    per_store = (events.join(inventory.select("inventory_id", "store_id"), "inventory_id")
                 .groupBy("store_id", "t").agg(F.sum("d").alias("d")))
    return running_peak(per_store, "store_id", "t", "d").select(
        "store_id", F.col("peak").cast("bigint").alias("peak"),
        F.col("first_reached").alias("first_reached"))


PEAK_CONCURRENT_RENTALS_SQL = """
WITH e AS (
  SELECT i.store_id, r.rental_date AS t, 1 AS d FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
  WHERE r.return_date IS NULL OR r.return_date > r.rental_date
  UNION ALL
  SELECT i.store_id, r.return_date, -1 FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
  WHERE r.return_date > r.rental_date),
s AS (SELECT store_id, t, SUM(d) AS d FROM e GROUP BY 1, 2),
c AS (SELECT store_id, t, SUM(d) OVER (PARTITION BY store_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS n FROM s),
p AS (SELECT store_id, MAX(n) AS peak FROM c GROUP BY 1)
SELECT c.store_id, CAST(p.peak AS BIGINT) AS peak, MIN(c.t) AS first_reached
FROM c JOIN p ON c.store_id = p.store_id AND c.n = p.peak
WHERE p.peak > 0
GROUP BY c.store_id, p.peak
"""


def customer_rental_gaps(rental: DataFrame, bucket_unit: str = "hour") -> DataFrame:
    """For every rental, the same customer's previous rental (by rental_date, then
    rental_id) and the microseconds since it.

    A customer's rentals are ordered inside time buckets (clock hours by default), and each
    bucket's first rental looks up the last rental of the customer's previous non-empty
    bucket; so a customer holding a large share of all rentals is spread over many small
    sorts instead of one window partition.  Only the per-bucket table, one row per customer
    and bucket with rentals, is ordered per customer.
    """
    r = rental.select("rental_id", "customer_id", "rental_date",
                      F.date_trunc(bucket_unit, F.col("rental_date")).alias("bucket"))
    within = Window.partitionBy("customer_id", "bucket").orderBy("rental_date", "rental_id")
    r = (r.withColumn("prev_id", F.lag("rental_id").over(within))
         .withColumn("prev_date", F.lag("rental_date").over(within)))
    last = r.groupBy("customer_id", "bucket").agg(
        F.max(F.struct("rental_date", "rental_id")).alias("last"))
    across = Window.partitionBy("customer_id").orderBy("bucket")
    carried = last.select("customer_id", "bucket", F.lag("last").over(across).alias("carry"))
    joined = r.join(carried, ["customer_id", "bucket"])
    prev_id = F.coalesce(F.col("prev_id"), F.col("carry.rental_id"))
    prev_date = F.coalesce(F.col("prev_date"), F.col("carry.rental_date"))
    return joined.select("rental_id", "customer_id", prev_id.alias("prev_rental_id"),
                         elapsed_micros(prev_date, F.col("rental_date")).alias("gap_micros"))


CUSTOMER_RENTAL_GAPS_SQL = """
SELECT rental_id, customer_id,
       LAG(rental_id) OVER w AS prev_rental_id,
       epoch_us(rental_date) - epoch_us(LAG(rental_date) OVER w) AS gap_micros
FROM rental WINDOW w AS (PARTITION BY customer_id ORDER BY rental_date, rental_id)
"""


def monthly_cohort_retention(rental: DataFrame) -> DataFrame:
    """(cohort_month, month_offset, customers): customers of each first-rental month still
    renting ``month_offset`` months later."""
    active = rental.select("customer_id", month_start(F.col("rental_date")).alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    offset = (F.months_between(F.col("month"), F.col("cohort_month"))).cast("int")
    return (active.join(cohorts, "customer_id")
            .groupBy("cohort_month", offset.alias("month_offset"))
            .agg(F.count(F.lit(1)).alias("customers")))


MONTHLY_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', rental_date) AS DATE) AS month FROM rental),
c AS (SELECT customer_id, MIN(month) AS cohort_month FROM a GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
       CAST(COUNT(*) AS BIGINT) AS customers
FROM a JOIN c USING (customer_id) GROUP BY 1, 2
"""


HOURLY_RENTAL_COUNTS_SQL = """
SELECT date_trunc('hour', rental_date) AS window_start, CAST(COUNT(*) AS BIGINT) AS rentals
FROM rental GROUP BY 1
"""


def late_fees(rental: DataFrame, inventory: DataFrame, film: DataFrame,
              as_of: AsOf = None) -> DataFrame:
    """(rental_id, customer_id, returned, days_late, late_fee) for overdue rentals: every
    started day past the due time is charged the film's rental_rate."""
    now = as_of_column(as_of)
    due = (rental.join(inventory.select("inventory_id", "film_id"), "inventory_id")
           .join(film.select("film_id", "rental_duration", "rental_rate"), "film_id")
           .withColumn("due_date", F.timestamp_add("DAY", F.col("rental_duration"),
                                                   F.col("rental_date"))))
    returned = F.col("return_date").isNotNull()
    late_micros = elapsed_micros(F.col("due_date"), F.when(returned, F.col("return_date")).otherwise(now))
    days = F.ceil(late_micros.cast("decimal(20,0)") / F.lit(MICROS_PER_DAY)).cast("bigint")
    return (due.withColumn("late_micros", late_micros).where(F.col("late_micros") > 0)
            .select("rental_id", "customer_id", returned.alias("returned"), days.alias("days_late"),
                    (days * F.col("rental_rate")).cast(TOTAL).alias("late_fee")))


LATE_FEES_SQL = """
WITH d AS (
  SELECT r.rental_id, r.customer_id, r.return_date, f.rental_rate,
         epoch_us(COALESCE(r.return_date, TIMESTAMP '2025-02-28 00:00:00'))
           - epoch_us(r.rental_date + f.rental_duration * INTERVAL 1 DAY) AS us
  FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id)
SELECT rental_id, customer_id, return_date IS NOT NULL AS returned,
       CAST(ceil(us / 86400000000.0) AS BIGINT) AS days_late,
       CAST(CAST(ceil(us / 86400000000.0) AS BIGINT) * rental_rate AS DECIMAL(22,2)) AS late_fee
FROM d WHERE us > 0
"""


def film_stockouts(rental: DataFrame, inventory: DataFrame, as_of) -> DataFrame:
    """(film_id, store_id, copies, stockouts, hours_sold_out): how often and how long every copy
    of a film in a store was out at once.

    A copy is out from its rental to its return, or to ``as_of`` while it is not returned, and
    once however many of its rentals overlap.  Sold-out periods that touch are one.
    """
    spans = (rental.select("inventory_id", F.col("rental_date").alias("start"),
                           F.coalesce("return_date", as_of_column(as_of)).alias("end"))
             .where(F.col("end") > F.col("start")))
    events = (spans.select("inventory_id", F.explode(F.array(
        F.struct(F.col("start").alias("t"), F.lit(1).alias("d")),
        F.struct(F.col("end").alias("t"), F.lit(-1).alias("d")))).alias("e"))
        .groupBy("inventory_id", "e.t").agg(F.sum("e.d").alias("d")))
    # A copy changes between in and out where its number of open rentals leaves or reaches 0.
    open_rentals = running_total(events, "inventory_id", "t", "d", "month")
    before = F.col("level") - F.col("d")
    changes = open_rentals.select("inventory_id", "t", (
        (F.col("level") > 0).cast("int") - (before > 0).cast("int")).alias("d")).where("d != 0")
    stock = inventory.select("inventory_id", F.struct("film_id", "store_id").alias("shelf"))
    copies = stock.groupBy("shelf").agg(F.count(F.lit(1)).alias("copies"))
    out = running_total(changes.join(stock, "inventory_id").groupBy("shelf", "t").agg(F.sum("d").alias("d"))
                        .where("d != 0"), "shelf", "t", "d", "month")
    # A period begins where the last copy goes out and ends at the shelf's next change, so its
    # length is the sum of its ends minus the sum of its beginnings.
    level = out.join(copies, "shelf").select("shelf", "t", (
        (F.col("level") == F.col("copies")).cast("int")
        - (F.col("level") - F.col("d") == F.col("copies")).cast("int")).alias("edge")).where("edge != 0")
    since_epoch = micros_for_sum(elapsed_micros(F.lit("1970-01-01").cast("timestamp_ntz"), F.col("t")))
    sold_out = level.groupBy("shelf").agg(F.count_if(F.col("edge") > 0).alias("stockouts"),
                                          F.sum(-F.col("edge") * since_epoch).alias("micros"))
    return copies.join(sold_out, "shelf", "left").select(
        "shelf.film_id", "shelf.store_id", "copies", F.coalesce("stockouts", F.lit(0)).alias("stockouts"),
        hours_2dp(F.coalesce("micros", F.lit(0))).alias("hours_sold_out"))
