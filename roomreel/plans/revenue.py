"""Revenue reports.

Every payment row counts as stored (rows exported twice included) unless a report says
otherwise; amounts are summed exactly as decimals.  Payments are reduced per rental (or per
customer) before they meet rental, inventory or the bridge tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomreel.functions.temporal import month_start
from roomreel.plans.rental_paths import customer_cities, film_category_names, paid_per_film
from roomreel.schemas import TOTAL


def revenue_by_month(payment: DataFrame) -> DataFrame:
    """(month, payments, revenue) per calendar month of payment_date."""
    return (payment.groupBy(month_start(F.col("payment_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(TOTAL).alias("revenue")))


REVENUE_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS payments,
       CAST(SUM(amount) AS DECIMAL(22,2)) AS revenue
FROM payment GROUP BY 1
"""


def _paid_per_film_month(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    per_rental = (payment.where(F.col("rental_id").isNotNull())
                  .groupBy("rental_id", month_start(F.col("payment_date")).alias("month"))
                  .agg(F.sum("amount").alias("amount")))
    per_copy = (per_rental.join(rental.select("rental_id", "inventory_id"), "rental_id")
                .groupBy("inventory_id", "month").agg(F.sum("amount").alias("amount")))
    return (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .groupBy("film_id", "month").agg(F.sum("amount").alias("amount")))


def revenue_by_category_month(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                              film_category: DataFrame, category: DataFrame) -> DataFrame:
    """(month, category_name, revenue): payments credited in full to each category of the
    rented film."""
    return (_paid_per_film_month(payment, rental, inventory)
            .join(film_category_names(film_category, category), "film_id")
            .groupBy("month", "category_name")
            .agg(F.sum("amount").cast(TOTAL).alias("revenue")))


REVENUE_BY_CATEGORY_MONTH_SQL = """
SELECT CAST(date_trunc('month', p.payment_date) AS DATE) AS month, c.name AS category_name,
       CAST(SUM(p.amount) AS DECIMAL(22,2)) AS revenue
FROM payment p JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN film_category fc ON i.film_id = fc.film_id
JOIN category c ON fc.category_id = c.category_id
GROUP BY 1, 2
"""


def revenue_by_city(payment: DataFrame, customer: DataFrame, address: DataFrame,
                    city: DataFrame) -> DataFrame:
    """(city_id, city, payments, revenue) by the city of the paying customer."""
    per_customer = payment.groupBy("customer_id").agg(F.count(F.lit(1)).alias("payments"),
                                                      F.sum("amount").alias("revenue"))
    return (per_customer.join(customer_cities(customer, address, city), "customer_id")
            .groupBy("city_id", "city")
            .agg(F.sum("payments").cast("bigint").alias("payments"),
                 F.sum("revenue").cast(TOTAL).alias("revenue")))


REVENUE_BY_CITY_SQL = """
SELECT ci.city_id, ci.city, CAST(COUNT(*) AS BIGINT) AS payments, CAST(SUM(p.amount) AS DECIMAL(22,2)) AS revenue
FROM payment p JOIN rental_customer cu ON p.customer_id = cu.customer_id
JOIN address a ON cu.address_id = a.address_id
JOIN city ci ON a.city_id = ci.city_id
GROUP BY 1, 2
"""


def actor_revenue(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                  film_actor: DataFrame) -> DataFrame:
    """(actor_id, revenue): payments credited in full to every actor of the rented film."""
    return (paid_per_film(payment, rental, inventory)
            .join(film_actor.select("actor_id", "film_id"), "film_id")
            .groupBy("actor_id").agg(F.sum("amount").cast(TOTAL).alias("revenue")))


ACTOR_REVENUE_SQL = """
SELECT fa.actor_id, CAST(SUM(p.amount) AS DECIMAL(22,2)) AS revenue
FROM payment p JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN film_actor fa ON i.film_id = fa.film_id
GROUP BY 1
"""


def rolling_7day_revenue(payment: DataFrame, days: int = 7) -> DataFrame:
    """(day, revenue, revenue_7d): daily revenue and the total over the trailing ``days``
    calendar days.  Each daily total is fanned out to the days whose window holds it, so the
    trailing sum is an ordinary distributed aggregation rather than one ordered window."""
    daily = (payment.groupBy(F.col("payment_date").cast("date").alias("day"))
             .agg(F.sum("amount").alias("revenue")))
    fanned = daily.select(F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1)))
                          .alias("day"), F.col("revenue").alias("part"))
    trailing = fanned.groupBy("day").agg(F.sum("part").alias("revenue_7d"))
    return daily.join(trailing, "day").select(
        "day", F.col("revenue").cast(TOTAL).alias("revenue"),
        F.col("revenue_7d").cast(TOTAL).alias("revenue_7d"))


ROLLING_7DAY_REVENUE_SQL = """
WITH d AS (SELECT CAST(payment_date AS DATE) AS day, SUM(amount) AS revenue FROM payment GROUP BY 1)
SELECT a.day, CAST(a.revenue AS DECIMAL(22,2)) AS revenue, CAST(SUM(b.revenue) AS DECIMAL(22,2)) AS revenue_7d
FROM d a JOIN d b ON b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.day, a.revenue
"""


def revenue_rollup_by_store_month(payment: DataFrame, rental: DataFrame,
                                  inventory: DataFrame) -> DataFrame:
    """(store_id, month, revenue) per store and month, plus store totals (month null) and a
    grand total (both null)."""
    per_copy_month = (payment.where(F.col("rental_id").isNotNull())
                      .groupBy("rental_id", month_start(F.col("payment_date")).alias("month"))
                      .agg(F.sum("amount").alias("amount"))
                      .join(rental.select("rental_id", "inventory_id"), "rental_id")
                      .groupBy("inventory_id", "month").agg(F.sum("amount").alias("amount")))
    per_store = (per_copy_month.join(inventory.select("inventory_id", "store_id"), "inventory_id")
                 .groupBy("store_id", "month").agg(F.sum("amount").alias("amount")))
    return (per_store.rollup("store_id", "month")
            .agg(F.sum("amount").cast(TOTAL).alias("revenue")))


REVENUE_ROLLUP_BY_STORE_MONTH_SQL = """
SELECT i.store_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS month,
       CAST(SUM(p.amount) AS DECIMAL(22,2)) AS revenue
FROM payment p JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id
GROUP BY ROLLUP (i.store_id, CAST(date_trunc('month', p.payment_date) AS DATE))
"""


def payment_dedup(payment: DataFrame) -> DataFrame:
    """One row per distinct payment row; rows equal in every column (nulls equal) collapse."""
    return payment.distinct()


PAYMENT_DEDUP_SQL = "SELECT DISTINCT * FROM payment"


def duplicate_payment_rows(payment: DataFrame) -> DataFrame:
    """(payment_id, copies) for payment ids held by more than one row."""
    return (payment.groupBy("payment_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


DUPLICATE_PAYMENT_ROWS_SQL = """
SELECT payment_id, CAST(COUNT(*) AS BIGINT) AS copies FROM payment GROUP BY 1 HAVING COUNT(*) > 1
"""


def multiply_paid_rentals(payment: DataFrame) -> DataFrame:
    """(rental_id, payments, total) for rentals with at least two distinct payment ids;
    rows repeated in full count once."""
    return (payment.where(F.col("rental_id").isNotNull()).distinct()
            .groupBy("rental_id")
            .agg(F.count_distinct("payment_id").alias("payments"),
                 F.sum("amount").cast(TOTAL).alias("total"))
            .where(F.col("payments") >= 2))


MULTIPLY_PAID_RENTALS_SQL = """
SELECT rental_id, CAST(COUNT(DISTINCT payment_id) AS BIGINT) AS payments, CAST(SUM(amount) AS DECIMAL(22,2)) AS total
FROM (SELECT DISTINCT * FROM payment WHERE rental_id IS NOT NULL)
GROUP BY 1 HAVING COUNT(DISTINCT payment_id) >= 2
"""


DAILY_CATEGORY_REVENUE_SQL = """
SELECT CAST(p.payment_date AS DATE) AS day, c.name AS category_name, CAST(SUM(p.amount) AS DECIMAL(22,2)) AS revenue
FROM payment p JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN film_category fc ON i.film_id = fc.film_id
JOIN category c ON fc.category_id = c.category_id
GROUP BY 1, 2
"""


def staff_revenue_by_month(payment: DataFrame) -> DataFrame:
    """(staff_id, month, payments, revenue): what each staff member took in per month."""
    return (payment.groupBy("staff_id", month_start(F.col("payment_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(TOTAL).alias("revenue")))


STAFF_REVENUE_BY_MONTH_SQL = """
SELECT staff_id, CAST(date_trunc('month', payment_date) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS payments,
       CAST(SUM(amount) AS DECIMAL(22,2)) AS revenue
FROM payment GROUP BY 1, 2
"""
