"""Integrity checks on tables with planted violations, and the churn model's held-out
accuracy on built customers (all rows made up)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from roomreel.plans.churn import customer_features, fit_churn_model, score_customers
from roomreel.plans import integrity
from roomreel.plans.integrity import check_names, integrity_report
from roomreel.session import fresh_dir
from roomreel.sources.tables import RentalTables, read_table


def test_integrity_counts_planted_violations(spark, sf001):
    tables = RentalTables(spark, sf001)
    clean = integrity_report(spark, tables, fresh_dir(spark, "q")).collect()
    assert {r.check for r in clean} == set(check_names())
    base = {r.check: r.violations for r in clean}

    class Planted(RentalTables):
        @property
        def rental(self):
            r = read_table(spark, sf001, "rental")
            return r.unionByName(r.limit(2)).unionByName(
                r.limit(1).selectExpr("rental_id + 10000000 as rental_id", "rental_date",
                                      "999999999 as inventory_id", "customer_id", "return_date",
                                      "staff_id", "last_update"))

    got = {r.check: r.violations
           for r in integrity_report(spark, Planted(spark, sf001), fresh_dir(spark, "q")).collect()}
    assert got["duplicate_key:rental.rental_id"] == base["duplicate_key:rental.rental_id"] + 2
    assert got["orphan:rental.inventory_id"] == base["orphan:rental.inventory_id"] + 1


def test_churn_model_separates_held_out_customers(spark):
    now = dt.datetime(2025, 2, 28)
    customers, rentals, payments = [], [], []
    rid = 0
    for cid in range(1, 401):
        inactive = cid % 4 == 0
        customers.append((cid, 0 if inactive else 1, dt.date(2020, 1, 1)))
        last = now - dt.timedelta(days=400 if inactive else 5)
        for k in range(3 if inactive else 12):
            rid += 1
            start = last - dt.timedelta(days=7 * k)
            rentals.append((rid, start, 1, cid, start + dt.timedelta(days=2), 1, start))
            payments.append((rid, cid, 1, rid, Decimal("3.99"), start))
    customer = spark.createDataFrame(customers, "customer_id bigint, active int, create_date date")
    rental = spark.createDataFrame(rentals, "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, "
                                   "customer_id bigint, return_date timestamp_ntz, staff_id int, last_update timestamp_ntz")
    payment = spark.createDataFrame(payments, "payment_id bigint, customer_id bigint, staff_id int, "
                                    "rental_id bigint, amount decimal(12,2), payment_date timestamp_ntz")
    features = customer_features(customer, rental, payment, now)
    train, test = features.randomSplit([0.7, 0.3], seed=7)
    model = fit_churn_model(train)
    scored = score_customers(model, test).collect()
    correct = sum((r.churn_score > 0.5) == (r.active == 0) for r in scored)
    assert correct / len(scored) > 0.95
    assert all(0.0 <= r.churn_score <= 1.0 for r in scored)


def test_churn_tells_customers_who_never_rented_from_recent_ones(spark):
    now = dt.datetime(2025, 2, 28)
    # Every other customer rented today and is active; the rest never rented and left.
    customer = spark.createDataFrame([(i, i % 2, dt.date(2020, 1, 1)) for i in range(200)],
                                     "customer_id bigint, active int, create_date date")
    rental = spark.createDataFrame([(i, now, i, None) for i in range(1, 200, 2)],
                                   "rental_id bigint, rental_date timestamp_ntz, customer_id bigint, return_date timestamp_ntz")
    payment = spark.createDataFrame([], "customer_id bigint, amount decimal(12,2)")
    features = customer_features(customer, rental, payment, now).drop("rentals").selectExpr(
        "*", "0D AS rentals").withColumns({"open_rentals": F.lit(0.0), "recent_rentals": F.lit(0.0)})
    scored = score_customers(fit_churn_model(features), features).collect()
    assert all((r.churn_score > 0.5) == (r.active == 0) for r in scored)


def test_each_check_counts_and_keeps_its_rows(spark, sf001):
    """Built tables in which every row's faults are known."""
    class Built(RentalTables):
        @property
        def film(self):
            return spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "film_id bigint")

        @property
        def inventory(self):
            return spark.createDataFrame([(1, 1), (2, 9), (3, None), (3, 9)], "inventory_id bigint, film_id bigint")

        @property
        def film_category(self):
            return spark.createDataFrame([(1, 1), (1, 1), (1, None), (1, None), (2, 1)], "film_id bigint, category_id bigint")

        @property
        def payment(self):
            return spark.createDataFrame([(1, None, None)] * 4 + [(2, None, -5)] * 2 + [(3, None, -5)],
                                         "payment_id bigint, customer_id bigint, rental_id bigint")

    folder = fresh_dir(spark, "q")
    got = {r.check: r.violations for r in integrity_report(spark, Built(spark, sf001), folder).collect()}
    kept = {r.check: r["count"] for r in spark.read.parquet(folder).groupBy("check").count().collect()}
    expected = {"duplicate_key:film.film_id": (1, 3), "null_key:film.film_id": (2, 2),
                "orphan:inventory.film_id": (2, 2), "duplicate_key:inventory.inventory_id": (1, 2),
                "duplicate_key:film_category.film_id+category_id": (1, 2), "orphan:film_category.film_id": (0, 0),
                "repeated_row:payment": (4, 2), "orphan:payment.rental_id": (3, 3), "orphan:payment.customer_id": (0, 0)}
    assert {check: (got[check], kept.get(check, 0)) for check in expected} == expected


def test_whole_rows_are_not_shuffled_to_check_their_keys(spark, sf001):
    tables = RentalTables(spark, sf001)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # the tables count as large, their failing keys don't
        _, counts = integrity._count_keys(spark, tables)
        rows = integrity.violations(spark, tables, counts).where("check NOT LIKE 'repeated_row%'")
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and "hashpartitioning(rental_id" not in plan and "hashpartitioning(inventory_id" not in plan
