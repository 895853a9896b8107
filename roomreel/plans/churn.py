"""Customer churn score: the likelihood that a rental customer is inactive.

Features are per-customer aggregates of rental and payment history, computed with grouped
aggregations (each fact table is reduced to one row per customer before it meets the
customer table).  A logistic regression is fitted with Spark ML on customers whose active
flag is known (1 active, 0 inactive), with classes weighted to their inverse frequency,
and every customer is scored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomreel.functions.temporal import MICROS_PER_DAY, MICROS_PER_HOUR, as_of_column, elapsed_micros

FEATURES = ["never_rented", "rentals", "open_rentals", "days_since_last_rental", "tenure_days",
            "avg_rental_hours", "recent_rentals", "payments", "total_paid", "refunds",
            "avg_payment"]


def customer_features(customer: DataFrame, rental: DataFrame, payment: DataFrame,
                      as_of: dt.datetime | str | None = None, recent_days: int = 90) -> DataFrame:
    """One row per customer: customer_id, active, label (1.0 inactive, 0.0 active, null
    unknown) and the numeric ``FEATURES`` (nulls filled with 0)."""
    now = as_of_column(as_of)
    since = elapsed_micros(F.col("rental_date"), now)
    r = rental.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count_if(F.col("return_date").isNull()).alias("open_rentals"),
        (F.min(since) / F.lit(MICROS_PER_DAY)).alias("days_since_last_rental"),
        (F.avg(elapsed_micros(F.col("rental_date"), F.col("return_date")))
         / F.lit(MICROS_PER_HOUR)).alias("avg_rental_hours"),
        F.count_if(since <= F.lit(recent_days * MICROS_PER_DAY)).alias("recent_rentals"))
    p = payment.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("double").alias("total_paid"),
        F.count_if(F.col("amount") < 0).alias("refunds"),
        F.avg("amount").cast("double").alias("avg_payment"))
    base = customer.select(
        "customer_id", "active",
        F.when(F.col("active") == 0, 1.0).when(F.col("active") == 1, 0.0).alias("label"),
        F.datediff(now.cast("date"), F.col("create_date")).alias("tenure_days"))
    out = base.join(r, "customer_id", "left").join(p, "customer_id", "left")
    # Sets those without a last rental apart from those who rented today.
    out = out.withColumn("never_rented", F.col("rentals").isNull())
    return out.select("customer_id", "active", "label",
                      *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def fit_churn_model(features: DataFrame, max_iter: int = 50) -> PipelineModel:
    """Fit the scaler and weighted logistic regression on labelled customers."""
    labelled = features.where(F.col("label").isNotNull())
    share = labelled.agg(F.avg("label")).first()[0] or 0.5
    share = min(max(share, 1e-6), 1 - 1e-6)
    weighted = labelled.withColumn(
        "weight", F.when(F.col("label") == 1.0, 0.5 / share).otherwise(0.5 / (1 - share)))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           maxIter=max_iter, regParam=0.01)])
    return pipeline.fit(weighted)


def score_customers(model: PipelineModel, features: DataFrame) -> DataFrame:
    """(customer_id, active, churn_score): modelled probability of being inactive."""
    scored = model.transform(features)
    return scored.select("customer_id", "active",
                         vector_to_array("probability")[1].alias("churn_score"))


def customer_churn_score(customer: DataFrame, rental: DataFrame, payment: DataFrame,
                         as_of: dt.datetime | str | None = None) -> DataFrame:
    features = customer_features(customer, rental, payment, as_of).checkpoint()
    return score_customers(fit_churn_model(features), features)
