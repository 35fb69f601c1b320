"""Churn propensity: the chance that a customer does not buy again soon.

A logistic regression is trained on what was known at a past cutoff
(recency, frequency, spend, tenure, buying rhythm and cancellations up to
the cutoff) against what happened next (no order in the following
``horizon_days``), then applied to the same features as of today. Features
for both dates come from one grouped pass over the sales rows, kept as a table
of customers, and the model is fitted with Spark ML, so training is distributed too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.session import stable

FEATURES = ["recency_days", "log_orders", "log_revenue", "tenure_days", "recency_to_gap",
            "cancelled_share"]


def _order_features(cutoff: Column, prefix: str) -> list[Column]:
    """Aggregates of one order over its rows dated on or before ``cutoff``."""
    d = F.col("order_date")
    known = d <= cutoff
    return [
        F.max(F.when(known, d)).alias(f"{prefix}_last"),
        F.min(F.when(known, d)).alias(f"{prefix}_first"),
        F.sum(F.when(known, F.col("total_sales"))).alias(f"{prefix}_revenue"),
        F.count_if(known).alias(f"{prefix}_rows"),
        F.count_if(known & (F.col("status") == "Cancelled")).alias(f"{prefix}_cancelled"),
    ]


def _customer_features(prefix: str) -> list[Column]:
    """The same aggregates of a customer, from those of each order; rows without an order id are no order."""
    return [
        F.max(f"{prefix}_last").alias(f"{prefix}_last"),
        F.min(f"{prefix}_first").alias(f"{prefix}_first"),
        F.count_if(F.col("order_id").isNotNull() & (F.col(f"{prefix}_rows") > 0)).alias(f"{prefix}_orders"),
        F.sum(f"{prefix}_revenue").cast("decimal(28,2)").alias(f"{prefix}_revenue"),
        F.sum(f"{prefix}_rows").alias(f"{prefix}_rows"),
        F.sum(f"{prefix}_cancelled").alias(f"{prefix}_cancelled"),
    ]


def _shape(prefix: str, cutoff: Column) -> list[Column]:
    last, first = F.col(f"{prefix}_last"), F.col(f"{prefix}_first")
    orders = F.col(f"{prefix}_orders").cast("double")
    recency = F.datediff(cutoff, last).cast("double")
    tenure = F.datediff(cutoff, first).cast("double")
    gap = F.datediff(last, first).cast("double") / F.greatest(orders - 1, F.lit(1.0))
    return [
        recency.alias("recency_days"),
        F.log1p(orders).alias("log_orders"),
        F.log1p(F.greatest(F.coalesce(F.col(f"{prefix}_revenue").cast("double"), F.lit(0.0)),
                           F.lit(0.0))).alias("log_revenue"),
        tenure.alias("tenure_days"),
        (recency / (gap + 1.0)).alias("recency_to_gap"),
        (F.col(f"{prefix}_cancelled").cast("double")
         / F.greatest(F.col(f"{prefix}_rows").cast("double"), F.lit(1.0))).alias("cancelled_share"),
    ]


def churn_frames(sales: DataFrame, as_of: dt.date, horizon_days: int = 90):
    """Training rows (features at ``as_of - horizon``, label) and scoring rows
    (features at ``as_of``), from one grouped pass.

    Rows are summed per order first, which counts a customer's orders without
    doubling the rows and spreads a customer with very many of them."""
    train_cut = F.lit(as_of - dt.timedelta(days=horizon_days))
    score_cut = F.lit(as_of)
    d = F.col("order_date")
    after = (d > train_cut) & (d <= score_cut)
    per_order = sales.groupBy("customer_name", "order_id").agg(
        *_order_features(train_cut, "t"), *_order_features(score_cut, "s"),
        F.count_if(after).alias("later_rows"))
    per_customer = stable(per_order.groupBy("customer_name").agg(
        *_customer_features("t"), *_customer_features("s"), F.sum("later_rows").alias("later_rows")))
    train = (per_customer.where(F.col("t_rows") > 0)
             .select("customer_name", *_shape("t", train_cut),
                     F.when(F.col("later_rows") == 0, 1.0).otherwise(0.0).alias("label")))
    score = (per_customer.where(F.col("s_rows") > 0)
             .select("customer_name", *_shape("s", score_cut),
                     F.col("s_orders").alias("orders"),
                     F.col("s_revenue").alias("revenue")))
    return train, score


def fit_churn_model(train: DataFrame):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, model]).fit(train)


def churn_probability(model, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.withColumn("churn_probability", vector_to_array("probability")[1])


def churn_propensity(sales: DataFrame, as_of: dt.date | None = None,
                     horizon_days: int = 90) -> DataFrame:
    """Per customer: recency, orders, revenue, churn probability and risk band.

    ``as_of`` defaults to the latest order date in the table, so the model
    is trained on the most recent window whose outcome is known.
    """
    if as_of is None:
        as_of = sales.agg(F.max("order_date")).first()[0]
    if as_of is None:
        return sales.sparkSession.createDataFrame(
            [], "customer_name string, recency_days int, orders bigint, revenue decimal(28,2), "
                "churn_probability double, churn_risk string")
    train, score = churn_frames(sales, as_of, horizon_days)
    model = fit_churn_model(train)
    p = F.col("churn_probability")
    return (churn_probability(model, score)
            .select("customer_name", F.col("recency_days").cast("int").alias("recency_days"),
                    "orders", "revenue", "churn_probability",
                    F.when(p >= 0.7, "High").when(p >= 0.4, "Medium").otherwise("Low")
                    .alias("churn_risk")))
