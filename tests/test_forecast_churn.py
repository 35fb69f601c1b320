"""Held-out accuracy of the forecast and the churn model."""

import datetime as dt
import math
import random
from decimal import Decimal

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from oracle import data_dir
from retailscope import jobs
from retailscope.operators import churn, forecast
from retailscope.sources.sales import SALES_SCHEMA

SEASON = [0.8, 0.6, 0.85, 0.9, 0.95, 0.9, 1.0, 1.0, 0.95, 1.05, 1.3, 1.7]


def synthetic_sales(spark, years=4, growth=0.1, seed=1):
    """Made-up daily sales with a December peak, a February low and steady growth."""
    rng = random.Random(seed)
    rows = []
    day = dt.date(2021, 1, 1)
    while day < dt.date(2021 + years, 1, 1):
        level = 1000 * (1 + growth) ** ((day - dt.date(2021, 1, 1)).days / 365)
        amount = level * SEASON[day.month - 1] * rng.uniform(0.7, 1.3)
        cents = Decimal(round(amount, 2)).quantize(Decimal("0.01"))
        rows.append((f"O{len(rows)}", day, "P", "C", cents, 1, cents, f"c{rng.randint(1, 50)}",
                     "X", "Card", "Completed"))
        day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, SALES_SCHEMA)


def test_forecast_holds_out_the_last_year(spark):
    sales = synthetic_sales(spark)
    history = sales.where(F.col("order_date") < "2024-01-01")
    fc = {r["month"]: r["forecast_sales"] for r in forecast.sales_forecast(history).collect()}
    actual = {f"{r['idx'] // 12:04d}-{r['idx'] % 12 + 1:02d}": float(r["sales"])
              for r in forecast.monthly_totals(sales).collect()}
    errors = [abs(fc[m] - actual[m]) / actual[m] for m in fc]
    assert len(errors) == 12
    assert sum(errors) / len(errors) < 0.08


def test_forecast_on_the_sales_table(spark):
    sales = jobs.sales(spark, data_dir("sf0.01"))
    rows = forecast.sales_forecast(sales).collect()
    assert [r["month"] for r in rows][:2] == ["2026-01", "2026-02"]
    dec = [r for r in rows if r["month"].endswith("-12")][0]
    feb = [r for r in rows if r["month"].endswith("-02")][0]
    assert dec["forecast_sales"] > feb["forecast_sales"]


def test_churn_model_ranks_a_later_window(spark):
    sales = jobs.sales(spark, data_dir("sf0.01"))
    as_of = dt.date(2025, 12, 31)
    train, _ = churn.churn_frames(sales, as_of - dt.timedelta(days=90))
    held_out, _ = churn.churn_frames(sales, as_of)
    model = churn.fit_churn_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(held_out))
    assert auc > 0.75


def test_churn_output_per_customer(spark):
    sales = jobs.sales(spark, data_dir("sf0.001"))
    out = churn.churn_propensity(sales)
    assert out.count() == sales.select("customer_name").distinct().count()
    probs = [r["churn_probability"] for r in out.collect()]
    assert all(0.0 <= p <= 1.0 and not math.isnan(p) for p in probs)


def test_churn_counts_orders_and_revenue_once(spark):
    sales = jobs.sales(spark, data_dir("sf0.001"))
    out = churn.churn_propensity(sales).select("customer_name", "orders", "revenue")
    expected = sales.where("order_date is not null").groupBy("customer_name").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("total_sales").alias("revenue"))
    assert sorted(out.collect(), key=str) == sorted(expected.collect(), key=str)


def test_forecast_level_of_a_short_history(spark):
    rows = [(dt.date(2025, month, 5), Decimal("1200.00")) for month in (1, 2, 3)]
    sales = spark.createDataFrame(rows, "order_date date, total_sales decimal(18,2)")
    assert forecast.sales_forecast(sales).first().forecast_sales == 1200.0
