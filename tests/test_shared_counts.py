"""Counts and totals that several reports share are computed once, with the same results."""

import datetime as dt
import re

from pyspark.sql import functions as F

from edge_rows import edge_sales
from retailscope.operators import customers, dashboard, locations, products, trends
from retailscope.operators.distinct import LEVELS, distinct_counts
from retailscope.plans import refresh
from test_plans import plan


def rows(df):
    return sorted(map(str, df.collect()))


def test_counts_of_all_levels_equal_separate_distinct_counts(spark):
    sales = edge_sales(spark)
    for column in ("order_id", "customer_name"):
        counted = distinct_counts(sales, column, list(LEVELS))
        by_month = sales.withColumn("month", F.trunc("order_date", "month"))
        for level, keys in LEVELS.items():
            expected = by_month.where(F.col(column).isNotNull()).groupBy(*keys).agg(F.count_distinct(column).alias("n"))
            assert rows(counted.where(F.col("level") == level).select(*keys, "n")) == rows(expected)


def test_reports_with_shared_counts_read_no_ids(spark):
    sales = edge_sales(spark)
    counts = refresh.shared_counts(sales)
    for report in (trends.sales_overview, trends.monthly_performance, products.category_product_summary,
                   products.category_performance, locations.location_summary,
                   lambda sales, counts=None: dashboard.dashboard_summary(sales, counts=counts)):
        shared = report(sales, counts=counts)
        assert rows(shared) == rows(report(sales))
        exchanged = " ".join(re.findall(r"Exchange\nInput \[\d+\]: \[(.*?)\]", plan(shared)))
        assert "order_id" not in exchanged and "customer_name" not in exchanged


def test_customer_reports_read_kept_totals(spark):
    sales = edge_sales(spark)
    day = dt.date(2026, 1, 1)
    reports = (lambda: customers.rfm_metrics(sales, day), lambda: customers.customer_lifetime_value(sales),
               lambda: customers.customer_funnel(sales))
    alone = [rows(report()) for report in reports]
    with refresh.kept_on_disk(customers.customer_totals(sales)):
        assert all("InMemoryTableScan" in plan(report()) for report in reports)
        assert [rows(report()) for report in reports] == alone
    assert "InMemoryTableScan" not in plan(reports[0]())
