"""Physical plans: filters and columns reach the scan, no Python per row,
no single-task window over customers."""

import re

import pytest

from oracle import data_dir
from retailscope import jobs
from retailscope.operators import customers, dashboard, products, quality
from retailscope.sources import feed
from retailscope.sources.sales import SALES_COLUMNS, SALES_SCHEMA


def plan(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

BATCH_REPORTS = [
    "top_products", "category_revenue", "price_bands", "category_product_summary",
    "category_performance", "category_month_pivot", "cross_category_pairs",
    "payment_performance", "location_summary", "top_customer_locations", "top_customers",
    "buyer_segments", "customer_lifetime_value", "customer_journey", "customer_funnel",
    "cohort_retention", "cohort_revenue", "sales_overview", "monthly_performance",
    "weekly_sales", "holiday_sales", "late_arrivals_report", "duplicate_rows",
    "drop_duplicate_rows", "feed_replayed_files", "dashboard_summary", "date_dimension",
    "treemap_totals", "customer_survival_curve", "unusual_sales_days",
]


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_python_evaluation(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("rows", [feed.ingest_order_feed, feed.feed_quarantine])
def test_feed_is_parsed_by_built_in_functions(spark, rows):
    text = plan(rows(jobs.order_feed(spark, data_dir("sf0.001"))))
    assert "Aggregate" in text and not any(node in text for node in PYTHON_NODES)


def test_year_filter_and_columns_reach_the_scan(spark):
    text = plan(jobs.category_month_pivot(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2025-01-01)" in text
    assert "ReadSchema: struct<order_date:date,category:string,total_sales:decimal(18,2)>" in text


def test_top_k_moves_only_k_rows_per_partition(spark):
    text = plan(jobs.top_products(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text
    assert "ReadSchema: struct<product:string,total_sales:decimal(18,2)>" in text


def test_rank_filter_is_applied_before_the_single_task(spark):
    text = plan(jobs.top_locations(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_no_single_task_reads_customer_rows_for_rfm_tiles(spark):
    sales = jobs.sales(spark, data_dir("sf0.01"))
    text = plan(customers.rfm_segments(sales, bucket_rows=500))
    single = re.findall(r"Exchange\nInput \[\d+\]: \[(.*?)\]\nArguments: SinglePartition", text)
    assert single and all(re.sub(r"#\w+", "", columns) == "_range, _rows" for columns in single)


def test_purge_keeps_null_ids_out_of_the_join(spark):
    text = plan(quality.purge_duplicated_orders(jobs.sales(spark, data_dir("sf0.001"))))
    assert "LeftAnti" in text and "Union" in text


def test_only_rows_whose_hash_repeats_are_compared_in_full(spark):
    sales = jobs.sales(spark, data_dir("sf0.001"))
    for report in (quality.duplicate_rows(sales), quality.drop_duplicate_rows(sales),
                   quality.redelivered_rows(jobs.order_lines(spark, data_dir("sf0.001")))):
        assert "LeftSemi" in plan(report)


def test_rows_that_only_share_a_hash_are_no_copies(spark):
    # Spark's hash skips NULLs, so these two rows have the same one.
    row = {c: None for c in SALES_COLUMNS}
    sales = spark.createDataFrame([row | {"product": "Mug"}, row | {"category": "Mug"}], SALES_SCHEMA)
    assert quality.split_repeated(sales)[1].count() == 2
    assert quality.duplicate_rows(sales).count() == 0 and quality.drop_duplicate_rows(sales).count() == 2
    assert quality.purge_duplicated_orders(sales).count() == 2


def test_order_ids_are_not_multiplied_to_count_them(spark):
    sales = jobs.sales(spark, data_dir("sf0.001"))
    assert "Expand" not in plan(dashboard.dashboard_summary(sales))
    assert not re.search(r"Expand[^\n]*order_id", plan(products.treemap_totals(sales)))
