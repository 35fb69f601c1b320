"""Whole-layer runs: the nightly refresh and the purge-then-report run.

Both write every output under one run folder and return a manifest of what
they wrote (name, path, rows), counted by reading the outputs back. Each
intermediate table is written before it is reused, which cuts lineage and
means a lost executor costs at most the step in flight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.operators import (
    calendar, cohorts, customers, dashboard, locations, payments, products, quality, trends)
from retailscope.operators.distinct import distinct_counts
from retailscope.plans import incremental, publish
from retailscope.session import stable
from retailscope.sources.sales import SALES_COLUMNS, SALES_SCHEMA


# Independent outputs written at once; Spark schedules the concurrent jobs
# over the same executors, which keeps them busy between small stages.
PARALLEL_WRITES = 4


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def _write_all(outputs: dict[str, Callable[[], DataFrame]], root: str,
               parallel: int = PARALLEL_WRITES) -> dict[str, str]:
    """Build and write each output under ``root``; return name -> path."""
    paths = {name: f"{root}/{name}" for name in outputs}
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [pool.submit(lambda n=name: _write(outputs[n](), paths[n])) for name in outputs]
        for f in futures:
            f.result()
    return paths


def _manifest(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    parts = [spark.read.parquet(path).agg(F.lit(name).alias("output"), F.lit(path).alias("path"),
                                          F.count(F.lit(1)).alias("row_count"))
             for name, path in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shared_counts(sales: DataFrame) -> dict[str, DataFrame]:
    """Distinct orders and customers at all levels that reports show, counted once for all of them."""
    return {"order_id": stable(distinct_counts(sales, "order_id", ["total", "month", "category", "product", "location"])),
            "customer_name": stable(distinct_counts(sales, "customer_name", ["total", "month", "location"]))}


@contextmanager
def kept_on_disk(*tables: DataFrame) -> Iterator[None]:
    """While this lasts, reports that contain one of the tables read it instead of computing it again."""
    for table in tables:
        table.persist(StorageLevel.DISK_ONLY).count()
    try:
        yield
    finally:
        for table in tables:
            table.unpersist()


def dashboard_tables(sales: DataFrame, holidays: DataFrame,
                     counts: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Every table behind the dashboards, keyed by output name."""
    return {
        "date_dimension": calendar.calendar_for(sales, holidays),
        "monthly_sales_view": trends.monthly_sales(sales),
        "dashboard_sales_overview": trends.sales_overview(sales, counts),
        "dashboard_configuration": dashboard.dashboard_summary(sales, counts=counts),
        "category_month_pivot": products.category_month_pivot(sales),
        "location_summary": locations.location_summary(sales, counts),
        "moving_averages": trends.moving_averages(sales),
        "customer_funnel": customers.customer_funnel(sales),
        "category_product_summary": products.category_product_summary(sales, counts),
        "rfm_segment_share": customers.rfm_segment_share(sales),
        "buyer_segment_summary": customers.buyer_segment_summary(sales),
    }


def nightly_sales_refresh(base: DataFrame, feed: DataFrame, holidays: DataFrame,
                          table_dir: str, run_dir: str) -> DataFrame:
    """Load the feed, remove duplicate rows, rebuild the calendar, rewrite
    every dashboard table and the CSV exports.

    The feed load appends to the sales table in ``table_dir`` and is safe to
    rerun; everything else is written fresh under ``run_dir``.
    """
    spark = base.sparkSession
    loaded = incremental.append_feed_to_sales(base, feed, table_dir)
    clean_path = f"{run_dir}/clean_sales"
    _write(quality.drop_duplicate_rows(loaded.select(*SALES_COLUMNS)), clean_path)
    clean = spark.read.schema(SALES_SCHEMA).parquet(clean_path)
    written = {"clean_sales": clean_path}
    counts = shared_counts(clean)
    with kept_on_disk(customers.customer_totals(clean)):
        tables = dashboard_tables(clean, holidays, counts)
        written.update(_write_all({name: (lambda df=df: df) for name, df in tables.items()},
                                  f"{run_dir}/dashboard"))
    bundle = publish.export_report_bundle(clean, f"{run_dir}/exports", counts)
    manifest = _manifest(spark, written)
    return manifest.unionByName(publish.read_back_csv(
        spark, f"{run_dir}/exports", bundle).withColumnRenamed("report", "output"))


def script_reports(sales: DataFrame, holidays: DataFrame,
                   counts: dict[str, DataFrame] | None = None) -> dict[str, Callable[[], DataFrame]]:
    """The full report set, in its usual running order."""
    return {
        "top_products": lambda: products.top_products(sales),
        "category_revenue": lambda: products.category_revenue(sales),
        "payment_status_totals": lambda: payments.payment_status_totals(sales),
        "payment_status_counts": lambda: payments.payment_status_counts(sales),
        "price_range": lambda: products.price_range(sales),
        "price_bands": lambda: products.price_bands(sales),
        "top_customers": lambda: customers.top_customers(sales),
        "top_locations": lambda: locations.top_locations(sales),
        "monthly_sales": lambda: trends.monthly_sales(sales),
        "monthly_sales_ranked": lambda: trends.monthly_sales_ranked(sales),
        "running_sales": lambda: trends.running_sales(sales),
        "rfm_segments": lambda: customers.rfm_segments(sales),
        "buyer_segments": lambda: customers.buyer_segments(sales),
        "cohort_retention": lambda: cohorts.cohort_retention(sales),
        "cohort_revenue": lambda: cohorts.cohort_revenue(sales),
        "customer_lifetime_value": lambda: customers.customer_lifetime_value(sales),
        "sales_overview": lambda: trends.sales_overview(sales, counts),
        "category_month_pivot": lambda: products.category_month_pivot(sales),
        "location_summary": lambda: locations.location_summary(sales, counts),
        "moving_averages": lambda: trends.moving_averages(sales),
        "customer_funnel": lambda: customers.customer_funnel(sales),
        "category_product_summary": lambda: products.category_product_summary(sales, counts),
        "rfm_segment_share": lambda: customers.rfm_segment_share(sales),
        "monthly_performance": lambda: trends.monthly_performance(sales, counts),
        "category_performance": lambda: products.category_performance(sales, counts),
        "payment_performance": lambda: payments.payment_performance(sales),
        "date_dimension": lambda: calendar.calendar_for(sales, holidays),
        "dashboard_summary": lambda: dashboard.dashboard_summary(sales, counts=counts),
    }


def script_parity_run(sales: DataFrame, holidays: DataFrame, run_dir: str) -> DataFrame:
    """Purge duplicated orders into a new table, then run every report on it.

    Every report then sees the purged data, as a run that deletes duplicated
    orders in place before reporting would.
    """
    spark = sales.sparkSession
    purged_path = f"{run_dir}/purged_sales"
    purged = publish.write_purged_sales(sales, purged_path)
    written = {"purged_sales": purged_path}
    counts = shared_counts(purged)
    with kept_on_disk(customers.customer_totals(purged), customers.buyer_profile(purged), cohorts.cohort_totals(purged)):
        written.update(_write_all(script_reports(purged, holidays, counts), f"{run_dir}/reports"))
    return _manifest(spark, written)
