"""Publishing: named views, the CSV export bundle, and writing the purged table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.operators import dashboard, payments, products, quality, trends
from retailscope.sources.sales import SALES_SCHEMA

VIEW_NAMES = ("monthly_sales_view", "dashboard_sales_overview", "dashboard_configuration")


def register_views(sales: DataFrame, title: str = dashboard.DEFAULT_TITLE) -> DataFrame:
    """Publish the monthly sales view, the sales overview and the dashboard
    configuration as session views, and return each view's row count as read
    back through SQL."""
    trends.monthly_sales(sales).createOrReplaceTempView("monthly_sales_view")
    trends.sales_overview(sales).createOrReplaceTempView("dashboard_sales_overview")
    dashboard.dashboard_summary(sales, title).createOrReplaceTempView("dashboard_configuration")
    spark = sales.sparkSession
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{v}' AS view_name, count(*) AS row_count FROM {v}" for v in VIEW_NAMES))


def report_bundle(sales: DataFrame, counts: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The export procedure's three reports, in its order."""
    return {
        "monthly_performance": trends.monthly_performance(sales, counts),
        "category_performance": products.category_performance(sales, counts),
        "payment_performance": payments.payment_performance(sales),
    }


def write_csv(df: DataFrame, path: str) -> None:
    """One headed CSV file per report; reports are small aggregates."""
    df.coalesce(1).write.mode("errorifexists").option("header", "true").csv(path)


def export_report_bundle(sales: DataFrame, path: str | None = None,
                         counts: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The three reports; written as headed CSV under ``path`` when given."""
    bundle = report_bundle(sales, counts)
    if path:
        for name, df in bundle.items():
            write_csv(df, f"{path.rstrip('/')}/{name}")
    return bundle


def read_back_csv(spark: SparkSession, path: str, reports: dict[str, DataFrame]) -> DataFrame:
    """Row counts of exported reports, read back with their schemas."""
    parts = []
    for name, df in reports.items():
        back = (spark.read.schema(df.schema).option("header", "true").option("mode", "FAILFAST")
                .csv(f"{path.rstrip('/')}/{name}"))
        parts.append(back.agg(F.lit(name).alias("report"),
                              F.lit(f"{path.rstrip('/')}/{name}").alias("path"),
                              F.count(F.lit(1)).alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_purged_sales(sales: DataFrame, path: str) -> DataFrame:
    """Write the purged sales table to a new location and read it back.

    Parquet tables can not delete in place, so the purge is a rewrite; the
    input is never modified.
    """
    quality.purge_duplicated_orders(sales).write.mode("errorifexists").option(
        "compression", "zstd").parquet(path)
    return sales.sparkSession.read.schema(SALES_SCHEMA).parquet(path)
