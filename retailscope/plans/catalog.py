"""The sales table and its dashboard views in the catalog, for tools in other sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.operators.dashboard import DEFAULT_TITLE
from retailscope.sources.sales import ORDER_LINES_SCHEMA, read_order_lines

# Definitions of the lasting views, over the catalog table {table}.
VIEWS = {
    "monthly_sales_view": """
SELECT year(order_date) AS sales_year, month(order_date) AS sales_month, sum(total_sales) AS total_sales
FROM {table} GROUP BY 1, 2""",
    "dashboard_sales_overview": """
WITH months AS (
  SELECT year(order_date) AS year, month(order_date) AS month, date_format(order_date, 'MMMM') AS month_name,
         sum(total_sales) AS monthly_sales, count(DISTINCT order_id) AS order_count
  FROM {table} GROUP BY 1, 2, 3),
followed AS (SELECT *, lag(monthly_sales) OVER (ORDER BY year NULLS FIRST, month NULLS FIRST) AS previous_month_sales FROM months)
SELECT year, month, month_name, monthly_sales, order_count,
       try_divide(double(monthly_sales), double(order_count)) AS average_order_value,
       CAST(sum(monthly_sales) OVER (PARTITION BY year ORDER BY month) AS DECIMAL(38,2)) AS ytd_sales,
       previous_month_sales,
       try_divide(100D * double(monthly_sales - previous_month_sales), double(previous_month_sales)) AS mom_growth_percentage
FROM followed""",
    "dashboard_configuration": """
SELECT {title} AS dashboard_title,
       'Data last updated: ' || date_format(max(order_date), 'yyyy-MM-dd') AS last_update,
       min(order_date) AS data_range_start, max(order_date) AS data_range_end,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_name) AS total_customers,
       sum(total_sales) AS total_revenue,
       try_divide(double(sum(total_sales)), double(count(total_sales))) AS average_order_value,
       try_divide(100D * double(sum(CASE WHEN status = 'Completed' THEN total_sales ELSE 0 END)),
                  double(sum(total_sales))) AS completion_rate
FROM {table}""",
}

REVENUE = {"sales": "total_sales", "monthly_sales_view": "total_sales",
           "dashboard_sales_overview": "monthly_sales", "dashboard_configuration": "total_revenue"}


def publish_sales_catalog(order_lines: DataFrame, path: str, database: str = "default",
                          title: str = DEFAULT_TITLE) -> DataFrame:
    """Save every row as catalog table ``sales``, define the views on it and count what another session reads.

    The rows are written to ``path``, a new folder, before the name moves to them, so a
    rerun replaces the table while earlier readers finish on the old files; sessions
    that have read it before see the new rows after ``REFRESH TABLE``. The table is
    then read by name, which fails if its column types differ from the declared schema.
    """
    spark = order_lines.sparkSession
    table = f"{database}.sales"
    order_lines.select(*ORDER_LINES_SCHEMA.fieldNames()).write.mode("overwrite").option("path", path).saveAsTable(table)
    read_order_lines(spark, table, fmt="table")
    quoted = "'" + title.replace("\\", "\\\\").replace("'", "\\'") + "'"
    for name, definition in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {definition.format(table=table, title=quoted)}")
    return catalog_totals(spark.newSession(), database)


def catalog_totals(spark: SparkSession, database: str = "default") -> DataFrame:
    """Rows and revenue of the table and each view, read by name."""
    parts = [spark.table(f"{database}.{name}").agg(
        F.lit(name).alias("object_name"), F.lit("table" if name == "sales" else "view").alias("object_type"),
        F.count("*").alias("row_count"), F.sum(column).cast("decimal(38,2)").alias("total_sales"))
        for name, column in REVENUE.items()]
    totals = parts[0]
    for part in parts[1:]:
        totals = totals.unionByName(part)
    return totals


PUBLISH_SALES_CATALOG_SQL = """
WITH t AS (SELECT count(*) AS n, count(DISTINCT coalesce(strftime(order_date, '%Y-%m'), '')) AS months,
                  CAST(sum(total_sales) AS DECIMAL(38,2)) AS total_sales FROM order_lines)
SELECT 'sales' AS object_name, 'table' AS object_type, n AS row_count, total_sales FROM t
UNION ALL SELECT 'monthly_sales_view', 'view', months, total_sales FROM t
UNION ALL SELECT 'dashboard_sales_overview', 'view', months, total_sales FROM t
UNION ALL SELECT 'dashboard_configuration', 'view', 1, total_sales FROM t
"""
