"""The one-row dashboard configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.functions.measures import mean_of
from retailscope.operators.distinct import with_distinct

DEFAULT_TITLE = "Sales Dashboard"


def dashboard_summary(sales: DataFrame, title: str = DEFAULT_TITLE,
                      counts: dict[str, DataFrame] | None = None) -> DataFrame:
    """Title, last update text, date range, orders, customers, revenue,
    mean line value and the completed share of revenue; always one row.

    The mean is per row, not per order, and the completion rate is a share
    of revenue: both are part of the dashboard's definition. Orders and
    customers are counted each on their own, so no task holds both at once;
    ``counts`` may hold these distinct counts by column.
    """
    total = F.sum("total_sales")
    completed = F.sum(F.when(F.col("status") == "Completed", F.col("total_sales")).otherwise(0))
    summary = sales.agg(
        F.lit(title).alias("dashboard_title"),
        F.concat(F.lit("Data last updated: "),
                 F.date_format(F.max("order_date"), "yyyy-MM-dd")).alias("last_update"),
        F.min("order_date").alias("data_range_start"),
        F.max("order_date").alias("data_range_end"),
        total.alias("total_revenue"),
        mean_of(total, F.count("total_sales")).alias("average_order_value"),
        F.try_divide(F.lit(100.0) * completed.cast("double"),
                     F.when(total != 0, total.cast("double"))).alias("completion_rate")
    )
    for name, column in (("total_orders", "order_id"), ("total_customers", "customer_name")):
        summary = with_distinct(summary, sales, "total", name, column, counts)
    return summary.select(
        "dashboard_title", "last_update", "data_range_start", "data_range_end", "total_orders", "total_customers",
        "total_revenue", "average_order_value", "completion_rate")


def dashboard_summary_sql(title: str = DEFAULT_TITLE) -> str:
    return f"""
SELECT '{title}' AS dashboard_title,
       'Data last updated: ' || strftime(max(order_date), '%Y-%m-%d') AS last_update,
       min(order_date) AS data_range_start, max(order_date) AS data_range_end,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_name) AS total_customers,
       CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_revenue,
       CASE WHEN count(total_sales) > 0 THEN CAST(CAST(sum(total_sales) AS DECIMAL(28,2)) AS DOUBLE)
            / CAST(count(total_sales) AS DOUBLE) END AS average_order_value,
       CASE WHEN sum(total_sales) <> 0 THEN 100.0::DOUBLE * CAST(sum(CASE WHEN status = 'Completed'
            THEN total_sales ELSE 0 END) AS DOUBLE) / CAST(sum(total_sales) AS DOUBLE) END AS completion_rate
FROM order_lines
"""


DASHBOARD_SUMMARY_SQL = dashboard_summary_sql()
