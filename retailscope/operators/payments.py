"""Payment methods and transaction statuses.

Counts are of rows, repeats included; status values compare exactly, so
only the spelling ``Cancelled`` counts as a cancellation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.measures import percentage


def payment_status_totals(sales: DataFrame) -> DataFrame:
    """Rows with a non-NULL status per payment method, most first."""
    return (sales.groupBy("payment_method").agg(F.count("status").alias("status_count"))
            .orderBy(F.desc("status_count"), F.asc_nulls_first("payment_method")))


def payment_status_counts(sales: DataFrame) -> DataFrame:
    """Rows per (payment method, status); the NULL-status group shows 0."""
    return (sales.groupBy("payment_method", "status")
            .agg(F.count("status").alias("status_count"))
            .orderBy(F.asc_nulls_first("payment_method"), F.asc_nulls_first("status")))


def payment_performance(sales: DataFrame) -> DataFrame:
    """Per method: rows, revenue, cancelled rows and their share of rows."""
    return (sales.groupBy("payment_method")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("total_sales").alias("total_sales"),
                 F.count_if(F.col("status") == "Cancelled").alias("cancelled_count"))
            .withColumn("cancellation_rate",
                        percentage(F.col("cancelled_count"), F.col("transaction_count")))
            .orderBy(F.desc("transaction_count")))


def status_share(sales: DataFrame) -> DataFrame:
    """Rows and percentage of all rows per status.

    The grand total is a window over the grouped result, one row per
    status value.
    """
    counts = sales.groupBy("status").agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.withColumn("percentage", percentage(F.col("row_count"), total))


def payment_share(sales: DataFrame) -> DataFrame:
    """Per method: share of all rows, and the share of its rows completed."""
    counts = (sales.groupBy("payment_method")
              .agg(F.count(F.lit(1)).alias("transaction_count"),
                   F.count_if(F.col("status") == "Completed").alias("completed_count")))
    total = F.sum("transaction_count").over(Window.partitionBy())
    return counts.select(
        "payment_method", "transaction_count",
        percentage(F.col("transaction_count"), total).alias("share_percentage"),
        "completed_count",
        percentage(F.col("completed_count"), F.col("transaction_count")).alias(
            "completion_percentage"))


PAYMENT_STATUS_TOTALS_SQL = """
SELECT payment_method, count(status) AS status_count
FROM order_lines GROUP BY payment_method ORDER BY status_count DESC
"""

PAYMENT_STATUS_COUNTS_SQL = """
SELECT payment_method, status, count(status) AS status_count
FROM order_lines GROUP BY payment_method, status
ORDER BY payment_method NULLS FIRST, status NULLS FIRST
"""

PAYMENT_PERFORMANCE_SQL = """
SELECT payment_method, count(*) AS transaction_count,
       CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled_count,
       100.0::DOUBLE * CAST(count(*) FILTER (WHERE status = 'Cancelled') AS DOUBLE)
         / CAST(count(*) AS DOUBLE) AS cancellation_rate
FROM order_lines GROUP BY payment_method ORDER BY transaction_count DESC
"""

STATUS_SHARE_SQL = """
SELECT status, count(*) AS row_count,
       100.0::DOUBLE * CAST(count(*) AS DOUBLE)
         / CAST(sum(count(*)) OVER () AS DOUBLE) AS percentage
FROM order_lines GROUP BY status
"""

PAYMENT_SHARE_SQL = """
SELECT payment_method, count(*) AS transaction_count,
       100.0::DOUBLE * CAST(count(*) AS DOUBLE)
         / CAST(sum(count(*)) OVER () AS DOUBLE) AS share_percentage,
       count(*) FILTER (WHERE status = 'Completed') AS completed_count,
       100.0::DOUBLE * CAST(count(*) FILTER (WHERE status = 'Completed') AS DOUBLE)
         / CAST(count(*) AS DOUBLE) AS completion_percentage
FROM order_lines GROUP BY payment_method
"""
