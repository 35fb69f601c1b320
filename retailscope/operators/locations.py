"""Customer locations: rankings and map feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.measures import mean_of, percentage
from retailscope.operators.customers import top_customers
from retailscope.operators.distinct import with_distinct


def top_locations(sales: DataFrame, n: int = 5) -> DataFrame:
    """Locations whose revenue is among the ``n`` highest distinct values.

    Ties share a rank, so more than ``n`` rows may appear. Spark limits
    each partition to its own top ranks before the final ranking, so only
    a few rows per partition reach the single ranking task.
    """
    per_location = sales.groupBy("customer_location").agg(
        F.sum("total_sales").alias("total_sales"))
    rank = F.dense_rank().over(Window.orderBy(F.desc_nulls_last("total_sales")))
    return (per_location.withColumn("ranking", rank.cast("int"))
            .where(F.col("ranking") <= n))


def location_summary(sales: DataFrame, counts: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per location: customers, orders, revenue, mean line value, cancelled share.

    ``counts`` may hold finished distinct counts by column.
    """
    sums = (sales.groupBy("customer_location")
            .agg(F.sum("total_sales").alias("total_sales"),
                 F.sum("total_sales").alias("_sum"), F.count("total_sales").alias("_n"),
                 F.count_if(F.col("status") == "Cancelled").alias("_cancelled"),
                 F.count(F.lit(1)).alias("_rows")))
    for name, column in (("customer_count", "customer_name"), ("order_count", "order_id")):
        sums = with_distinct(sums, sales, "location", name, column, counts)
    return (sums.select("customer_location", "customer_count", "order_count", "total_sales",
                    mean_of(F.col("_sum"), F.col("_n")).alias("average_sales"),
                    percentage(F.col("_cancelled"), F.col("_rows")).alias("cancellation_rate"))
            .orderBy(F.desc_nulls_last("total_sales")))


def top_customer_locations(sales: DataFrame, n: int = 10) -> DataFrame:
    """Revenue by location over the rows of the ``n`` highest-revenue customers.

    The chosen customers are at most ``n`` rows, so they are broadcast; the
    match is NULL-safe because the NULL customer can be among them.
    """
    chosen = top_customers(sales, n).select(F.col("customer_name").alias("_chosen"))
    rows = sales.join(F.broadcast(chosen),
                      sales["customer_name"].eqNullSafe(chosen["_chosen"]), "left_semi")
    per_pair = rows.groupBy("customer_location", "customer_name").agg(
        F.sum("total_sales").alias("total_sales"))
    return per_pair.groupBy("customer_location").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("total_sales").cast("decimal(28,2)").alias("total_sales"))


TOP_LOCATIONS_SQL = """
SELECT * FROM (
  SELECT customer_location, CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales,
         CAST(dense_rank() OVER (ORDER BY sum(total_sales) DESC NULLS LAST) AS INTEGER) AS ranking
  FROM order_lines GROUP BY customer_location)
WHERE ranking <= 5
"""

LOCATION_SUMMARY_SQL = """
SELECT customer_location, count(DISTINCT customer_name) AS customer_count,
       count(DISTINCT order_id) AS order_count,
       CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales,
       CASE WHEN count(total_sales) > 0 THEN CAST(sum(total_sales) AS DOUBLE)
            / CAST(count(total_sales) AS DOUBLE) END AS average_sales,
       100.0::DOUBLE * CAST(count(*) FILTER (WHERE status = 'Cancelled') AS DOUBLE)
         / CAST(count(*) AS DOUBLE) AS cancellation_rate
FROM order_lines GROUP BY customer_location ORDER BY total_sales DESC NULLS LAST
"""

TOP_CUSTOMER_LOCATIONS_SQL = """
WITH top AS (
  SELECT customer_name FROM order_lines GROUP BY customer_name
  ORDER BY sum(total_sales) DESC NULLS LAST, customer_name ASC NULLS FIRST LIMIT 10),
rows AS (SELECT s.* FROM order_lines s
         WHERE EXISTS (SELECT 1 FROM top t WHERE t.customer_name IS NOT DISTINCT FROM s.customer_name)),
pairs AS (SELECT customer_location, customer_name, sum(total_sales) AS total_sales
          FROM rows GROUP BY customer_location, customer_name)
SELECT customer_location, count(*) AS customer_count,
       CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales
FROM pairs GROUP BY customer_location
"""
