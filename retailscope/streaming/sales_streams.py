"""Reports kept current while sales rows are loaded.

The sales table is read as a stream in load order. Each report is a
streaming aggregation whose state Spark checkpoints; updated groups are
written per micro-batch and the current report merges the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.functions.dates import utc_midnight_micros
from retailscope.functions.measures import mean_of
from retailscope.operators.dashboard import DEFAULT_TITLE
from retailscope.streaming.sink import batch_writer, latest_per_key, read_batches, run_available

DAILY_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()),
    T.StructField("total_sales", T.DecimalType(28, 2)),
    T.StructField("row_count", T.LongType()),
    T.StructField("late_rows", T.LongType()),
])

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("total_sales", T.DecimalType(28, 2)),
])

DASHBOARD_PARTIAL_SCHEMA = T.StructType([
    T.StructField("new_orders", T.LongType()),
    T.StructField("new_customers", T.LongType()),
    T.StructField("first_date", T.DateType()),
    T.StructField("last_date", T.DateType()),
    T.StructField("revenue", T.DecimalType(28, 2)),
    T.StructField("priced_rows", T.LongType()),
    T.StructField("completed_revenue", T.DecimalType(28, 2)),
])


# ---------------------------------------------------------------- daily revenue

def daily_revenue_stream(rows: DataFrame, lateness_days: int = 30) -> DataFrame:
    """Streaming per-day sums of rows loaded within the allowed lateness.

    A row counts when it was loaded before 00:00 UTC on its order date plus
    ``lateness_days``; later rows are counted as late instead. The state
    is one row per order date, so it is bounded by the calendar.
    """
    due = utc_midnight_micros(F.date_add("order_date", lateness_days))
    on_time = F.unix_micros("ingested_at") < due
    return (rows.where(F.col("order_date").isNotNull())
            .groupBy("order_date")
            .agg(F.sum(F.when(on_time, F.col("total_sales"))).alias("total_sales"),
                 F.count_if(on_time).alias("row_count"),
                 F.count_if(~on_time).alias("late_rows")))


def streaming_daily_revenue(rows: DataFrame, output_dir: str, checkpoint_dir: str,
                            lateness_days: int = 30) -> DataFrame:
    """Run the daily revenue stream over what is available; return the report."""
    agg = daily_revenue_stream(rows, lateness_days)
    run_available(agg.writeStream.outputMode("update").foreachBatch(batch_writer(output_dir)),
                  checkpoint_dir)
    return current_daily_revenue(rows.sparkSession, output_dir)


def current_daily_revenue(spark: SparkSession, output_dir: str) -> DataFrame:
    rows = read_batches(spark, output_dir, DAILY_SCHEMA)
    return (latest_per_key(rows, ["order_date"], ["total_sales", "row_count", "late_rows"])
            .where(F.col("row_count") + F.col("late_rows") > 0))


# ---------------------------------------------------------------- hourly load volume

def _hourly_partial(batch: DataFrame) -> DataFrame:
    """A micro-batch's own rows and revenue per load hour and order."""
    return (batch.groupBy(F.window("ingested_at", "1 hour").alias("w"), "order_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum("total_sales").cast("decimal(28,2)").alias("total_sales"))
            .select(F.col("w.start").alias("window_start"), "order_id", "row_count",
                    "total_sales"))


def streaming_hourly_ingest(rows: DataFrame, output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Write each batch's sums; they are added up on reading.

    The stream keeps no state, so a row counts whenever it arrives.
    """
    run_available(rows.writeStream.foreachBatch(batch_writer(output_dir, _hourly_partial)),
                  checkpoint_dir)
    return current_hourly_ingest(rows.sparkSession, output_dir)


def current_hourly_ingest(spark: SparkSession, output_dir: str) -> DataFrame:
    per_order = (read_batches(spark, output_dir, HOURLY_SCHEMA).groupBy("window_start", "order_id")
                 .agg(F.sum("row_count").alias("row_count"), F.sum("total_sales").alias("total_sales")))
    return (per_order.groupBy("window_start")
            .agg(F.sum("row_count").alias("row_count"),
                 F.sum("total_sales").cast("decimal(28,2)").alias("total_sales"),
                 F.count("order_id").alias("orders")))


# ---------------------------------------------------------------- dashboard configuration

def dashboard_stream(rows: DataFrame) -> DataFrame:
    """Rows tagged for the dashboard: first sightings of each order id and
    customer name (streaming de-duplication keeps the ids seen so far), and
    every row for the sums and date range."""
    shape = ["kind", "order_date", "total_sales", "status"]
    orders = (rows.where(F.col("order_id").isNotNull()).dropDuplicates(["order_id"])
              .select(F.lit("order").alias("kind"), *shape[1:]))
    customers = (rows.where(F.col("customer_name").isNotNull()).dropDuplicates(["customer_name"])
                 .select(F.lit("customer").alias("kind"), *shape[1:]))
    every = rows.select(F.lit("row").alias("kind"), *shape[1:])
    return orders.unionByName(customers).unionByName(every)


def _dashboard_partial(batch: DataFrame) -> DataFrame:
    kind = F.col("kind")
    is_row = kind == "row"
    return batch.agg(
        F.count_if(kind == "order").alias("new_orders"),
        F.count_if(kind == "customer").alias("new_customers"),
        F.min(F.when(is_row, F.col("order_date"))).alias("first_date"),
        F.max(F.when(is_row, F.col("order_date"))).alias("last_date"),
        F.sum(F.when(is_row, F.col("total_sales"))).cast("decimal(28,2)").alias("revenue"),
        F.count(F.when(is_row, F.col("total_sales"))).alias("priced_rows"),
        F.sum(F.when(is_row & (F.col("status") == "Completed"), F.col("total_sales"))
              .otherwise(F.when(is_row, F.lit(0)))).cast("decimal(28,2)").alias("completed_revenue"))


def streaming_dashboard_summary(rows: DataFrame, output_dir: str, checkpoint_dir: str,
                                title: str = DEFAULT_TITLE) -> DataFrame:
    tagged = dashboard_stream(rows)
    run_available(tagged.writeStream.outputMode("append")
                  .foreachBatch(batch_writer(output_dir, _dashboard_partial)), checkpoint_dir)
    return current_dashboard_summary(rows.sparkSession, output_dir, title)


def current_dashboard_summary(spark: SparkSession, output_dir: str,
                              title: str = DEFAULT_TITLE) -> DataFrame:
    """The dashboard row merged from every batch's partial sums."""
    parts = read_batches(spark, output_dir, DASHBOARD_PARTIAL_SCHEMA)
    revenue = F.sum("revenue").cast("decimal(28,2)")
    last = F.max("last_date")
    return parts.agg(
        F.lit(title).alias("dashboard_title"),
        F.concat(F.lit("Data last updated: "), F.date_format(last, "yyyy-MM-dd")).alias("last_update"),
        F.min("first_date").alias("data_range_start"),
        last.alias("data_range_end"),
        F.coalesce(F.sum("new_orders"), F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(F.sum("new_customers"), F.lit(0)).cast("long").alias("total_customers"),
        revenue.alias("total_revenue"),
        mean_of(revenue, F.sum("priced_rows")).alias("average_order_value"),
        F.try_divide(F.lit(100.0) * F.sum("completed_revenue").cast("double"),
                     F.when(revenue != 0, revenue.cast("double"))).alias("completion_rate"))


DAILY_REVENUE_SQL = """
SELECT order_date,
       CAST(sum(total_sales) FILTER (WHERE epoch_us(ingested_at) < epoch_us(CAST(order_date + 30 AS TIMESTAMP)))
            AS DECIMAL(28,2)) AS total_sales,
       count(*) FILTER (WHERE epoch_us(ingested_at) < epoch_us(CAST(order_date + 30 AS TIMESTAMP))) AS row_count,
       count(*) FILTER (WHERE epoch_us(ingested_at) >= epoch_us(CAST(order_date + 30 AS TIMESTAMP))) AS late_rows
FROM order_lines WHERE order_date IS NOT NULL GROUP BY order_date
"""

HOURLY_INGEST_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, ingested_at) AS window_start, count(*) AS row_count,
       CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales, count(DISTINCT order_id) AS orders
FROM order_lines GROUP BY 1
"""
