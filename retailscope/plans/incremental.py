"""Incremental loads that can be rerun or resumed safely.

Both jobs keep their state as numbered batch folders (see
:mod:`retailscope.plans.committed`). A run computes its whole output
before writing it as the next batch, and a batch counts only once Spark has
committed it, so a run stopped at any point leaves the previous state
intact and the next run picks up from there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.plans import committed
from retailscope.session import stable
from retailscope.sources import feed as feed_source
from retailscope.sources.sales import ORDER_LINES_SCHEMA, SALES_COLUMNS

MONTHLY_STATE_SCHEMA = T.StructType([
    T.StructField("sales_year", T.IntegerType()),
    T.StructField("sales_month", T.IntegerType()),
    T.StructField("total_sales", T.DecimalType(28, 2)),
    T.StructField("loaded_through", T.TimestampType()),
])


# ---------------------------------------------------------------- monthly revenue upsert

def read_monthly_state(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The latest committed monthly table, or None before the first run."""
    done = committed.committed(spark, state_dir)
    if not done:
        return None
    return spark.read.schema(MONTHLY_STATE_SCHEMA).parquet(done[-1])


def monthly_sales_upsert(order_lines: DataFrame, state_dir: str,
                         up_to: dt.datetime | None = None) -> DataFrame:
    """Bring the saved monthly revenue table up to date and return it.

    Rows loaded after the saved high-water mark tell which months have
    changed. Those months are summed anew from the whole table, so a row that
    landed late with an older load time counts as soon as its month is touched;
    other months stay as saved. The new table is written together with its new
    mark as one batch, so the mark can never advance without the table. With
    nothing new, nothing is written. ``up_to`` limits the run to rows loaded by then.
    """
    spark = order_lines.sparkSession
    saved = read_monthly_state(spark, state_dir)
    mark = saved.agg(F.max("loaded_through")).first()[0] if saved is not None else None
    keys = ["sales_year", "sales_month"]
    lines = order_lines.select(F.year("order_date").alias("sales_year"), F.month("order_date").alias("sales_month"),
                               "total_sales", "ingested_at")
    if up_to is not None:
        lines = lines.where(F.col("ingested_at") <= F.lit(up_to))
    new = lines if mark is None else lines.where(F.col("ingested_at") > F.lit(mark))
    touched = stable(new.groupBy(*keys).agg(F.max("ingested_at").alias("newest")))  # a row per month
    newest = touched.agg(F.max("newest")).first()[0]
    if newest is None:
        return current_monthly_sales(spark, state_dir)
    month = F.broadcast(touched.select(*[F.col(k).alias(f"touched_{k}") for k in keys]))
    same = [F.col(k).eqNullSafe(F.col(f"touched_{k}")) for k in keys]
    merged = lines.join(month, same, "left_semi").groupBy(*keys).agg(
        F.sum("total_sales").cast("decimal(28,2)").alias("total_sales"))
    if saved is not None:
        merged = merged.unionByName(saved.select(*keys, "total_sales").join(month, same, "left_anti"))
    out = merged.withColumn("loaded_through", F.lit(newest).cast("timestamp"))
    out.coalesce(1).write.mode("errorifexists").parquet(committed.next_batch(spark, state_dir))
    return current_monthly_sales(spark, state_dir)


def current_monthly_sales(spark: SparkSession, state_dir: str) -> DataFrame:
    saved = read_monthly_state(spark, state_dir)
    if saved is None:
        return spark.createDataFrame([], MONTHLY_STATE_SCHEMA).drop("loaded_through")
    return saved.drop("loaded_through")


# ---------------------------------------------------------------- feed append

def sales_table(spark: SparkSession, base: DataFrame, table_dir: str) -> DataFrame:
    """The sales table: the base rows plus every committed appended batch."""
    parts = committed.committed(spark, table_dir)
    out = base.select(*ORDER_LINES_SCHEMA.fieldNames())
    if parts:
        out = out.unionByName(spark.read.schema(ORDER_LINES_SCHEMA).parquet(*parts))
    return out


def append_feed_to_sales(base: DataFrame, feed: DataFrame, table_dir: str) -> DataFrame:
    """Append the valid feed lines not yet in the sales table; return the table.

    New rows are the typed lines of the earliest deliveries, one per
    distinct set of business values, with the earliest receive time as
    their load time. A row already present (all eleven columns equal, NULL
    equal to NULL) is not added again, so a rerun adds nothing. Existing
    rows are compared only within the order-date range the new rows cover and
    only where the feed has their order id, so a small feed compares few rows.
    """
    spark = base.sparkSession
    current = sales_table(spark, base, table_dir)
    typed = feed_source.ingest_order_feed(feed)
    candidates = (typed.groupBy(*SALES_COLUMNS)
                  .agg(F.min("received_at").alias("ingested_at"))).cache()
    lo, hi, n = candidates.agg(F.min("order_date"), F.max("order_date"), F.count(F.lit(1))).first()
    if not n:
        candidates.unpersist()
        return current
    # Existence is all the comparison needs, so repeated rows are collapsed
    # first (map-side); a large set of copies then can not skew the join.
    ids = candidates.select(F.col("order_id").alias("fed_id")).distinct()
    nearby = (current.where(F.col("order_date").between(F.lit(lo), F.lit(hi)))
              .join(ids, F.col("order_id").eqNullSafe(F.col("fed_id")), "left_semi")
              .select(*SALES_COLUMNS).distinct())
    on = [candidates[c].eqNullSafe(nearby[c]) for c in SALES_COLUMNS]
    fresh = candidates.join(nearby, on, "left_anti").select(*ORDER_LINES_SCHEMA.fieldNames())
    fresh.write.mode("errorifexists").parquet(committed.next_batch(spark, table_dir))
    candidates.unpersist()
    return sales_table(spark, base, table_dir)


_MATCH = " AND ".join(f"o.{c} IS NOT DISTINCT FROM c.{c}" for c in SALES_COLUMNS)
_COLS = ", ".join(SALES_COLUMNS)

APPEND_FEED_TO_SALES_SQL = feed_source.EARLIEST_DELIVERY_SQL + f""",
cand AS (SELECT {_COLS}, min(received_at) AS ingested_at FROM v WHERE reason IS NULL
         GROUP BY {_COLS})
SELECT {_COLS}, ingested_at FROM order_lines
UNION ALL
SELECT {_COLS}, ingested_at FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM order_lines o WHERE {_MATCH})
"""

MONTHLY_SALES_UPSERT_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS sales_year, CAST(month(order_date) AS INTEGER) AS sales_month,
       CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales
FROM order_lines GROUP BY 1, 2
"""
