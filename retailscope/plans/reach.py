"""Distinct customers over any period, from small daily summaries.

A summary is a sketch of one date's customers, of a few KB however many there
are. Sketches unite without counting anyone twice, so overlapping stretches may
be united freely: two stretches of 4, 16 or 256 days cover 7, 30 or 365.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailscope.plans import committed

# 2^13 registers: a standard error of about 1 %.
PRECISION = 13

SPANS = {"customers_7d": 7, "customers_30d": 30, "customers_365d": 365}


def read_summaries(spark: SparkSession, folder: str) -> DataFrame | None:
    parts = committed.committed(spark, folder)
    return spark.read.parquet(*parts) if parts else None


def add_summaries(order_lines: DataFrame, folder: str) -> DataFrame:
    """Summarise the rows loaded since the last run, as one more batch; returns all batches.

    Earlier rows are not read again: the filter on load time reaches the file scan.
    """
    spark = order_lines.sparkSession
    saved = read_summaries(spark, folder)
    mark = saved.agg(F.max("loaded_through")).first()[0] if saved is not None else None
    new = order_lines if mark is None else order_lines.where(F.col("ingested_at") > F.lit(mark))
    daily = new.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.hll_sketch_agg("customer_name", PRECISION).alias("customers"), F.max("ingested_at").alias("loaded_through"))
    daily.coalesce(1).write.mode("errorifexists").parquet(committed.next_batch(spark, folder))
    return read_summaries(spark, folder)


def _united(a: Column, b: Column) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def customer_reach(summaries: DataFrame) -> DataFrame:
    """Estimated distinct customers in the 7, 30 and 365 days up to each date of the calendar.

    Stretches double in length from one step to the next, so a date takes ten
    unions in all. The windows see one row per date.
    """
    days = summaries.groupBy("order_date").agg(F.hll_union_agg("customers").alias("customers"))
    span = days.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("as_of"))
    by_date = Window.orderBy("as_of")
    stretches = calendar.join(days, F.col("as_of") == F.col("order_date"), "left").select(
        "as_of", F.col("customers").alias("days_1"))
    length = 1
    while 2 * length <= max(SPANS.values()):
        stretch = F.col(f"days_{length}")
        stretches = stretches.withColumn(f"days_{2 * length}", _united(stretch, F.lag(stretch, length).over(by_date)))
        length *= 2
    estimates = []
    for name, days_back in SPANS.items():
        length = 1 << (days_back.bit_length() - 1)
        stretch = F.col(f"days_{length}")
        whole = _united(stretch, F.lag(stretch, days_back - length).over(by_date))
        estimates.append(F.coalesce(F.hll_sketch_estimate(whole), F.lit(0)).cast("long").alias(name))
    return stretches.select("as_of", *estimates)
