"""Incremental loads: reruns change nothing, stopped runs leave no trace."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from oracle import data_dir
from retailscope import jobs
from retailscope.operators import trends
from retailscope.plans import committed, incremental
from retailscope.sources.sales import SALES_COLUMNS


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def fresh_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"


def leave_unfinished_batch(spark, root, df):
    """Write a batch folder the way a run that stopped before its commit would."""
    path = committed.next_batch(spark, root)
    df.write.parquet(path)
    os.remove(os.path.join(path, "_SUCCESS"))
    return path


def test_monthly_upsert_in_steps_equals_full_build(spark):
    tables = data_dir("sf0.001")
    lines = jobs.order_lines(spark, tables)
    state = fresh_dir()
    cut = dt.datetime(2024, 6, 30, tzinfo=dt.timezone.utc)
    first = incremental.monthly_sales_upsert(lines, state, up_to=cut)
    assert rows(first) == rows(trends.monthly_sales(lines.where(F.col("ingested_at") <= F.lit(cut))))
    done = incremental.monthly_sales_upsert(lines, state)
    want = rows(trends.monthly_sales(lines))
    assert rows(done) == want
    count = len(committed.batches(spark, state))
    assert rows(incremental.monthly_sales_upsert(lines, state)) == want
    assert len(committed.batches(spark, state)) == count


def test_monthly_upsert_ignores_a_stopped_run(spark):
    tables = data_dir("sf0.001")
    lines = jobs.order_lines(spark, tables)
    state = fresh_dir()
    cut = dt.datetime(2025, 1, 31, tzinfo=dt.timezone.utc)
    incremental.monthly_sales_upsert(lines, state, up_to=cut)
    junk = incremental.read_monthly_state(spark, state).withColumn(
        "total_sales", F.lit(-1).cast("decimal(28,2)"))
    leave_unfinished_batch(spark, state, junk)
    done = incremental.monthly_sales_upsert(lines, state)
    assert rows(done) == rows(trends.monthly_sales(lines))


def test_feed_append_is_idempotent_and_resumable(spark):
    tables = data_dir("sf0.001")
    base = jobs.order_lines(spark, tables)
    feed_rows = jobs.order_feed(spark, tables)
    table = fresh_dir()
    first = rows(incremental.append_feed_to_sales(base, feed_rows, table))
    again = rows(incremental.append_feed_to_sales(base, feed_rows, table))
    assert first == again
    added = len(first) - base.count()
    typed = jobs.ingest_order_feed(spark, tables).select(*SALES_COLUMNS).distinct()
    assert added == typed.count()
    other = fresh_dir()
    leave_unfinished_batch(spark, other, base.limit(5))
    assert rows(incremental.append_feed_to_sales(base, feed_rows, other)) == first


def test_monthly_upsert_counts_rows_that_land_late(spark):
    lines = jobs.order_lines(spark, data_dir("sf0.001"))
    late = F.pmod(F.xxhash64("order_id", "ingested_at"), F.lit(5)) == 0
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/state"
    newest = lines.agg(F.max("ingested_at")).first()[0]
    incremental.monthly_sales_upsert(lines.where(~late & (F.col("ingested_at") < F.lit(newest))), state)
    touch = lines.select("order_date").distinct().join(lines.limit(1).drop("order_date")).withColumn(
        "ingested_at", F.lit(newest) + F.expr("INTERVAL 1 DAY")).select(*lines.columns)
    table = lines.unionByName(touch)  # one made-up row per day, so that every month is touched
    want = table.groupBy(F.year("order_date"), F.month("order_date")).agg(F.sum("total_sales").cast("decimal(28,2)"))
    assert rows(incremental.monthly_sales_upsert(table, state)) == rows(want)
