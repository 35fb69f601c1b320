"""Streams over files landed in load order: restarts and replays count once."""

import glob
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import data_dir
from retailscope import jobs
from retailscope.operators import dashboard
from retailscope.sources import feed as feed_source
from retailscope.sources.sales import ORDER_LINES_SCHEMA
from retailscope.streaming import feed_stream, sales_streams
from retailscope.streaming.sink import read_stream


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def land(df, column, folder, pieces):
    """Write ``df`` as ``pieces`` files in ``column`` order, oldest first."""
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(column)))
    for i in range(1, pieces + 1):
        ranked.where(F.col("_piece") == i).drop("_piece").coalesce(1) \
            .write.mode("append").parquet(folder)


def drop_last_commit(checkpoint):
    """Forget that the last micro-batch finished, as after a crash mid-commit."""
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")),
                     key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def daily_expected(lines):
    due = F.unix_micros(F.to_timestamp(F.date_add("order_date", 30)))
    on_time = F.unix_micros("ingested_at") < due
    return (lines.where(F.col("order_date").isNotNull()).groupBy("order_date")
            .agg(F.sum(F.when(on_time, F.col("total_sales"))).alias("total_sales"),
                 F.count_if(on_time).alias("row_count"), F.count_if(~on_time).alias("late_rows")))


def test_daily_revenue_survives_restart_and_replay(spark):
    lines = jobs.order_lines(spark, data_dir("sf0.001"))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out, ck = f"{work}/src", f"{work}/out", f"{work}/ck"
    pieces = lines.select(*ORDER_LINES_SCHEMA.fieldNames())
    early = pieces.where(F.col("ingested_at") < "2025-01-01")
    late = pieces.where(F.col("ingested_at") >= "2025-01-01")
    land(early, "ingested_at", src, 2)
    stream = read_stream(spark, src, ORDER_LINES_SCHEMA, max_files_per_trigger=1)
    sales_streams.streaming_daily_revenue(stream, out, ck)
    land(late, "ingested_at", src, 2)
    stream = read_stream(spark, src, ORDER_LINES_SCHEMA, max_files_per_trigger=1)
    done = sales_streams.streaming_daily_revenue(stream, out, ck)
    want = rows(daily_expected(lines))
    assert rows(done) == want
    drop_last_commit(ck)
    stream = read_stream(spark, src, ORDER_LINES_SCHEMA, max_files_per_trigger=1)
    assert rows(sales_streams.streaming_daily_revenue(stream, out, ck)) == want


def test_dashboard_and_hourly_streams_equal_batch(spark):
    lines = jobs.order_lines(spark, data_dir("sf0.001"))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{work}/src"
    land(lines, "ingested_at", src, 3)
    stream = read_stream(spark, src, ORDER_LINES_SCHEMA, max_files_per_trigger=1)
    got = sales_streams.streaming_dashboard_summary(stream, f"{work}/d", f"{work}/dck")
    want = dashboard.dashboard_summary(lines.drop("ingested_at"))
    assert rows(got) == rows(want)
    drop_last_commit(f"{work}/dck")
    stream = read_stream(spark, src, ORDER_LINES_SCHEMA, max_files_per_trigger=1)
    again = sales_streams.streaming_dashboard_summary(stream, f"{work}/d", f"{work}/dck")
    assert rows(again) == rows(want)
    stream = read_stream(spark, src, ORDER_LINES_SCHEMA, max_files_per_trigger=1)
    hourly = sales_streams.streaming_hourly_ingest(stream, f"{work}/h", f"{work}/hck")
    hour = F.date_trunc("hour", "ingested_at")
    want_hourly = lines.groupBy(hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("total_sales").alias("total_sales"),
        F.count_distinct("order_id").alias("orders"))
    assert rows(hourly) == rows(want_hourly)


def test_feed_stream_drops_replays_across_batches(spark):
    tables = data_dir("sf0.001")
    raw = jobs.order_feed(spark, tables)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{work}/src"
    land(raw, "received_at", src, 4)
    stream = read_stream(spark, src, feed_source.FEED_SCHEMA, max_files_per_trigger=1)
    got = feed_stream.streaming_feed_ingest(stream, f"{work}/out", f"{work}/ck")
    assert rows(got) == rows(feed_source.ingest_order_feed(raw))
    bad = feed_stream.quarantined_lines(spark, f"{work}/out")
    assert rows(bad) == rows(feed_source.feed_quarantine(raw))
    drop_last_commit(f"{work}/ck")
    stream = read_stream(spark, src, feed_source.FEED_SCHEMA, max_files_per_trigger=1)
    again = feed_stream.streaming_feed_ingest(stream, f"{work}/out", f"{work}/ck")
    assert rows(again) == rows(feed_source.ingest_order_feed(raw))


def test_files_out_of_order_and_old_replays_give_the_batch_result(spark):
    tables = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = jobs.order_lines(spark, tables)
    os.makedirs(f"{work}/order_lines.parquet")
    for part in (2, 0, 1):  # load times of each file lie anywhere before those of the last
        lines.where(F.pmod(F.month("ingested_at"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(
            f"{work}/order_lines.parquet")
        hourly = jobs.streaming_hourly_ingest(spark, work, state_dir=f"{work}/hourly")
    want = lines.groupBy(F.date_trunc("hour", "ingested_at").alias("window_start")).agg(
        F.count(F.lit(1)), F.sum("total_sales").cast("decimal(28,2)"), F.count_distinct("order_id"))
    assert rows(hourly) == rows(want)

    feed = jobs.order_feed(spark, tables)
    later = feed.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 42 DAYS")).withColumn(
        "feed_row_id", F.col("feed_row_id") + 10_000_000)
    for delivery in (feed, later):
        delivery.coalesce(1).write.mode("append").parquet(f"{work}/order_feed.parquet")
        got = jobs.streaming_feed_ingest(spark, work, state_dir=f"{work}/feed")
        assert rows(got) == rows(feed_source.ingest_order_feed(feed))
