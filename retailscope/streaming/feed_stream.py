"""Continuous ingestion of delivered order files.

Each micro-batch keeps the earliest delivery of every line and leaves out the
lines that earlier batches have already written, typed or quarantined, however
long ago: what is written is itself the memory, so nothing is forgotten and no
late file is turned away. Of that memory a batch reads only the lines whose file
names lie between its own first and last one. A batch that runs again after a stop ignores its own
earlier output and replaces it. Lines are parsed with the same column rules as
the batch load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.sources import feed as feed_source
from retailscope.streaming.sink import read_batches, run_available

TYPED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("product", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DecimalType(18, 2)),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("total_sales", T.DecimalType(18, 2)),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_location", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("raw_value", T.StringType()),
])


def new_lines(batch: DataFrame, batch_id: int, output_dir: str) -> DataFrame:
    """The batch's earliest deliveries of lines that no earlier batch has written."""
    spark = batch.sparkSession
    first, last = batch.agg(F.min("file_name"), F.max("file_name")).first()
    written = [read_batches(spark, f"{output_dir}/{name}", schema)
               .where((F.col("batch_id") < batch_id) & F.col("file_name").between(F.lit(first), F.lit(last)))
               .select("file_name", "line_no")
               for name, schema in (("typed", TYPED_SCHEMA), ("quarantine", QUARANTINE_SCHEMA))]
    return feed_source.earliest_deliveries(batch).join(
        written[0].unionByName(written[1]), ["file_name", "line_no"], "left_anti")


def _writer(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = feed_source.parse_lines(new_lines(batch, batch_id, output_dir)).persist()
        name = f"batch={batch_id:06d}"
        # In order of file names, so that later batches skip what they don't need by its statistics.
        for folder, lines in (("typed", feed_source.typed(parsed)), ("quarantine", feed_source.quarantined(parsed))):
            (lines.withColumn("batch_id", F.lit(batch_id).cast("long")).sortWithinPartitions("file_name")
             .write.mode("overwrite").parquet(f"{output_dir}/{folder}/{name}"))
        parsed.unpersist()
    return write


def streaming_feed_ingest(feed: DataFrame, output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Ingest what has arrived; return every typed row accepted so far."""
    run_available(feed.writeStream.foreachBatch(_writer(output_dir)), checkpoint_dir)
    return ingested_rows(feed.sparkSession, output_dir)


def ingested_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_batches(spark, f"{output_dir}/typed", TYPED_SCHEMA).drop("batch_id")


def quarantined_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_batches(spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")
