"""Streaming sources and the per-batch sink shared by the streaming reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.plans import committed


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet stream over a folder of arriving files, or over one file.

    Files are taken oldest first, so a folder filled in load order is read
    in load order. A stream takes folders or patterns, so a single file is
    named by a pattern that only it matches; a folder of that name works too.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet"):
        folder, name = path.rsplit("/", 1)
        return reader.option("basePath", folder).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def batch_writer(output_dir: str, prepare=None):
    """``foreachBatch`` function writing each batch to ``batch=<id>``, replacing it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch) if prepare else batch
        (out.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{output_dir}/{committed.BATCH_PREFIX}{batch_id:06d}"))
    return write


def read_batches(spark: SparkSession, output_dir: str, schema: T.StructType) -> DataFrame:
    """All committed batch outputs, with their ``batch_id``."""
    parts = committed.committed(spark, output_dir)
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not parts:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(*parts)


def latest_per_key(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For each key, the values written by the latest batch.

    A grouped ``max_by``, combined map-side, so a key written by many
    batches never needs a sort of its rows.
    """
    latest = F.max_by(F.struct(*values), "batch_id").alias("v")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}") for c in values])


def run_available(query_builder, checkpoint_dir: str) -> None:
    """Run a stream over everything available now, then stop."""
    q = query_builder.option("checkpointLocation", checkpoint_dir) \
        .trigger(availableNow=True).start()
    q.awaitTermination()
