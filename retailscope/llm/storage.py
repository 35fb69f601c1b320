"""Tables written to the shared folder and read again, and joins that spare wide rows a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.session import new_run_dir


def stored(table: DataFrame, label: str) -> DataFrame:
    """Write a table once and read it back.

    This ends its lineage, survives lost executors and tells Spark the true
    size of what it joins next.
    """
    path = new_run_dir(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


#: Buckets of hashes: a set of them never exceeds a few MB, so it may always be broadcast.
BUCKETS = 1 << 20


def left_join_few(rows: DataFrame, few: DataFrame) -> DataFrame:
    """Left join on id and hash with a table (of_id, of_hash, ...) that concerns few of the rows.

    Only rows whose hash falls in a bucket that few occupies cross a shuffle.
    All others, whole texts among them, stay where they are read.
    """
    bucket = lambda name: F.pmod(F.col(name), F.lit(BUCKETS))
    occupied = F.broadcast(few.select(bucket("of_hash").alias("bucket")).distinct())
    met = rows.join(occupied, bucket("hash") == F.col("bucket"), "left_semi").join(
        few, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("hash") == F.col("of_hash")), "left")
    rest = rows.join(occupied, bucket("hash") == F.col("bucket"), "left_anti")
    return met.unionByName(rest, allowMissingColumns=True)
