"""Finding complete outputs in a folder of numbered write batches.

Spark writes ``_SUCCESS`` into an output folder only after the job commits,
so a folder without it is the remains of a stopped run and is ignored. New
batches always get a number above every existing folder, committed or not,
so a rerun never writes into a half-written folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_PREFIX = "batch="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def batches(spark: SparkSession, root: str) -> list[tuple[int, str, bool]]:
    """``(number, path, committed)`` for every batch folder under ``root``."""
    jvm, p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(BATCH_PREFIX):
            number = int(name[len(BATCH_PREFIX):])
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((number, f"{root.rstrip('/')}/{name}", done))
    return sorted(out)


def committed(spark: SparkSession, root: str) -> list[str]:
    return [path for _, path, done in batches(spark, root) if done]


def next_batch(spark: SparkSession, root: str) -> str:
    numbers = [n for n, _, _ in batches(spark, root)]
    return f"{root.rstrip('/')}/{BATCH_PREFIX}{(max(numbers) + 1) if numbers else 0:06d}"
