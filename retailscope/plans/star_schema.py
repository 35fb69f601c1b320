"""The flat sales table as facts and dimensions whose keys last.

Every run adds the members that a dimension lacks and writes the facts anew.
Both are numbered batches (see :mod:`retailscope.plans.committed`): a stopped
run leaves earlier keys and facts as they were, and keys that it had already
given are used again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.plans import committed

DIMENSIONS = {
    "customer": ["customer_name"],
    "product": ["product", "category"],
    "location": ["customer_location"],
    "payment": ["payment_method"],
}

FACT_COLUMNS = ["order_id", "date_key", "customer_key", "product_key", "location_key", "payment_key",
                "price", "quantity", "total_sales", "status", "ingested_at"]

OUTPUT_COLUMNS = ["order_id", "date_key", "customer_key", "customer_name", "product_key", "product", "category",
                  "location_key", "customer_location", "payment_key", "payment_method", "price", "quantity",
                  "total_sales", "status", "ingested_at"]


def _same(members: DataFrame, columns: list[str]) -> tuple[DataFrame, Column]:
    """Members with their columns renamed, and the condition that a row is that member; NULL equals NULL."""
    renamed = members.withColumnsRenamed({c: f"member_{c}" for c in columns})
    return renamed, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"member_{c}")) for c in columns])


def read_dimension(spark: SparkSession, folder: str) -> DataFrame | None:
    parts = committed.committed(spark, folder)
    return spark.read.parquet(*parts) if parts else None


def update_dimension(order_lines: DataFrame, name: str, folder: str) -> DataFrame:
    """Give a key to every member that has none yet; returns all members.

    New keys continue behind the highest one. Tasks number their own members in
    ranges that never meet, so keys have gaps but no task sees all members.
    """
    spark, columns, key = order_lines.sparkSession, DIMENSIONS[name], f"{name}_key"
    members = order_lines.select(*columns).distinct()
    known, first = read_dimension(spark, folder), 0
    if known is not None:
        renamed, same = _same(known.drop(key), columns)
        members = members.join(renamed, same, "left_anti")
        first = (known.agg(F.max(key)).first()[0] or 0) + 1
    members.withColumn(key, F.monotonically_increasing_id() + F.lit(first)).write.mode("errorifexists").parquet(
        committed.next_batch(spark, folder))
    return read_dimension(spark, folder)


def write_star_schema(order_lines: DataFrame, folder: str) -> DataFrame:
    """Update the four dimensions, write the facts and return them with their members looked up by key."""
    spark, facts = order_lines.sparkSession, order_lines
    # Customers, the largest dimension, come last: by then keys have replaced the other names in the shuffled rows.
    for name, columns in reversed(DIMENSIONS.items()):
        renamed, same = _same(update_dimension(order_lines, name, f"{folder}/{name}"), columns)
        facts = facts.join(renamed, same, "left").drop(*renamed.columns[:len(columns)])
    day = F.date_format("order_date", "yyyyMMdd").cast("int")
    target = committed.next_batch(spark, f"{folder}/sales")
    facts.withColumn("date_key", day).select(*FACT_COLUMNS).write.mode("errorifexists").parquet(target)
    return read_star_schema(spark, folder)


def read_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The latest facts with the values of their dimensions."""
    facts = spark.read.parquet(committed.committed(spark, f"{folder}/sales")[-1])
    for name in DIMENSIONS:
        facts = facts.join(read_dimension(spark, f"{folder}/{name}"), f"{name}_key", "left")
    return facts.select(*OUTPUT_COLUMNS)
