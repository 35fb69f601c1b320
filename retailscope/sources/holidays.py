"""The holiday calendar: one row per holiday date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from retailscope.sources.sales import read_table

HOLIDAY_SCHEMA = T.StructType([
    T.StructField("holiday_date", T.DateType()),
    T.StructField("holiday_name", T.StringType()),
])


def read_holidays(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, HOLIDAY_SCHEMA, fmt)
