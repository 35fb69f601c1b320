"""The date dimension: one row per day with calendar attributes.

Days are generated set-wise (a range of day offsets, or one ``sequence``
exploded) rather than inserted one by one. Weeks follow the Sunday-based
numbering in :mod:`retailscope.functions.dates`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.functions.dates import day_name, month_name, week_of_year

DEFAULT_HOLIDAYS = (dt.date(2025, 1, 1), dt.date(2025, 12, 25))


def calendar_columns(d: F.Column, is_holiday: F.Column) -> list[F.Column]:
    dow = F.dayofweek(d)
    return [
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d.alias("full_date"),
        dow.alias("day_of_week"),
        day_name(d).alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        week_of_year(d).alias("week_of_year"),
        F.month(d).alias("month_number"),
        month_name(d).alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.year(d).alias("year"),
        dow.isin(1, 7).alias("is_weekend"),
        is_holiday.alias("is_holiday"),
    ]


def date_dimension(spark: SparkSession, start: dt.date = dt.date(2025, 1, 1),
                   end: dt.date = dt.date(2025, 12, 31),
                   holidays: tuple[dt.date, ...] = DEFAULT_HOLIDAYS) -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive; empty when ``start > end``."""
    days = max(0, (end - start).days + 1)
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    flag = d.isin(*[F.lit(h) for h in holidays]) if holidays else F.lit(False)
    return spark.range(days).select(*calendar_columns(d, flag))


def calendar_for(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """Date dimension spanning the sales table's dates, flagged from a holiday table.

    The span is one aggregate row expanded into days, so its size follows
    the calendar, not the table; holiday flags come from a join on the date.
    """
    span = sales.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("full_date"))
    flagged = days.join(holidays.select(F.col("holiday_date").alias("full_date"),
                                        F.lit(True).alias("_h")).distinct(),
                        "full_date", "left")
    return flagged.select(*calendar_columns(F.col("full_date"),
                                            F.coalesce(F.col("_h"), F.lit(False))))


DATE_DIMENSION_SQL = """
WITH span AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM order_lines),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date
      FROM span WHERE lo IS NOT NULL)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(dayofweek(full_date) + 1 AS INTEGER) AS day_of_week, strftime(full_date, '%A') AS day_name,
       CAST(day(full_date) AS INTEGER) AS day_of_month, CAST(dayofyear(full_date) AS INTEGER) AS day_of_year,
       CAST((dayofyear(full_date) + dayofweek(date_trunc('year', full_date)) + 1 - 2) // 7 + 1 AS INTEGER)
         AS week_of_year,
       CAST(month(full_date) AS INTEGER) AS month_number, strftime(full_date, '%B') AS month_name,
       CAST(quarter(full_date) AS INTEGER) AS quarter, 'Q' || CAST(quarter(full_date) AS VARCHAR) AS quarter_name,
       CAST(year(full_date) AS INTEGER) AS year, dayofweek(full_date) IN (0, 6) AS is_weekend,
       full_date IN (SELECT holiday_date FROM holiday_dates) AS is_holiday
FROM d
"""
