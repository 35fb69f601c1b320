"""Time series: monthly, daily, weekly and seasonal revenue.

Rows are always aggregated to days or months before any window runs. The
windows that follow have no partition key, but their input is bounded by
the calendar (days or months in the data), not by the table, so they stay
small at any table size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.dates import (
    day_name, month_label, month_name, utc_day, utc_midnight_micros, week_of_year, week_start)
from retailscope.functions.measures import mean_of, percentage, ratio
from retailscope.operators.distinct import with_distinct

DATE = "order_date"


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Revenue per calendar year and month; undated rows form one NULL row."""
    return sales.groupBy(F.year(DATE).alias("sales_year"), F.month(DATE).alias("sales_month")) \
        .agg(F.sum("total_sales").alias("total_sales"))


def monthly_sales_ranked(sales: DataFrame) -> DataFrame:
    """Monthly revenue labelled ``yyyy-MM``, highest first; undated rows are ``-``."""
    m = monthly_sales(sales)
    label = F.concat_ws("", F.col("sales_year").cast("string"), F.lit("-"),
                        F.lpad(F.col("sales_month").cast("string"), 2, "0"))
    return m.select(label.alias("month"), "total_sales").orderBy(F.desc_nulls_last("total_sales"))


def daily_sales(sales: DataFrame, name: str = "total_sales") -> DataFrame:
    return sales.groupBy("order_date").agg(F.sum("total_sales").alias(name))


def running_sales(sales: DataFrame) -> DataFrame:
    """Daily revenue and its running total, by date; undated rows are dropped."""
    days = daily_sales(sales.where(F.col(DATE).isNotNull()))
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.withColumn("rolling_total", F.sum("total_sales").over(w).cast("decimal(38,2)"))
            .orderBy("order_date"))


def moving_averages(sales: DataFrame) -> DataFrame:
    """Daily revenue with trailing 7-row and 30-row means.

    Windows count rows, not calendar days: days without sales are skipped
    and the first windows are shorter. The undated row sorts first.
    """
    days = daily_sales(sales, "daily_sales")
    order = F.asc_nulls_first("order_date")

    def trailing(rows: int) -> F.Column:
        w = Window.orderBy(order).rowsBetween(-(rows - 1), Window.currentRow)
        return mean_of(F.sum("daily_sales").over(w), F.count("daily_sales").over(w))

    return (days.select("order_date", "daily_sales",
                        trailing(7).alias("seven_day_moving_avg"),
                        trailing(30).alias("thirty_day_moving_avg"))
            .orderBy(order))


def sales_overview(sales: DataFrame, counts: dict[str, DataFrame] | None = None) -> DataFrame:
    """Monthly dashboard feed: revenue, orders, order value, year to date and growth.

    "Previous month" is the previous row in (year, month) order, so it may
    lie across a gap or a year end; growth is NULL when it is missing or 0.
    ``counts`` may hold finished distinct counts by column.
    """
    revenue = sales.groupBy(F.trunc(DATE, "month").alias("month")).agg(F.sum("total_sales").alias("monthly_sales"))
    months = with_distinct(revenue, sales, "month", "order_count", "order_id", counts).select(
        F.year("month").alias("year"), F.month("month").alias("month"), month_name("month").alias("month_name"),
        "monthly_sales", "order_count")
    ytd = Window.partitionBy("year").orderBy("month").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("monthly_sales").over(
        Window.orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month")))
    return (months.withColumn("previous_month_sales", prev)
            .select("year", "month", "month_name", "monthly_sales", "order_count",
                    ratio(F.col("monthly_sales"), F.col("order_count")).alias("average_order_value"),
                    F.sum("monthly_sales").over(ytd).cast("decimal(38,2)").alias("ytd_sales"),
                    "previous_month_sales",
                    F.try_divide(F.lit(100.0) * (F.col("monthly_sales")
                                                 - F.col("previous_month_sales")).cast("double"),
                                 F.col("previous_month_sales").cast("double"))
                    .alias("mom_growth_percentage")))


def unusual_sales_days(sales: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Revenue of every calendar date against the same weekday in the weeks around it.

    The expected revenue is the median of up to four weeks before and after, so a
    single odd week does not shift it. A day is unusual when its deviation (the
    logarithm of the ratio) is more than ``threshold`` times the median deviation
    of all days, or when nothing was sold though something was expected.
    """
    days = daily_sales(sales.where(F.col(DATE).isNotNull()), "daily_sales")
    span = days.agg(F.min(DATE).alias("first"), F.max(DATE).alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias(DATE))
    daily = calendar.join(days, DATE, "left").select(
        DATE, F.coalesce("daily_sales", F.lit(0)).cast("decimal(28,2)").alias("daily_sales"))
    weekday = Window.partitionBy(F.dayofweek(DATE)).orderBy(DATE)
    revenue = F.col("daily_sales").cast("double")
    around = F.sort_array(F.array_compact(F.array(
        *(shift(revenue, weeks).over(weekday) for weeks in range(1, 5) for shift in (F.lag, F.lead)))))
    lower, upper = F.floor((F.size("around") - 1) / 2), F.floor(F.size("around") / 2)
    middle = (F.col("around")[lower.cast("int")] + F.col("around")[upper.cast("int")]) / 2
    expected = daily.withColumn("around", around).withColumn(
        "expected_sales", F.when(F.size("around") > 0, middle))
    deviating = expected.withColumn("deviation", F.when(
        (F.col("daily_sales") > 0) & (F.col("expected_sales") > 0), F.ln(revenue / F.col("expected_sales"))))
    typical = F.median(F.abs("deviation")).over(Window.partitionBy())
    is_unusual = (F.abs("deviation") > threshold * F.col("typical")) | (
        (F.col("expected_sales") > 0) & (F.col("daily_sales") <= 0))
    return deviating.withColumn("typical", typical).select(
        DATE, "daily_sales", "expected_sales", "deviation", F.coalesce(is_unusual, F.lit(False)).alias("is_unusual"))


UNUSUAL_SALES_DAYS_SQL = """
WITH d AS (SELECT order_date, sum(total_sales) AS s FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1),
c AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date FROM d),
f AS (SELECT order_date, CAST(coalesce(s, 0) AS DECIMAL(28,2)) AS daily_sales FROM c LEFT JOIN d USING (order_date)),
e AS (SELECT a.order_date, a.daily_sales, median(CAST(b.daily_sales AS DOUBLE)) AS expected_sales
      FROM f a LEFT JOIN f b ON b.order_date <> a.order_date AND abs(b.order_date - a.order_date) IN (7, 14, 21, 28)
      GROUP BY 1, 2),
v AS (SELECT *, CASE WHEN daily_sales > 0 AND expected_sales > 0
                THEN ln(CAST(daily_sales AS DOUBLE) / expected_sales) END AS deviation FROM e)
SELECT *, coalesce(abs(deviation) > 5 * (SELECT median(abs(deviation)) FROM v)
                   OR (expected_sales > 0 AND daily_sales <= 0), FALSE) AS is_unusual
FROM v
"""


def monthly_performance(sales: DataFrame, counts: dict[str, DataFrame] | None = None) -> DataFrame:
    """Revenue, distinct orders and distinct customers per ``yyyy-MM``.

    ``counts`` may hold finished distinct counts by column.
    """
    months = sales.groupBy(F.trunc(DATE, "month").alias("month")).agg(F.sum("total_sales").alias("monthly_sales"))
    for name, column in (("order_count", "order_id"), ("customer_count", "customer_name")):
        months = with_distinct(months, sales, "month", name, column, counts)
    return months.withColumn("month", month_label("month")).orderBy(F.asc_nulls_first("month"))


def quarterly_sales(sales: DataFrame) -> DataFrame:
    """Revenue and distinct orders per calendar year and quarter."""
    q = F.quarter(DATE)
    return (sales.where(F.col(DATE).isNotNull())
            .groupBy(F.year(DATE).alias("year"), q.alias("quarter"))
            .agg(F.sum("total_sales").alias("total_sales"),
                 F.count_distinct("order_id").alias("order_count"))
            .select("year", "quarter",
                    F.concat(F.lit("Q"), F.col("quarter").cast("string")).alias("quarter_name"),
                    "total_sales", "order_count")
            .orderBy("year", "quarter"))


def month_of_year_sales(sales: DataFrame) -> DataFrame:
    """Revenue per month of the year pooled over all years, and the mean per year."""
    return (sales.where(F.col(DATE).isNotNull())
            .groupBy(F.month(DATE).alias("month_number"), month_name(DATE).alias("month_name"))
            .agg(F.sum("total_sales").alias("total_sales"),
                 F.count_distinct("order_id").alias("order_count"),
                 F.count_distinct(F.year(DATE)).alias("years"))
            .withColumn("average_monthly_sales", ratio(F.col("total_sales"), F.col("years")))
            .orderBy("month_number"))


def weekday_sales(sales: DataFrame) -> DataFrame:
    """Revenue per day of week (Sunday 1 .. Saturday 7) with the weekend flag."""
    dow = F.dayofweek(DATE)
    return (sales.where(F.col(DATE).isNotNull())
            .groupBy(dow.alias("day_of_week"), day_name(DATE).alias("day_name"))
            .agg(F.sum("total_sales").alias("total_sales"),
                 F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("order_date").alias("days"))
            .select("day_of_week", "day_name",
                    F.col("day_of_week").isin(1, 7).alias("is_weekend"),
                    "total_sales", "row_count", "days",
                    ratio(F.col("total_sales"), F.col("days")).alias("average_daily_sales"))
            .orderBy("day_of_week"))


def weekly_sales(sales: DataFrame) -> DataFrame:
    """Revenue and distinct orders per Sunday-based calendar week."""
    return (sales.where(F.col(DATE).isNotNull())
            .groupBy(F.year(DATE).alias("year"), week_of_year(DATE).alias("week_of_year"),
                     week_start(DATE).alias("week_start"))
            .agg(F.sum("total_sales").alias("total_sales"),
                 F.count_distinct("order_id").alias("order_count"))
            .orderBy("year", "week_of_year"))


def holiday_sales(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """Revenue on each holiday against the mean revenue of ordinary sale days.

    Both inputs are first reduced to one row per day, so the join and the
    baseline window work on calendar-sized tables. A day whose rows all lack an
    amount counts as a day with no revenue.
    """
    days = (sales.where(F.col(DATE).isNotNull()).groupBy("order_date")
            .agg(F.sum("total_sales").alias("total_sales"),
                 F.count_distinct("order_id").alias("order_count")))
    cal = holidays.select(F.col("holiday_date").alias("order_date"), "holiday_name",
                          F.lit(True).alias("is_holiday"))
    joined = days.join(cal, "order_date", "full_outer")
    ordinary = F.col("is_holiday").isNull()
    everything = Window.partitionBy()
    base_sum = F.sum(F.when(ordinary, F.col("total_sales"))).over(everything)
    base_days = F.count(F.when(ordinary, F.lit(1))).over(everything)
    with_base = joined.withColumn("baseline_daily_sales", mean_of(base_sum, base_days))
    return (with_base.where(F.col("is_holiday"))
            .select(F.col("order_date").alias("holiday_date"), "holiday_name", "total_sales",
                    F.coalesce(F.col("order_count"), F.lit(0).cast("long")).alias("order_count"),
                    "baseline_daily_sales",
                    F.try_divide(F.lit(100.0) * (F.col("total_sales").cast("double")
                                                 - F.col("baseline_daily_sales")),
                                 F.when(F.col("baseline_daily_sales") != 0,
                                        F.col("baseline_daily_sales")))
                    .alias("lift_percentage"))
            .orderBy("holiday_date"))


def approx_monthly_customers(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per ``yyyy-MM`` from mergeable sketches.

    With a relative standard deviation of 1%, an estimate is within 5% of
    the exact count far more often than 95% of the time.
    """
    return (sales.groupBy(month_label(DATE).alias("month"))
            .agg(F.approx_count_distinct("customer_name", rsd).alias("customers")))


def late_arrivals_report(order_lines: DataFrame, lateness_days: int = 30) -> DataFrame:
    """Per order month: rows, rows loaded late, their revenue, and the longest delay.

    A row is late when it was loaded at or after 00:00 UTC on its order
    date plus ``lateness_days``; the test is done on epoch values so the
    session time zone plays no part.
    """
    due = utc_midnight_micros(F.date_add(DATE, lateness_days))
    late = F.unix_micros("ingested_at") >= due
    delay = (utc_day(F.col("ingested_at")) - F.unix_date(DATE)).cast("int")
    return (order_lines.where(F.col(DATE).isNotNull())
            .groupBy(month_label(DATE).alias("month"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(late).alias("late_rows"),
                 F.coalesce(F.sum(F.when(late, F.col("total_sales"))),
                            F.lit(0).cast("decimal(28,2)")).alias("late_sales"),
                 F.max(delay).alias("max_delay_days"))
            .orderBy("month"))


def monthly_sales_as_known_at(order_lines: DataFrame, known_at: dt.datetime) -> DataFrame:
    """Monthly revenue as loaded by ``known_at`` against the final figure.

    ``restatement`` is what rows loaded later added (NULL sums count as 0).
    """
    known = F.col("ingested_at") <= F.lit(known_at)
    zero = F.lit(0).cast("decimal(28,2)")
    return (order_lines.groupBy(F.year(DATE).alias("sales_year"),
                                F.month(DATE).alias("sales_month"))
            .agg(F.sum(F.when(known, F.col("total_sales"))).alias("total_sales"),
                 F.sum("total_sales").alias("final_sales"),
                 F.count_if(known).alias("_known"))
            .where(F.col("_known") > 0)
            .select("sales_year", "sales_month", "total_sales", "final_sales",
                    (F.coalesce(F.col("final_sales"), zero)
                     - F.coalesce(F.col("total_sales"), zero)).alias("restatement")))


def pending_backlog(sales: DataFrame) -> DataFrame:
    """Per ``yyyy-MM`` order month: lines, orders and revenue still ``Pending``.

    ``pending_share`` is the pending revenue as a percentage of the month's
    revenue (NULL when that is zero or missing). Recent months carry most
    of the backlog, since orders settle some days after they are placed.
    Undated rows are left out.
    """
    pending = F.col("status") == "Pending"
    pending_sales = F.coalesce(F.sum(F.when(pending, F.col("total_sales"))),
                               F.lit(0).cast("decimal(28,2)"))
    total = F.sum("total_sales")
    return (sales.where(F.col(DATE).isNotNull())
            .groupBy(month_label(DATE).alias("month"))
            .agg(F.count_if(pending).alias("pending_rows"),
                 F.count_distinct(F.when(pending, F.col("order_id"))).alias("pending_orders"),
                 pending_sales.alias("pending_sales"),
                 total.alias("total_sales"),
                 percentage(pending_sales, total).alias("pending_share"))
            .orderBy("month"))


MONTHLY_SALES_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS sales_year, CAST(month(order_date) AS INTEGER) AS sales_month,
       CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales
FROM order_lines GROUP BY 1, 2
"""

MONTHLY_SALES_RANKED_SQL = """
SELECT coalesce(CAST(year(order_date) AS VARCHAR), '') || '-'
         || coalesce(lpad(CAST(month(order_date) AS VARCHAR), 2, '0'), '') AS month,
       CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales
FROM order_lines GROUP BY 1 ORDER BY total_sales DESC NULLS LAST
"""

RUNNING_SALES_SQL = """
WITH d AS (SELECT order_date, CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales
           FROM order_lines WHERE order_date IS NOT NULL GROUP BY order_date)
SELECT order_date, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS rolling_total
FROM d ORDER BY order_date
"""

MOVING_AVERAGES_SQL = """
WITH d AS (SELECT order_date, CAST(sum(total_sales) AS DECIMAL(28,2)) AS daily_sales
           FROM order_lines GROUP BY order_date)
SELECT order_date, daily_sales,
  CASE WHEN count(daily_sales) OVER w7 > 0 THEN CAST(sum(daily_sales) OVER w7 AS DOUBLE)
       / CAST(count(daily_sales) OVER w7 AS DOUBLE) END AS seven_day_moving_avg,
  CASE WHEN count(daily_sales) OVER w30 > 0 THEN CAST(sum(daily_sales) OVER w30 AS DOUBLE)
       / CAST(count(daily_sales) OVER w30 AS DOUBLE) END AS thirty_day_moving_avg
FROM d
WINDOW w7 AS (ORDER BY order_date ASC NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (ORDER BY order_date ASC NULLS FIRST ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
ORDER BY order_date NULLS FIRST
"""

SALES_OVERVIEW_SQL = """
WITH m AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
         strftime(order_date, '%B') AS month_name,
         CAST(sum(total_sales) AS DECIMAL(28,2)) AS monthly_sales,
         count(DISTINCT order_id) AS order_count
  FROM order_lines GROUP BY 1, 2, 3),
p AS (SELECT *, lag(monthly_sales) OVER (ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST)
                AS previous_month_sales FROM m)
SELECT year, month, month_name, monthly_sales, order_count,
       CASE WHEN order_count > 0 THEN CAST(monthly_sales AS DOUBLE) / CAST(order_count AS DOUBLE) END
         AS average_order_value,
       CAST(sum(monthly_sales) OVER (PARTITION BY year ORDER BY month
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS ytd_sales,
       previous_month_sales,
       CASE WHEN previous_month_sales <> 0 THEN
         100.0::DOUBLE * CAST(monthly_sales - previous_month_sales AS DOUBLE)
         / CAST(previous_month_sales AS DOUBLE) END AS mom_growth_percentage
FROM p
"""

MONTHLY_PERFORMANCE_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, CAST(sum(total_sales) AS DECIMAL(28,2)) AS monthly_sales,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_name) AS customer_count
FROM order_lines GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

QUARTERLY_SALES_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
       'Q' || CAST(quarter(order_date) AS VARCHAR) AS quarter_name,
       CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales, count(DISTINCT order_id) AS order_count
FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

MONTH_OF_YEAR_SALES_SQL = """
SELECT CAST(month(order_date) AS INTEGER) AS month_number, strftime(order_date, '%B') AS month_name,
       CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales, count(DISTINCT order_id) AS order_count,
       count(DISTINCT year(order_date)) AS years,
       CAST(CAST(sum(total_sales) AS DECIMAL(28,2)) AS DOUBLE)
         / CAST(count(DISTINCT year(order_date)) AS DOUBLE) AS average_monthly_sales
FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1
"""

WEEKDAY_SALES_SQL = """
SELECT CAST(dayofweek(order_date) + 1 AS INTEGER) AS day_of_week, strftime(order_date, '%A') AS day_name,
       dayofweek(order_date) IN (0, 6) AS is_weekend,
       CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales, count(*) AS row_count,
       count(DISTINCT order_date) AS days,
       CAST(CAST(sum(total_sales) AS DECIMAL(28,2)) AS DOUBLE)
         / CAST(count(DISTINCT order_date) AS DOUBLE) AS average_daily_sales
FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1
"""

WEEKLY_SALES_SQL = """
WITH d AS (
  SELECT *, CAST((dayofyear(order_date) + dayofweek(date_trunc('year', order_date)) + 1 - 2) // 7 + 1
                 AS INTEGER) AS week_of_year,
         greatest(CAST(order_date - CAST(dayofweek(order_date) AS INTEGER) AS DATE),
                  CAST(date_trunc('year', order_date) AS DATE)) AS week_start
  FROM order_lines WHERE order_date IS NOT NULL)
SELECT CAST(year(order_date) AS INTEGER) AS year, week_of_year, week_start,
       CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales, count(DISTINCT order_id) AS order_count
FROM d GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

HOLIDAY_SALES_SQL = """
WITH d AS (SELECT order_date, CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales,
                  count(DISTINCT order_id) AS order_count
           FROM order_lines WHERE order_date IS NOT NULL GROUP BY order_date),
b AS (SELECT CASE WHEN count(total_sales) > 0 THEN CAST(sum(total_sales) AS DOUBLE)
                  / CAST(count(total_sales) AS DOUBLE) END AS baseline
      FROM d WHERE order_date NOT IN (SELECT holiday_date FROM holiday_dates))
SELECT h.holiday_date, h.holiday_name, d.total_sales, coalesce(d.order_count, 0) AS order_count,
       b.baseline AS baseline_daily_sales,
       CASE WHEN b.baseline <> 0 THEN 100.0::DOUBLE * (CAST(d.total_sales AS DOUBLE) - b.baseline)
            / b.baseline END AS lift_percentage
FROM holiday_dates h LEFT JOIN d ON d.order_date = h.holiday_date, b
"""

LATE_ARRIVALS_REPORT_SQL = """
WITH l AS (SELECT *, epoch_us(ingested_at) >= epoch_us(CAST(order_date + 30 AS TIMESTAMP)) AS late
           FROM order_lines WHERE order_date IS NOT NULL)
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS row_count, count(*) FILTER (WHERE late) AS late_rows,
       coalesce(CAST(sum(total_sales) FILTER (WHERE late) AS DECIMAL(28,2)), 0.00::DECIMAL(28,2)) AS late_sales,
       CAST(max(CAST(floor(epoch_us(ingested_at) / 86400000000) AS BIGINT)
                - date_diff('day', DATE '1970-01-01', order_date)) AS INTEGER) AS max_delay_days
FROM l GROUP BY 1 ORDER BY 1
"""


def monthly_sales_as_known_at_sql(known_at: str) -> str:
    return f"""
SELECT CAST(year(order_date) AS INTEGER) AS sales_year, CAST(month(order_date) AS INTEGER) AS sales_month,
       CAST(sum(total_sales) FILTER (WHERE ingested_at <= TIMESTAMPTZ '{known_at}') AS DECIMAL(28,2)) AS total_sales,
       CAST(sum(total_sales) AS DECIMAL(28,2)) AS final_sales,
       CAST(coalesce(sum(total_sales), 0) - coalesce(sum(total_sales) FILTER (
            WHERE ingested_at <= TIMESTAMPTZ '{known_at}'), 0) AS DECIMAL(29,2)) AS restatement
FROM order_lines GROUP BY 1, 2
HAVING count(*) FILTER (WHERE ingested_at <= TIMESTAMPTZ '{known_at}') > 0
"""

PENDING_BACKLOG_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month,
       count(*) FILTER (WHERE status = 'Pending') AS pending_rows,
       count(DISTINCT order_id) FILTER (WHERE status = 'Pending') AS pending_orders,
       CAST(coalesce(sum(total_sales) FILTER (WHERE status = 'Pending'), 0) AS DECIMAL(28,2))
         AS pending_sales,
       CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales,
       CASE WHEN sum(total_sales) <> 0
            THEN 100.0::DOUBLE * CAST(coalesce(sum(total_sales) FILTER (WHERE status = 'Pending'), 0)
                                      AS DOUBLE) / CAST(sum(total_sales) AS DOUBLE) END AS pending_share
FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1
"""
