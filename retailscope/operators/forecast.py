"""Monthly revenue forecast for planning the year-end peak.

Level, trend and season: the forecast for a future month is the mean
monthly revenue of the last twelve months, or of all months since the first
sale where there are fewer, times the growth of those twelve
months over the twelve before, times the month's seasonal index. The index
is the month's revenue relative to its calendar year's monthly mean,
averaged over every year with data, so one unusual month does not set the
shape alone. All work happens on monthly totals, a table bounded by the
calendar, not by the sales table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.dates import month_index
from retailscope.functions.measures import ratio


def _label(index: F.Column) -> F.Column:
    return F.date_format(F.make_date(F.floor(index / 12).cast("int"),
                                     (index % 12 + 1).cast("int"), F.lit(1)), "yyyy-MM")


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Revenue per month index (months since year 0) over dated rows."""
    return (sales.where(F.col("order_date").isNotNull())
            .groupBy(month_index(F.col("order_date")).alias("idx"))
            .agg(F.sum("total_sales").alias("sales")))


def seasonal_index(months: DataFrame) -> DataFrame:
    """Per calendar month (1..12): mean ratio of its revenue to its year's monthly mean."""
    year = F.floor(F.col("idx") / 12)
    per_year = Window.partitionBy(year)
    rel = months.withColumn("rel", ratio(F.col("sales"), F.avg(F.col("sales").cast("double"))
                                         .over(per_year)))
    return (rel.groupBy((F.col("idx") % 12 + 1).alias("month_number"))
            .agg(F.avg("rel").alias("seasonal_index")))


def sales_forecast(sales: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast revenue for the ``horizon`` months after the last month with sales.

    Columns: month (``yyyy-MM``), forecast, the recent monthly level, the
    growth factor and the seasonal index used. Growth is taken as 1 until
    two years of history exist.
    """
    months = monthly_totals(sales).withColumn("last", F.max("idx").over(Window.partitionBy()))
    recent = F.col("idx") > F.col("last") - 12
    prior = (F.col("idx") <= F.col("last") - 12) & (F.col("idx") > F.col("last") - 24)
    level = months.agg(
        F.max("last").alias("last"),
        (F.sum(F.when(recent, F.col("sales"))).cast("double")
         / F.least(F.lit(12), F.max("last") - F.min("idx") + 1)).alias("level"),
        ratio(F.sum(F.when(recent, F.col("sales"))), F.sum(F.when(prior, F.col("sales"))))
        .alias("growth"),
        F.count_if(prior).alias("prior_months"))
    growth = F.when(F.col("prior_months") == 12, F.col("growth")).otherwise(F.lit(1.0))
    future = (level.where(F.col("last").isNotNull())
              .select(F.explode(F.sequence(F.col("last") + 1, F.col("last") + horizon)).alias("idx"),
                      "level", growth.alias("growth_factor")))
    season = seasonal_index(monthly_totals(sales))
    joined = future.join(season, (future["idx"] % 12 + 1) == season["month_number"], "left")
    forecast = F.col("level") * F.col("growth_factor") * F.coalesce(F.col("seasonal_index"),
                                                                     F.lit(1.0))
    return (joined.select(_label(F.col("idx")).alias("month"), forecast.alias("forecast_sales"),
                          F.col("level").alias("recent_monthly_level"), "growth_factor",
                          "seasonal_index")
            .orderBy("month"))
