"""Units that each product will sell in the coming months.

The forecast goes from the top down: all units of the same month a year
before, times the growth since, are shared out by each product's part in the
last twelve months. Single products sell too few units a month to show a
season of their own; the whole table does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.functions.dates import month_index
from retailscope.operators.forecast import _label
from retailscope.session import stable

HORIZON = 3


def forecast_units(months: DataFrame, last: int) -> DataFrame:
    """Forecast of each product with sales in the twelve months up to month index ``last``.

    ``months`` holds units per product and month index; later months are not
    looked at. Growth compares the last three months with the same ones a year
    before. With less than a year of history, the monthly mean takes the place of
    the season.
    """
    known = months.where(F.col("idx") <= last)
    year = known.where(F.col("idx") > last - 12)
    totals = {r.idx: float(r.units or 0) for r in known.where(F.col("idx") > last - 24).groupBy("idx").agg(
        F.sum("units").alias("units")).collect()}  # a row per month
    units = lambda first, end: sum(totals.get(i, 0.0) for i in range(first, end + 1))
    a_year = units(last - 11, last)
    before = units(last - 14, last - 12)
    growth = units(last - 2, last) / before if before > 0 and last - 14 in totals else 1.0
    expected = [(last + step, max(0.0, growth * totals[last + step - 12] if last + step - 12 in totals else a_year / 12))
                for step in range(1, HORIZON + 1)]
    future = months.sparkSession.createDataFrame(expected, "idx int, expected double")
    parts = year.groupBy("product").agg(F.sum("units").alias("sold"))
    part = F.coalesce(F.try_divide(F.col("sold").cast("double"), F.lit(a_year)), F.lit(0.0))
    return parts.join(F.broadcast(future)).select(
        _label(F.lit(last)).alias("as_of"), "product", _label(F.col("idx")).alias("month"),
        F.greatest(part * F.col("expected"), F.lit(0.0)).alias("units"))


def product_demand_forecast(sales: DataFrame) -> DataFrame:
    """Units per product for the three months after the latest full month, and for those after the month
    three earlier, to be held against what was sold."""
    dated = sales.where(F.col("order_date").isNotNull() & F.col("product").isNotNull())
    months = stable(dated.groupBy("product", month_index(F.col("order_date")).alias("idx")).agg(F.sum("quantity").alias("units")))
    last = sales.agg((month_index(F.date_add(F.max("order_date"), 1)) - 1).alias("idx")).first().idx
    if last is None:
        return sales.sparkSession.createDataFrame([], "as_of string, product string, month string, units double")
    return forecast_units(months, last).unionByName(forecast_units(months, last - HORIZON))
