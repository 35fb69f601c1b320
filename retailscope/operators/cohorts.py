"""Acquisition cohorts: retention and revenue by months since first purchase.

A customer's cohort is the ``yyyy-MM`` of their earliest order date, of any
status. Rows are first reduced to one per (customer, calendar month), which
Spark combines map-side; a customer then has at most one row per month of
the calendar, so the per-customer first month is a window over a bounded
group and the raw rows are never joined back to the customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.dates import month_index
from retailscope.functions.measures import mean_of, percentage

CUSTOMER = "customer_name"


def _index_label(index: F.Column) -> F.Column:
    """``yyyy-MM`` from a month index (months since year 0)."""
    return F.date_format(F.make_date(F.floor(index / 12).cast("int"),
                                     (index % 12 + 1).cast("int"), F.lit(1)), "yyyy-MM")


def customer_months(sales: DataFrame) -> DataFrame:
    """One row per (customer, month) with rows, month NULL for undated rows.

    Carries the rows, the revenue and its non-NULL count of that month, and
    the customer's first month index and offset (NULL for undated rows).
    """
    monthly = (sales.where(F.col(CUSTOMER).isNotNull())
               .groupBy(CUSTOMER, month_index(F.col("order_date")).alias("month"))
               .agg(F.count(F.lit(1)).alias("rows"), F.sum("total_sales").alias("revenue"),
                    F.count("total_sales").alias("priced_rows")))
    first = F.min("month").over(Window.partitionBy(CUSTOMER))
    return (monthly.withColumn("first_month", first)
            .withColumn("offset", (F.col("month") - F.col("first_month")).cast("int"))
            .withColumn("cohort_month", _index_label(F.col("first_month"))))


def cohort_totals(sales: DataFrame) -> DataFrame:
    """Active customers, rows and revenue per (cohort, months since); persisted once, it serves all cohort reports."""
    return customer_months(sales).groupBy("cohort_month", "offset").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("rows").alias("number_of_orders"),
        F.sum("revenue").cast("decimal(28,2)").alias("total_sales"), F.sum("priced_rows").alias("_n"))


def _active_counts(sales: DataFrame) -> DataFrame:
    return cohort_totals(sales).select(
        "cohort_month", F.col("offset").alias("months_since_first_purchase"), "active_customers")


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Active customers per (cohort, months since), as a share of the cohort's first row.

    By this report's definition, ``cohort_size`` repeats the active count and
    the baseline is the cohort's row with the smallest offset, NULL (an
    undated row) counting as smallest. Retention can rise again, since it
    counts activity in a month, not unbroken survival.
    """
    counts = _active_counts(sales)
    w = (Window.partitionBy("cohort_month")
         .orderBy(F.asc_nulls_first("months_since_first_purchase"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    base = F.first("active_customers").over(w)
    return (counts.select("cohort_month", F.col("active_customers").alias("cohort_size"),
                          "months_since_first_purchase", "active_customers",
                          percentage(F.col("active_customers"), base).alias("retention_rate"))
            .orderBy(F.asc_nulls_first("cohort_month"),
                     F.asc_nulls_first("months_since_first_purchase")))


def cohort_retention_true_size(sales: DataFrame) -> DataFrame:
    """Retention against the true cohort size: the customers first buying that month."""
    counts = _active_counts(sales)
    size = F.max(F.when(F.col("months_since_first_purchase") == 0,
                        F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    sized = counts.withColumn("cohort_size", F.when(F.col("cohort_month").isNotNull(), size))
    return (sized.select("cohort_month", "cohort_size", "months_since_first_purchase",
                         "active_customers",
                         percentage(F.col("active_customers"), F.col("cohort_size"))
                         .alias("retention_rate"))
            .orderBy(F.asc_nulls_first("cohort_month"),
                     F.asc_nulls_first("months_since_first_purchase")))


def cohort_revenue(sales: DataFrame) -> DataFrame:
    """Rows, revenue and mean line value per (cohort, months since first purchase)."""
    return (cohort_totals(sales)
            .select("cohort_month",
                           F.col("offset").alias("months_since_first_purchase"),
                           "number_of_orders", "total_sales",
                           mean_of(F.col("total_sales"), F.col("_n")).alias("average_order_value"))
            .orderBy(F.asc_nulls_first("cohort_month"),
                     F.asc_nulls_first("months_since_first_purchase")))


def cohort_six_month_retention(sales: DataFrame, months: int = 6) -> DataFrame:
    """Share of each cohort with a row exactly ``months`` calendar months after its first.

    Cohorts too recent to have reached that month appear with 0 retained.
    """
    dated = customer_months(sales).where(F.col("month").isNotNull())
    return (dated.groupBy("cohort_month")
            .agg(F.count_distinct(CUSTOMER).alias("cohort_size"),
                 F.count_if(F.col("offset") == months).alias("retained_customers"))
            .withColumn("retention_rate",
                        percentage(F.col("retained_customers"), F.col("cohort_size")))
            .orderBy("cohort_month"))



def new_vs_returning_customers(sales: DataFrame) -> DataFrame:
    """Per ``yyyy-MM`` month: customers buying for the first time and returning ones.

    A customer is new in the month of their earliest dated row and
    returning in every later month with a row. Revenue is split the same
    way; ``returning_share`` is the percentage of the month's active
    customers who had bought before. Built on the one-row-per-customer-month
    table, so no raw row is joined or windowed.
    """
    months = customer_months(sales).where(F.col("month").isNotNull())
    is_new = F.col("offset") == 0
    active = F.count(F.lit(1))
    returning = F.count_if(~is_new)
    return (months.groupBy(_index_label(F.col("month")).alias("month"))
            .agg(F.count_if(is_new).alias("new_customers"),
                 returning.alias("returning_customers"),
                 F.sum(F.when(is_new, F.col("revenue"))).alias("new_customer_sales"),
                 F.sum(F.when(~is_new, F.col("revenue"))).alias("returning_customer_sales"),
                 percentage(returning, active).alias("returning_share"))
            .orderBy("month"))


_FIRST = """
WITH f AS (SELECT customer_name, min(order_date) AS first_date
           FROM order_lines WHERE customer_name IS NOT NULL GROUP BY customer_name),
a AS (SELECT s.customer_name, strftime(f.first_date, '%Y-%m') AS cohort_month,
             CAST(12 * (year(s.order_date) - year(f.first_date))
                  + (month(s.order_date) - month(f.first_date)) AS INTEGER) AS months_since_first_purchase,
             s.total_sales
      FROM order_lines s JOIN f ON s.customer_name = f.customer_name)
"""

COHORT_RETENTION_SQL = _FIRST + """,
c AS (SELECT cohort_month, months_since_first_purchase, count(DISTINCT customer_name) AS active_customers
      FROM a GROUP BY 1, 2)
SELECT cohort_month, active_customers AS cohort_size, months_since_first_purchase, active_customers,
       100.0::DOUBLE * CAST(active_customers AS DOUBLE) / CAST(first_value(active_customers) OVER (
         PARTITION BY cohort_month ORDER BY months_since_first_purchase ASC NULLS FIRST) AS DOUBLE)
         AS retention_rate
FROM c ORDER BY cohort_month NULLS FIRST, months_since_first_purchase NULLS FIRST
"""

COHORT_RETENTION_TRUE_SIZE_SQL = _FIRST + """,
c AS (SELECT cohort_month, months_since_first_purchase, count(DISTINCT customer_name) AS active_customers
      FROM a GROUP BY 1, 2),
z AS (SELECT cohort_month, active_customers AS cohort_size FROM c
      WHERE months_since_first_purchase = 0 AND cohort_month IS NOT NULL)
SELECT c.cohort_month, z.cohort_size, c.months_since_first_purchase, c.active_customers,
       100.0::DOUBLE * CAST(c.active_customers AS DOUBLE) / CAST(z.cohort_size AS DOUBLE) AS retention_rate
FROM c LEFT JOIN z ON c.cohort_month = z.cohort_month
"""

COHORT_REVENUE_SQL = _FIRST + """
SELECT cohort_month, months_since_first_purchase, count(*) AS number_of_orders,
       CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales,
       CASE WHEN count(total_sales) > 0 THEN CAST(CAST(sum(total_sales) AS DECIMAL(28,2)) AS DOUBLE)
            / CAST(count(total_sales) AS DOUBLE) END AS average_order_value
FROM a GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

COHORT_SIX_MONTH_RETENTION_SQL = """
WITH f AS (SELECT customer_name, min(order_date) AS first_date
           FROM order_lines WHERE customer_name IS NOT NULL AND order_date IS NOT NULL
           GROUP BY customer_name),
r AS (SELECT DISTINCT s.customer_name FROM order_lines s JOIN f ON s.customer_name = f.customer_name
      WHERE 12 * (year(s.order_date) - year(f.first_date)) + (month(s.order_date) - month(f.first_date)) = 6)
SELECT strftime(f.first_date, '%Y-%m') AS cohort_month, count(*) AS cohort_size,
       count(r.customer_name) AS retained_customers,
       100.0::DOUBLE * CAST(count(r.customer_name) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS retention_rate
FROM f LEFT JOIN r ON f.customer_name = r.customer_name GROUP BY 1
"""

NEW_VS_RETURNING_CUSTOMERS_SQL = """
WITH cm AS (SELECT customer_name, year(order_date) * 12 + month(order_date) - 1 AS m,
                   sum(total_sales) AS revenue
            FROM order_lines WHERE customer_name IS NOT NULL AND order_date IS NOT NULL
            GROUP BY 1, 2),
f AS (SELECT customer_name, min(m) AS fm FROM cm GROUP BY 1)
SELECT strftime(make_date(CAST(cm.m // 12 AS INTEGER), CAST(cm.m % 12 + 1 AS INTEGER), 1), '%Y-%m')
         AS month,
       count(*) FILTER (WHERE cm.m = f.fm) AS new_customers,
       count(*) FILTER (WHERE cm.m > f.fm) AS returning_customers,
       CAST(sum(revenue) FILTER (WHERE cm.m = f.fm) AS DECIMAL(38,2)) AS new_customer_sales,
       CAST(sum(revenue) FILTER (WHERE cm.m > f.fm) AS DECIMAL(38,2)) AS returning_customer_sales,
       100.0::DOUBLE * count(*) FILTER (WHERE cm.m > f.fm) / count(*) AS returning_share
FROM cm JOIN f USING (customer_name) GROUP BY 1
"""
