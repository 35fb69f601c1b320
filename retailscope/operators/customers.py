"""Customer rankings, segments, lifetime value and journeys.

A customer is a distinct ``customer_name`` compared exactly; the NULL name
is one customer. Every per-customer figure is a grouped aggregate that Spark
combines map-side, so a customer holding a large share of all rows (such as
a guest checkout account) is summed in parallel rather than in one task.
Distinct order counts are planned as a first grouping on (customer, order),
which also spreads such a customer over many tasks.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.measures import mean_of, percentage, sample_stddev
from retailscope.functions.rules import (
    SEGMENT_LOYAL, SEGMENT_VIP, buyer_type, rfm_segment)
from retailscope.operators import ranking
from retailscope.session import stable

CUSTOMER = "customer_name"


def _as_of(as_of: dt.date | None) -> Column:
    return F.current_date() if as_of is None else F.lit(as_of)


_STATUSES = {"completed": "Completed", "pending": "Pending", "cancelled": "Cancelled"}


def customer_totals(sales: DataFrame) -> DataFrame:
    """Per customer: first and last order date, distinct orders and revenue, also by status.

    Rows are first reduced to one per customer and order, so that orders are
    counted without comparing them again. Reports select what they need; persisted
    once, this table serves all of them. A status's revenue is NULL without amounts.
    """
    of = {key: F.col("status") == value for key, value in _STATUSES.items()}
    amount = F.col("total_sales")
    # An order has few lines: summed before the shuffle, they would take more room, not less.
    per_order = sales.repartition(CUSTOMER, "order_id").groupBy(CUSTOMER, "order_id").agg(
        F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"), F.sum(amount).alias("amount"),
        F.min(F.when(of["completed"], F.col("order_date"))).alias("first_completed"),
        *(F.max(is_status).alias(f"is_{key}") for key, is_status in of.items()),
        *(F.sum(F.when(is_status, amount)).alias(f"{key}_amount") for key, is_status in of.items()))
    known = F.col("order_id").isNotNull()
    total = lambda column: F.sum(column).cast("decimal(28,2)")
    return per_order.groupBy(CUSTOMER).agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.count("order_id").alias("orders"), total("amount").alias("revenue"),
        F.min("first_completed").alias("first_completed"),
        *(F.count_if(F.col(f"is_{key}") & known).alias(f"{key}_orders") for key in of),
        *(F.max(f"is_{key}").alias(f"is_{key}") for key in of),
        *(total(f"{key}_amount").alias(f"{key}_amount") for key in of))


def customer_revenue(sales: DataFrame) -> DataFrame:
    return buyer_profile(sales).select(CUSTOMER, F.col("_revenue").alias("total_sales"))


def top_customers(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with most revenue, numbered 1..n by revenue.

    Ties are broken by name, NULL first. The top ``n`` is taken before the
    numbering window, which then sees only ``n`` rows.
    """
    order = [F.desc_nulls_last("total_sales"), F.asc_nulls_first(CUSTOMER)]
    top = customer_revenue(sales).orderBy(*order).limit(n)
    return top.withColumn("row_num", F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---------------------------------------------------------------- RFM

RFM_ORDERINGS = {
    "r_score": ranking.Ordering((("recency", False, True), (CUSTOMER, False, True))),
    "f_score": ranking.Ordering((("frequency", True, False), (CUSTOMER, False, True))),
    "m_score": ranking.Ordering((("monetary", True, False), (CUSTOMER, False, True))),
}

RFM_COLUMNS = ["customer_name", "recency", "frequency", "monetary", "r_score", "f_score",
               "m_score", "rfm_combined", "customer_segment"]


def rfm_metrics(sales: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per customer: days since the last order, distinct orders and revenue."""
    return customer_totals(sales).select(
        CUSTOMER, F.datediff(_as_of(as_of), F.col("last_date")).cast("int").alias("recency"),
        F.col("orders").alias("frequency"), F.col("revenue").alias("monetary"))


def _label(scored: DataFrame, best_is_high: bool) -> DataFrame:
    if best_is_high:
        scored = scored.select(CUSTOMER, "recency", "frequency", "monetary",
                               *[(6 - F.col(c)).cast("int").alias(c) for c in RFM_ORDERINGS])
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scored.select(
        CUSTOMER, "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
        F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm_combined"),
        rfm_segment(r, f, m).alias("customer_segment"))


def _segment_priority(segment: Column) -> Column:
    return F.when(segment == SEGMENT_VIP, 1).when(segment == SEGMENT_LOYAL, 2).otherwise(3)


def rfm_segments(sales: DataFrame, as_of: dt.date | None = None, best_is_high: bool = False,
                 bucket_rows: int = ranking.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Recency, frequency and monetary quintiles and a segment per customer.

    Scores are tiles of recency ascending (NULL first), frequency descending
    and monetary descending (NULL last), ties broken by name, so tile 1
    holds the most recent, frequent and spending customers while the
    segment rules treat 4 and 5 as best: by default the "VIP" label goes to
    stale, rare, low spenders; that is the defined scoring.
    ``best_is_high=True`` scores ``6 - tile`` so 5 marks the best.

    Tiles come from a distributed exact rank, never a single-task window.
    Output is ordered VIP, then Loyal, then the rest.
    """
    metrics = stable(rfm_metrics(sales, as_of))
    scored = ranking.exact_tiles(metrics, RFM_ORDERINGS, 5, bucket_rows)
    labelled = _label(scored, best_is_high)
    return labelled.orderBy(_segment_priority(F.col("customer_segment")),
                            F.asc_nulls_first(CUSTOMER))


def approx_rfm_segments(sales: DataFrame, as_of: dt.date | None = None,
                        best_is_high: bool = False,
                        sample_rows: int = ranking.APPROX_SAMPLE_ROWS) -> DataFrame:
    """RFM scores from sampled tile boundaries: no shuffle of the customers.

    A score can differ from the exact tile only for customers whose rank is
    close to a tile boundary; scores never decrease along each ordering.
    """
    metrics = stable(rfm_metrics(sales, as_of))
    scored = ranking.approx_tiles(metrics, RFM_ORDERINGS, 5, sample_rows)
    return _label(scored, best_is_high)


def rfm_segment_share(sales: DataFrame, as_of: dt.date | None = None,
                      best_is_high: bool = False,
                      bucket_rows: int = ranking.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Customers per RFM segment and their percentage of all customers."""
    metrics = stable(rfm_metrics(sales, as_of))
    labelled = _label(ranking.exact_tiles(metrics, RFM_ORDERINGS, 5, bucket_rows), best_is_high)
    counts = labelled.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("customer_count"))
    total = F.sum("customer_count").over(Window.partitionBy())
    return (counts.withColumn("percentage", percentage(F.col("customer_count"), total))
            .orderBy(F.desc("customer_count")))


# ---------------------------------------------------------------- buyer types

def buyer_profile(sales: DataFrame) -> DataFrame:
    """Per customer: category diversity, price statistics, premium rows, revenue."""
    price = F.col("price")
    return (sales.groupBy(CUSTOMER)
            .agg(F.size(F.collect_set("category")).cast("long").alias("category_diversity"),
                 F.sum(price).alias("_s1"), F.count(price).alias("_n"),
                 F.sum(price * price).alias("_s2"),
                 F.count_if(price > 500).alias("premium_purchases"),
                 F.sum("quantity").alias("_sq"), F.count("quantity").alias("_nq"),
                 F.sum("total_sales").alias("_revenue"))
            .select(CUSTOMER, "category_diversity",
                    mean_of(F.col("_s1"), F.col("_n")).alias("avg_price_point"),
                    sample_stddev(F.col("_n"), F.col("_s1"), F.col("_s2")).alias("price_variety"),
                    "premium_purchases",
                    mean_of(F.col("_sq"), F.col("_nq")).alias("avg_quantity"),
                    "_revenue"))


def _with_buyer_type(profile: DataFrame) -> DataFrame:
    return profile.withColumn("purchase_segment", buyer_type(
        F.col("category_diversity"), F.col("premium_purchases"), F.col("avg_price_point")))


def buyer_segments(sales: DataFrame) -> DataFrame:
    """Basket profile and buyer type per customer, most premium rows first.

    The price spread is the sample standard deviation, computed from exact
    decimal sums so a customer who always pays one price gets exactly 0.
    """
    return (_with_buyer_type(buyer_profile(sales)).drop("_revenue")
            .orderBy(F.desc("premium_purchases"), F.desc("category_diversity")))


def buyer_segment_summary(sales: DataFrame) -> DataFrame:
    """Customers and revenue per buyer type."""
    return (_with_buyer_type(buyer_profile(sales)).groupBy("purchase_segment")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.sum("_revenue").cast("decimal(28,2)").alias("total_sales")))


# ---------------------------------------------------------------- lifetime value

def projected_values(sales: DataFrame, years: int = 3) -> DataFrame:
    """Lifespan, orders, revenue, annualised figures and projected value, in no order.

    An annual figure is the total divided by ``lifespan / 365``, or the
    total itself for a 0-day lifespan; so a 1-day lifespan projects 365
    times a year. Projected value is ``years`` times annual revenue, with
    no discounting.
    """
    per_customer = customer_totals(sales).select(
        CUSTOMER, F.col("first_date").alias("first_purchase_date"), F.col("last_date").alias("last_purchase_date"),
        F.col("orders").alias("total_orders"), F.col("revenue").alias("total_revenue"))
    lifespan = F.datediff("last_purchase_date", "first_purchase_date").cast("int")
    years_active = F.col("customer_lifespan_days").cast("double") / F.lit(365.0)

    def annual(total: Column) -> Column:
        return (F.when(F.col("customer_lifespan_days") == 0, total.cast("double"))
                .otherwise(total.cast("double") / years_active))

    return (per_customer.withColumn("customer_lifespan_days", lifespan)
            .select(CUSTOMER, "first_purchase_date", "last_purchase_date",
                    "customer_lifespan_days", "total_orders", "total_revenue",
                    annual(F.col("total_revenue")).alias("annual_revenue"),
                    annual(F.col("total_orders")).alias("annual_purchase_frequency"),
                    F.when(F.col("total_orders") > 0,
                           F.col("total_revenue").cast("double")
                           / F.col("total_orders").cast("double")).alias("average_order_value"))
            .withColumn(f"projected_{years}_year_clv", F.lit(float(years)) * F.col("annual_revenue")))


def customer_lifetime_value(sales: DataFrame, years: int = 3) -> DataFrame:
    """The figures of ``projected_values``, highest projected value first."""
    return projected_values(sales, years).orderBy(F.desc_nulls_last(f"projected_{years}_year_clv"))


def mean_customer_lifespan(sales: DataFrame) -> DataFrame:
    """Customers with a known lifespan and their mean lifespan in days."""
    lifespans = sales.groupBy(CUSTOMER).agg(
        F.datediff(F.max("order_date"), F.min("order_date")).alias("days"))
    return lifespans.agg(F.count("days").alias("customers"),
                         mean_of(F.sum("days"), F.count("days")).alias("mean_lifespan_days"))


def customer_reorder_interval(sales: DataFrame) -> DataFrame:
    """Days between a customer's distinct order dates, for replenishment timing.

    Per customer with at least one dated row: distinct order days, first and
    last order date, and the mean, median and longest gap in days between
    consecutive order days (NULL with a single order day). Rows are first
    reduced to one per customer and day, so the ordered window over a
    customer holds at most one row per calendar day however many rows that
    customer has.
    """
    days = (sales.where(F.col("order_date").isNotNull())
            .select(CUSTOMER, "order_date").distinct())
    by_day = Window.partitionBy(CUSTOMER).orderBy("order_date")
    gaps = days.withColumn(
        "gap", F.datediff("order_date", F.lag("order_date").over(by_day)))
    return gaps.groupBy(CUSTOMER).agg(
        F.count("*").alias("order_days"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        mean_of(F.sum("gap"), F.count("gap")).alias("mean_gap_days"),
        F.median("gap").cast("double").alias("median_gap_days"),
        F.max("gap").alias("max_gap_days"))


def clv_concentration(sales: DataFrame, fraction: float = 0.05,
                      bucket_rows: int = ranking.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Share of projected value held by the top ``ceil(fraction * n)`` customers.

    The top customers are found with the distributed exact rank. Values are
    summed as decimals so the share does not depend on summation order.
    """
    clv = (projected_values(sales).where(F.col("projected_3_year_clv").isNotNull())
           .select(CUSTOMER, F.col("projected_3_year_clv").cast("decimal(38,6)").alias("value")))
    clv = stable(clv)
    by_value = {"position": ranking.Ordering((("value", True, False), (CUSTOMER, False, True)))}
    ranked, n = ranking.with_global_positions(clv, by_value, bucket_rows)
    k = math.ceil(Decimal(str(fraction)) * n)
    top_sum = F.sum(F.when(F.col("position") <= k, F.col("value")))
    all_sum = F.sum("value")
    return ranked.agg(
        F.lit(n).cast("long").alias("customers"), F.lit(k).cast("long").alias("top_customers"),
        F.try_divide(F.lit(100.0) * top_sum.cast("double"),
                     F.when(all_sum != 0, all_sum.cast("double"))).alias("top_share_percentage"))


# ---------------------------------------------------------------- journey and funnel

def customer_journey(sales: DataFrame) -> DataFrame:
    """First completed purchase, and distinct orders and revenue per status.

    A status's revenue is 0.00 when the customer has no row with that status.
    """
    return customer_totals(sales).select(
        CUSTOMER, F.col("first_completed").alias("first_purchase_date"),
        *(f"{key}_orders" for key in _STATUSES),
        *(F.when(F.col(f"is_{key}"), F.col(f"{key}_amount")).otherwise(F.lit(0).cast("decimal(28,2)")).alias(f"{key}_sales")
          for key in _STATUSES))


def customer_funnel(sales: DataFrame) -> DataFrame:
    """One row: customers, those with >0, >1 and >3 completed orders, revenue per status."""
    journey = customer_journey(sales)
    done = F.col("completed_orders")
    return journey.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(done > 0).alias("customers_with_completed_orders"),
        F.count_if(done > 1).alias("repeat_customers"),
        F.count_if(done > 3).alias("loyal_customers"),
        F.sum("completed_sales").alias("total_completed_sales"),
        F.sum("pending_sales").alias("total_pending_sales"),
        F.sum("cancelled_sales").alias("total_cancelled_sales"))


TOP_CUSTOMERS_SQL = """
SELECT customer_name, CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales,
       CAST(row_number() OVER (ORDER BY sum(total_sales) DESC NULLS LAST,
                                        customer_name ASC NULLS FIRST) AS INTEGER) AS row_num
FROM order_lines GROUP BY customer_name
ORDER BY total_sales DESC NULLS LAST, customer_name ASC NULLS FIRST LIMIT 10
"""

_RFM_SCORES = """
WITH m AS (
  SELECT customer_name,
         CAST(date_diff('day', max(order_date), {as_of}) AS INTEGER) AS recency,
         count(DISTINCT order_id) AS frequency,
         CAST(sum(total_sales) AS DECIMAL(28,2)) AS monetary
  FROM order_lines GROUP BY customer_name),
t AS (
  SELECT *,
    CAST(ntile(5) OVER (ORDER BY recency ASC NULLS FIRST, customer_name ASC NULLS FIRST) AS INTEGER) AS r0,
    CAST(ntile(5) OVER (ORDER BY frequency DESC, customer_name ASC NULLS FIRST) AS INTEGER) AS f0,
    CAST(ntile(5) OVER (ORDER BY monetary DESC NULLS LAST, customer_name ASC NULLS FIRST) AS INTEGER) AS m0
  FROM m),
s AS (SELECT customer_name, recency, frequency, monetary,
             {r} AS r_score, {f} AS f_score, {m} AS m_score FROM t)
"""

_RFM_LABEL = """
SELECT customer_name, recency, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_combined,
       CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'VIP Customers'
            WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Loyal Customers'
            WHEN r_score >= 3 AND f_score >= 1 AND m_score >= 2 THEN 'Potential Loyalists'
            WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'At Risk'
            WHEN r_score = 1 AND f_score = 1 AND m_score >= 1 THEN 'Lost Customers'
            ELSE 'Others' END AS customer_segment
FROM s
"""


def rfm_sql(as_of: str = "current_date", best_is_high: bool = False) -> str:
    """DuckDB statement for the RFM scores with name tie-breaks."""
    if best_is_high:
        r, f, m = "6 - r0", "6 - f0", "6 - m0"
    else:
        r, f, m = "r0", "f0", "m0"
    return _RFM_SCORES.format(as_of=as_of, r=r, f=f, m=m) + _RFM_LABEL


RFM_SEGMENTS_SQL = rfm_sql()
RFM_SEGMENTS_BEST_HIGH_SQL = rfm_sql(best_is_high=True)
RFM_SEGMENT_SHARE_SQL = ("WITH lab AS (" + RFM_SEGMENTS_SQL + """)
SELECT customer_segment, count(*) AS customer_count,
       100.0::DOUBLE * CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS percentage
FROM lab GROUP BY customer_segment""")

_BUYER_PROFILE = """
WITH p AS (
  SELECT customer_name, count(DISTINCT category) AS category_diversity,
         count(price) AS n, sum(price) AS s1, sum(price * price) AS s2,
         count(*) FILTER (WHERE price > 500) AS premium_purchases,
         sum(quantity) AS sq, count(quantity) AS nq,
         sum(total_sales) AS revenue
  FROM order_lines GROUP BY customer_name),
q AS (
  SELECT customer_name, category_diversity,
         CASE WHEN n > 0 THEN CAST(s1 AS DOUBLE) / CAST(n AS DOUBLE) END AS avg_price_point,
         CASE WHEN n >= 2 THEN sqrt(greatest(
              CAST(CAST(n AS HUGEINT) * CAST(s2 * 10000 AS HUGEINT)
                   - CAST(s1 * 100 AS HUGEINT) * CAST(s1 * 100 AS HUGEINT) AS DOUBLE) / 10000.0,
              0.0) / (CAST(n AS DOUBLE) * CAST(n - 1 AS DOUBLE))) END AS price_variety,
         premium_purchases,
         CASE WHEN nq > 0 THEN CAST(sq AS DOUBLE) / CAST(nq AS DOUBLE) END AS avg_quantity,
         revenue
  FROM p),
b AS (
  SELECT *, CASE WHEN category_diversity >= 3 AND premium_purchases > 0 THEN 'Diverse Premium Buyer'
                 WHEN category_diversity >= 3 AND premium_purchases = 0 THEN 'Diverse Value Buyer'
                 WHEN category_diversity < 3 AND avg_price_point > 200 THEN 'Category Specialist (High-End)'
                 WHEN category_diversity < 3 AND avg_price_point <= 200 THEN 'Category Specialist (Budget)'
                 ELSE 'Occasional Buyer' END AS purchase_segment
  FROM q)
"""

BUYER_SEGMENTS_SQL = _BUYER_PROFILE + """
SELECT customer_name, category_diversity, avg_price_point, price_variety, premium_purchases,
       avg_quantity, purchase_segment
FROM b ORDER BY premium_purchases DESC, category_diversity DESC
"""

BUYER_SEGMENT_SUMMARY_SQL = _BUYER_PROFILE + """
SELECT purchase_segment, count(*) AS customer_count,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS total_sales
FROM b GROUP BY purchase_segment
"""

_CLV = """
WITH c AS (
  SELECT customer_name, min(order_date) AS first_purchase_date,
         max(order_date) AS last_purchase_date,
         CAST(date_diff('day', min(order_date), max(order_date)) AS INTEGER) AS customer_lifespan_days,
         count(DISTINCT order_id) AS total_orders,
         CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_revenue
  FROM order_lines GROUP BY customer_name),
v AS (
  SELECT *,
    CASE WHEN customer_lifespan_days = 0 THEN CAST(total_revenue AS DOUBLE)
         ELSE CAST(total_revenue AS DOUBLE) / (CAST(customer_lifespan_days AS DOUBLE) / 365.0::DOUBLE)
         END AS annual_revenue,
    CASE WHEN customer_lifespan_days = 0 THEN CAST(total_orders AS DOUBLE)
         ELSE CAST(total_orders AS DOUBLE) / (CAST(customer_lifespan_days AS DOUBLE) / 365.0::DOUBLE)
         END AS annual_purchase_frequency,
    CASE WHEN total_orders > 0 THEN CAST(total_revenue AS DOUBLE) / CAST(total_orders AS DOUBLE)
         END AS average_order_value
  FROM c)
"""

CUSTOMER_LIFETIME_VALUE_SQL = _CLV + """
SELECT customer_name, first_purchase_date, last_purchase_date, customer_lifespan_days,
       total_orders, total_revenue, annual_revenue, annual_purchase_frequency,
       average_order_value, 3.0::DOUBLE * annual_revenue AS projected_3_year_clv
FROM v ORDER BY projected_3_year_clv DESC NULLS LAST
"""

MEAN_CUSTOMER_LIFESPAN_SQL = """
WITH c AS (SELECT customer_name, date_diff('day', min(order_date), max(order_date)) AS days
           FROM order_lines GROUP BY customer_name)
SELECT count(days) AS customers,
       CASE WHEN count(days) > 0 THEN CAST(sum(days) AS DOUBLE) / CAST(count(days) AS DOUBLE)
       END AS mean_lifespan_days
FROM c
"""

CUSTOMER_REORDER_INTERVAL_SQL = """
WITH d AS (SELECT DISTINCT customer_name, order_date FROM order_lines
           WHERE order_date IS NOT NULL),
g AS (SELECT customer_name, order_date,
             date_diff('day', lag(order_date) OVER (PARTITION BY customer_name
                                                    ORDER BY order_date), order_date) AS gap
      FROM d)
SELECT customer_name, count(*) AS order_days, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       CASE WHEN count(gap) > 0 THEN CAST(sum(gap) AS DOUBLE) / CAST(count(gap) AS DOUBLE)
       END AS mean_gap_days,
       CAST(quantile_cont(gap, 0.5) AS DOUBLE) AS median_gap_days,
       max(gap) AS max_gap_days
FROM g GROUP BY customer_name
"""

CLV_CONCENTRATION_SQL = _CLV + """,
p AS (SELECT customer_name, CAST(3.0::DOUBLE * annual_revenue AS DECIMAL(38,6)) AS value
      FROM v WHERE annual_revenue IS NOT NULL),
r AS (SELECT value, row_number() OVER (ORDER BY value DESC, customer_name ASC NULLS FIRST) AS pos,
             count(*) OVER () AS n FROM p),
k AS (SELECT count(*) AS n, CAST(ceil(count(*) * 0.05) AS BIGINT) AS k FROM p)
SELECT k.n AS customers, k.k AS top_customers,
       CASE WHEN (SELECT sum(value) FROM r) <> 0 THEN
         100.0::DOUBLE * CAST((SELECT sum(value) FROM r WHERE pos <= k.k) AS DOUBLE)
         / CAST((SELECT sum(value) FROM r) AS DOUBLE) END AS top_share_percentage
FROM k
"""

CUSTOMER_JOURNEY_SQL = """
WITH o AS (
  SELECT customer_name, status, order_id, min(order_date) AS first_date,
         sum(total_sales) AS amount
  FROM order_lines GROUP BY customer_name, status, order_id)
SELECT customer_name,
       min(first_date) FILTER (WHERE status = 'Completed') AS first_purchase_date,
       count(*) FILTER (WHERE status = 'Completed' AND order_id IS NOT NULL) AS completed_orders,
       count(*) FILTER (WHERE status = 'Pending' AND order_id IS NOT NULL) AS pending_orders,
       count(*) FILTER (WHERE status = 'Cancelled' AND order_id IS NOT NULL) AS cancelled_orders,
       CASE WHEN count(*) FILTER (WHERE status = 'Completed') > 0
            THEN CAST(sum(amount) FILTER (WHERE status = 'Completed') AS DECIMAL(28,2))
            ELSE 0.00::DECIMAL(28,2) END AS completed_sales,
       CASE WHEN count(*) FILTER (WHERE status = 'Pending') > 0
            THEN CAST(sum(amount) FILTER (WHERE status = 'Pending') AS DECIMAL(28,2))
            ELSE 0.00::DECIMAL(28,2) END AS pending_sales,
       CASE WHEN count(*) FILTER (WHERE status = 'Cancelled') > 0
            THEN CAST(sum(amount) FILTER (WHERE status = 'Cancelled') AS DECIMAL(28,2))
            ELSE 0.00::DECIMAL(28,2) END AS cancelled_sales
FROM o GROUP BY customer_name
"""

CUSTOMER_FUNNEL_SQL = "WITH j AS (" + CUSTOMER_JOURNEY_SQL + """)
SELECT count(*) AS total_customers,
       count(*) FILTER (WHERE completed_orders > 0) AS customers_with_completed_orders,
       count(*) FILTER (WHERE completed_orders > 1) AS repeat_customers,
       count(*) FILTER (WHERE completed_orders > 3) AS loyal_customers,
       CAST(sum(completed_sales) AS DECIMAL(38,2)) AS total_completed_sales,
       CAST(sum(pending_sales) AS DECIMAL(38,2)) AS total_pending_sales,
       CAST(sum(cancelled_sales) AS DECIMAL(38,2)) AS total_cancelled_sales
FROM j"""


# ---------------------------------------------------------------- survival

def customer_survival_curve(sales: DataFrame, silent_days: int = 90) -> DataFrame:
    """Kaplan-Meier estimate of how long customers keep buying, one row per lifespan in days.

    A customer whose last order lies ``silent_days`` or more before the latest
    order in the table has left; the others are still active, so their lifespans
    count as lower bounds. Customers are reduced to their lifespans first; the
    running figures then see no more rows than the calendar has days.
    """
    latest = sales.agg(F.max("order_date")).first()[0]
    spans = (sales.where(F.col(CUSTOMER).isNotNull() & F.col("order_date").isNotNull())
             .groupBy(CUSTOMER).agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")))
    has_left = F.datediff(F.lit(latest).cast("date"), "last") >= silent_days
    lifespans = (spans.groupBy(F.datediff("last", "first").alias("lifespan_days"))
                 .agg(F.count_if(has_left).alias("left_customers"), F.count_if(~has_left).alias("active_customers")))
    longer = Window.orderBy(F.desc("lifespan_days"))
    shorter = Window.orderBy("lifespan_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (lifespans
            .withColumn("at_risk", F.sum(F.col("left_customers") + F.col("active_customers")).over(longer))
            .withColumn("survival", F.product(1 - F.col("left_customers") / F.col("at_risk")).over(shorter))
            .select("lifespan_days", "at_risk", "left_customers", "active_customers", "survival"))


CUSTOMER_SURVIVAL_CURVE_SQL = """
WITH c AS (SELECT customer_name, min(order_date) AS a, max(order_date) AS b FROM order_lines
           WHERE customer_name IS NOT NULL AND order_date IS NOT NULL GROUP BY 1),
l AS (SELECT b - a AS days, b <= (SELECT max(order_date) FROM order_lines) - 90 AS gone FROM c),
g AS (SELECT days, count(*) FILTER (gone) AS gone, count(*) FILTER (NOT gone) AS active FROM l GROUP BY 1),
r AS (SELECT *, sum(gone + active) OVER (ORDER BY days DESC) AS at_risk FROM g)
SELECT CAST(days AS INTEGER) AS lifespan_days, CAST(at_risk AS BIGINT) AS at_risk, gone AS left_customers,
       active AS active_customers,
       (SELECT product(1 - x.gone / x.at_risk) FROM r x WHERE x.days <= r.days) AS survival
FROM r
"""
