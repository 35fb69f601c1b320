"""How customers move between RFM segments from one quarter end to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.measures import percentage
from retailscope.functions.rules import rfm_segment
from retailscope.operators import ranking
from retailscope.operators.customers import CUSTOMER, RFM_ORDERINGS


def quarter_ends(sales: DataFrame) -> DataFrame:
    """Last days of the calendar quarters within the span of order dates."""
    span = sales.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first IS NOT NULL")
    starts = F.sequence(F.trunc("first", "quarter"), F.trunc("last", "quarter"), F.expr("INTERVAL 3 MONTHS"))
    return span.select("last", F.explode(starts).alias("start")).select(
        F.date_sub(F.add_months("start", 3), 1).alias("quarter_end"), "last").where("quarter_end <= last").drop("last")


def customer_quarters(sales: DataFrame) -> DataFrame:
    """Recency, orders and revenue of each customer as of every quarter end from the first order on.

    Rows become one per customer and quarter before they are carried forward, so
    a customer has no more rows than the calendar has quarters. An order counts
    from its first line on.
    """
    dated = sales.where(F.col("order_date").isNotNull())
    orders = dated.groupBy(CUSTOMER, "order_id").agg(
        F.min("order_date").alias("order_date")).where(F.col("order_id").isNotNull())
    quarter = F.date_sub(F.add_months(F.trunc("order_date", "quarter"), 3), 1).alias("quarter_end")
    gained = (dated.groupBy(CUSTOMER, quarter)
              .agg(F.max("order_date").alias("last"), F.sum("total_sales").alias("revenue"), F.lit(0).alias("orders"))
              .unionByName(orders.groupBy(CUSTOMER, quarter).agg(F.count("*").alias("orders")), allowMissingColumns=True)
              .groupBy(CUSTOMER, "quarter_end")
              .agg(F.max("last").alias("last"), F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders")))
    ends = F.broadcast(quarter_ends(sales).select(F.col("quarter_end").alias("as_of")))  # a row per quarter
    first = gained.groupBy(CUSTOMER).agg(F.min("quarter_end").alias("first")).join(ends, F.col("as_of") >= F.col("first"))
    all_rows = first.select(CUSTOMER, F.col("as_of").alias("quarter_end")).unionByName(
        gained, allowMissingColumns=True).groupBy(CUSTOMER, "quarter_end").agg(
            F.max("last").alias("last"), F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    so_far = Window.partitionBy(CUSTOMER).orderBy("quarter_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = all_rows.select(
        CUSTOMER, "quarter_end", F.datediff("quarter_end", F.max("last").over(so_far)).alias("recency"),
        F.coalesce(F.sum("orders").over(so_far), F.lit(0)).alias("frequency"), F.sum("revenue").over(so_far).alias("monetary"))
    return known.join(ends, F.col("quarter_end") == F.col("as_of"), "left_semi")


def customer_segments(sales: DataFrame, bucket_rows: int = ranking.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The RFM segment of each customer at every quarter end, with 5 as the best score."""
    metrics = ranking.stable(customer_quarters(sales))
    by_quarter = {name: ranking.Ordering((("quarter_end", False, True), *order.terms)) for name, order in RFM_ORDERINGS.items()}
    placed, _ = ranking.with_global_positions(metrics, by_quarter, bucket_rows)
    earlier = Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    sizes = metrics.groupBy(F.col("quarter_end").alias("of")).agg(F.count("*").alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    scored = placed.join(F.broadcast(sizes), F.col("quarter_end") == F.col("of"))
    score = {name: 6 - ranking.tile_in_group(F.col(name) - F.col("before"), F.col("n"), 5) for name in RFM_ORDERINGS}
    return scored.select(CUSTOMER, "quarter_end", rfm_segment(*score.values()).alias("segment"))


def rfm_segment_moves(segments: DataFrame) -> DataFrame:
    """Customers per quarter end and pair of segments, from a table of customer_segments.

    from_segment is NULL for customers who had not bought by the quarter end before.
    """
    history = Window.partitionBy(CUSTOMER).orderBy("quarter_end")
    moves = segments.withColumn("from_segment", F.lag("segment").over(history)).groupBy(
        "quarter_end", "from_segment", F.col("segment").alias("to_segment")).agg(F.count("*").alias("customers"))
    total = F.sum("customers").over(Window.partitionBy("quarter_end", "from_segment"))
    return moves.withColumn("share_percentage", percentage(F.col("customers"), total))


# The same moves in DuckDB: every quarter end is scored anew from all rows dated by then.
RFM_SEGMENT_MOVES_SQL = """
WITH s AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM order_lines),
q AS (SELECT CAST(d + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end FROM (
        SELECT unnest(generate_series(date_trunc('quarter', lo), CAST(hi AS TIMESTAMP), INTERVAL 3 MONTH)) AS d FROM s), s
      WHERE d + INTERVAL 3 MONTH - INTERVAL 1 DAY <= hi),
m AS (SELECT quarter_end, customer_name, quarter_end - max(order_date) AS r, count(DISTINCT order_id) AS f,
             sum(total_sales) AS m
      FROM q JOIN order_lines ON order_date <= quarter_end GROUP BY 1, 2),
t AS (SELECT quarter_end, customer_name,
             6 - ntile(5) OVER (PARTITION BY quarter_end ORDER BY r, customer_name NULLS FIRST) AS r,
             6 - ntile(5) OVER (PARTITION BY quarter_end ORDER BY f DESC, customer_name NULLS FIRST) AS f,
             6 - ntile(5) OVER (PARTITION BY quarter_end ORDER BY m DESC NULLS LAST, customer_name NULLS FIRST) AS m
      FROM m),
g AS (SELECT *, CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'VIP Customers'
                     WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Loyal Customers'
                     WHEN r >= 3 AND f >= 1 AND m >= 2 THEN 'Potential Loyalists'
                     WHEN r <= 2 AND f <= 2 AND m <= 2 THEN 'At Risk'
                     WHEN r = 1 AND f = 1 AND m >= 1 THEN 'Lost Customers'
                     ELSE 'Others' END AS segment FROM t),
l AS (SELECT quarter_end, segment, lag(segment) OVER (PARTITION BY customer_name ORDER BY quarter_end) AS from_segment FROM g),
c AS (SELECT quarter_end, from_segment, segment AS to_segment, count(*) AS customers FROM l GROUP BY 1, 2, 3)
SELECT *, 100.0::DOUBLE * customers / sum(customers) OVER (PARTITION BY quarter_end, from_segment) AS share_percentage FROM c
"""
