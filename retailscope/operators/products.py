"""Revenue by product, category and price band.

Revenue is ``sum(total_sales)`` over every row, whatever its status and
including repeated rows; NULL amounts are skipped and a group whose amounts
are all NULL has NULL revenue. Group keys compare exactly and NULL is a
group of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.measures import mean_of, percentage
from retailscope.functions.rules import price_band
from retailscope.operators.distinct import with_distinct

MONTH_COLUMNS = ["jan", "feb", "mar", "apr", "may", "jun",
                 "jul", "aug", "sep", "oct", "nov", "dec"]


def revenue() -> F.Column:
    return F.sum("total_sales").alias("total_sales")


def top_products(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with most revenue, highest first.

    Ties are broken by product name (NULL first) so the cut is repeatable.
    Spark plans this as a per-partition top-``n`` merged on one task, which
    moves only ``n`` rows per partition.
    """
    return (sales.groupBy("product").agg(revenue())
            .orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_first("product"))
            .limit(n))


def category_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per category, highest first."""
    return (sales.groupBy("category").agg(revenue())
            .orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_first("category")))


def price_range(sales: DataFrame) -> DataFrame:
    """Lowest and highest unit price; always one row."""
    return sales.agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def price_bands(sales: DataFrame, close_gap: bool = False) -> DataFrame:
    """Revenue and units per price band, highest revenue first.

    With the rules as written, prices strictly between 200 and 201 and NULL
    prices count as Premium; ``close_gap=True`` closes that gap and keeps
    NULL prices in a NULL band.
    """
    return (sales.groupBy(price_band(F.col("price"), close_gap).alias("price_category"))
            .agg(revenue(), F.sum("quantity").alias("total_quantity"))
            .orderBy(F.desc_nulls_last("total_sales")))


def category_product_summary(sales: DataFrame, counts: dict[str, DataFrame] | None = None) -> DataFrame:
    """Distinct orders, revenue and units per (category, product): treemap leaves.

    ``counts`` may hold finished distinct counts by column.
    """
    sums = sales.groupBy("category", "product").agg(revenue(), F.sum("quantity").alias("units_sold"))
    return (with_distinct(sums, sales, "product", "order_count", "order_id", counts)
            .select("category", "product", "order_count", "total_sales", "units_sold")
            .orderBy(F.asc_nulls_first("category"), F.desc_nulls_last("total_sales")))


def category_performance(sales: DataFrame, counts: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per category: revenue, distinct orders, units and the plain mean unit price.

    ``counts`` may hold finished distinct counts by column.
    """
    sums = sales.groupBy("category").agg(
        revenue(), F.sum("quantity").alias("units_sold"),
        mean_of(F.sum("price"), F.count("price")).alias("average_price"))
    return (with_distinct(sums, sales, "category", "order_count", "order_id", counts)
            .select("category", "total_sales", "order_count", "units_sold", "average_price")
            .orderBy(F.desc_nulls_last("total_sales")))


def category_month_pivot(sales: DataFrame, year: int = 2025) -> DataFrame:
    """One year's revenue as a category by month matrix.

    The year is applied as a date range so it reaches the file scan. Each
    month column is a conditional sum inside one aggregate; a cell is NULL
    when the category had no amount that month.
    """
    start, end = dt.date(year, 1, 1), dt.date(year, 12, 31)
    in_year = sales.where(F.col("order_date").between(F.lit(start), F.lit(end)))
    month = F.month("order_date")
    return (in_year.groupBy("category")
            .agg(*[F.sum(F.when(month == i + 1, F.col("total_sales"))).alias(name)
                   for i, name in enumerate(MONTH_COLUMNS)])
            .orderBy(F.asc_nulls_first("category")))


def category_growth_by_quarter(sales: DataFrame) -> DataFrame:
    """Per category and quarter: revenue and growth over the same quarter a year before.

    Rows are summed to one per (category, year, quarter) first; the year
    before is then looked up by joining that small table with itself shifted
    by one year, so a missing year gives a NULL comparison rather than one
    against an older year. Growth is NULL where the earlier revenue is
    missing or zero.
    """
    quarterly = (sales.where(F.col("order_date").isNotNull())
                 .groupBy("category", F.year("order_date").alias("year"),
                          F.quarter("order_date").alias("quarter"))
                 .agg(revenue()))
    earlier = quarterly.select(F.col("category").alias("p_category"),
                               (F.col("year") + 1).alias("p_year"),
                               F.col("quarter").alias("p_quarter"),
                               F.col("total_sales").alias("prior_year_sales"))
    same_quarter = (F.col("category").eqNullSafe(F.col("p_category"))
                    & (F.col("year") == F.col("p_year"))
                    & (F.col("quarter") == F.col("p_quarter")))
    return (quarterly.join(earlier, same_quarter, "left")
            .select("category", "year", "quarter", "total_sales", "prior_year_sales",
                    percentage(F.col("total_sales") - F.col("prior_year_sales"),
                               F.col("prior_year_sales")).alias("yoy_growth_percentage"))
            .orderBy(F.asc_nulls_first("category"), "year", "quarter"))


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """Orders by number of lines, with their revenue and share of all orders.

    Every stored row of an order counts as a line, repeats included, as
    revenue does; rows without an order id are left out. Lines are counted
    per order first (combined map-side, so a very large order is summed in
    parallel), and the final window runs over one row per basket size.
    """
    orders = (sales.where(F.col("order_id").isNotNull())
              .groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("line_count"),
                   F.sum("total_sales").alias("order_sales")))
    return (orders.groupBy("line_count")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("order_sales").alias("total_sales"),
                 mean_of(F.sum("order_sales"), F.count("order_sales"))
                 .alias("average_order_value"))
            .withColumn("order_share",
                        percentage(F.col("order_count"),
                                   F.sum("order_count").over(Window.partitionBy())))
            .orderBy("line_count"))


def cross_category_pairs(sales: DataFrame) -> DataFrame:
    """Pairs of categories bought in the same order, with their order counts.

    Each order is reduced to its sorted set of categories; orders are then
    counted per distinct set, and pairs are produced from the distinct sets
    only, so no order's rows are ever paired with each other.
    ``share_of_orders`` is relative to all orders with a category.

    Every basket also emits one total row, so the count of all orders comes
    out of the same grouped aggregate as the pair counts; the window that
    spreads it runs over the pair table, which is bounded by the number of
    categories squared rather than by the data.
    """
    baskets = (sales.where(F.col("order_id").isNotNull() & F.col("category").isNotNull())
               .select("order_id", "category").distinct()
               .groupBy("order_id").agg(F.array_sort(F.collect_list("category")).alias("basket"))
               .groupBy("basket").agg(F.count(F.lit(1)).alias("orders")))
    pairs = F.expr("""concat(
        array(named_struct('is_total', true, 'category_a', CAST(NULL AS STRING),
                           'category_b', CAST(NULL AS STRING))),
        flatten(transform(basket, (a, i) ->
          transform(slice(basket, i + 2, greatest(size(basket) - i - 1, 0)),
                    b -> named_struct('is_total', false, 'category_a', a, 'category_b', b)))))""")
    counted = (baskets.select(F.explode(pairs).alias("p"), "orders")
               .groupBy("p.is_total", "p.category_a", "p.category_b")
               .agg(F.sum("orders").alias("orders")))
    all_orders = F.max(F.when(F.col("is_total"), F.col("orders"))).over(Window.partitionBy())
    return (counted.withColumn("all_orders", all_orders)
            .where(~F.col("is_total"))
            .select("category_a", "category_b", "orders",
                    (F.lit(100.0) * F.col("orders").cast("double")
                     / F.col("all_orders").cast("double")).alias("share_of_orders")))


def approx_order_value_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line value per category.

    ``percentile_approx`` keeps a mergeable sketch per category, so the
    work is one map-side-combined aggregation; the rank error is at most
    ``1 / accuracy`` of the category's rows.
    """
    q = F.percentile_approx("total_sales", [0.5, 0.9, 0.99], accuracy)
    return (sales.groupBy("category").agg(q.alias("q"))
            .select("category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


TOP_PRODUCTS_SQL = """
SELECT product, CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales
FROM order_lines GROUP BY product
ORDER BY total_sales DESC NULLS LAST, product ASC NULLS FIRST LIMIT 10
"""

CATEGORY_REVENUE_SQL = """
SELECT category, CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales
FROM order_lines GROUP BY category ORDER BY total_sales DESC NULLS LAST, category NULLS FIRST
"""

PRICE_RANGE_SQL = "SELECT min(price) AS min_price, max(price) AS max_price FROM order_lines"

_BAND_AS_WRITTEN = """CASE WHEN price < 50 THEN 'Low Price (Below $50)'
  WHEN price BETWEEN 50 AND 200 THEN 'Medium Price ($50 - $200)'
  WHEN price BETWEEN 201 AND 500 THEN 'High Price ($201 - $500)'
  ELSE 'Premium Price (Above $500)' END"""

_BAND_CLOSED_GAP = """CASE WHEN price < 50 THEN 'Low Price (Below $50)'
  WHEN price BETWEEN 50 AND 200 THEN 'Medium Price ($50 - $200)'
  WHEN price > 200 AND price <= 500 THEN 'High Price ($201 - $500)'
  WHEN price > 500 THEN 'Premium Price (Above $500)' END"""

PRICE_BANDS_SQL = f"""
SELECT {_BAND_AS_WRITTEN} AS price_category,
       CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM order_lines GROUP BY 1 ORDER BY total_sales DESC NULLS LAST
"""

PRICE_BANDS_CLOSED_GAP_SQL = f"""
SELECT {_BAND_CLOSED_GAP} AS price_category,
       CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM order_lines GROUP BY 1 ORDER BY total_sales DESC NULLS LAST
"""

CATEGORY_PRODUCT_SUMMARY_SQL = """
SELECT category, product, count(DISTINCT order_id) AS order_count,
       CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS units_sold
FROM order_lines GROUP BY category, product
ORDER BY category NULLS FIRST, total_sales DESC NULLS LAST
"""

CATEGORY_PERFORMANCE_SQL = """
SELECT category, CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales,
       count(DISTINCT order_id) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS units_sold,
       CASE WHEN count(price) > 0
            THEN CAST(sum(price) AS DOUBLE) / CAST(count(price) AS DOUBLE) END AS average_price
FROM order_lines GROUP BY category ORDER BY total_sales DESC NULLS LAST
"""

CATEGORY_MONTH_PIVOT_SQL = "SELECT category, " + ", ".join(
    f"CAST(sum(total_sales) FILTER (WHERE month(order_date) = {i + 1}) AS DECIMAL(28,2)) AS {m}"
    for i, m in enumerate(MONTH_COLUMNS)) + """
FROM order_lines WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY category ORDER BY category NULLS FIRST"""

CATEGORY_GROWTH_BY_QUARTER_SQL = """
WITH q AS (SELECT category, CAST(year(order_date) AS INTEGER) AS year,
                  CAST(quarter(order_date) AS INTEGER) AS quarter, sum(total_sales) AS total_sales
           FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT q.category, q.year, q.quarter, q.total_sales, p.total_sales AS prior_year_sales,
       CASE WHEN p.total_sales <> 0 THEN 100.0::DOUBLE * CAST(q.total_sales - p.total_sales AS DOUBLE)
                                          / CAST(p.total_sales AS DOUBLE) END AS yoy_growth_percentage
FROM q LEFT JOIN q AS p ON q.category IS NOT DISTINCT FROM p.category
                       AND p.year = q.year - 1 AND p.quarter = q.quarter
"""

CROSS_CATEGORY_PAIRS_SQL = """
WITH oc AS (SELECT DISTINCT order_id, category FROM order_lines
            WHERE order_id IS NOT NULL AND category IS NOT NULL),
pairs AS (SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders
          FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.category < b.category
          GROUP BY 1, 2),
total AS (SELECT count(DISTINCT order_id) AS n FROM oc)
SELECT category_a, category_b, orders,
       100.0::DOUBLE * CAST(orders AS DOUBLE) / CAST(n AS DOUBLE) AS share_of_orders
FROM pairs, total
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH o AS (SELECT order_id, count(*) AS line_count, sum(total_sales) AS order_sales
           FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT line_count, count(*) AS order_count, CAST(sum(order_sales) AS DECIMAL(38,2)) AS total_sales,
       CASE WHEN count(order_sales) > 0 THEN CAST(sum(order_sales) AS DOUBLE) / count(order_sales)
       END AS average_order_value,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS order_share
FROM o GROUP BY line_count
"""
def treemap_totals(sales: DataFrame) -> DataFrame:
    """Distinct orders, revenue and units of the whole table, each category and each product.

    ``level`` tells a total's empty names from groups whose names are NULL. Revenue and
    units are rolled up from the products. Orders are counted from one row per order,
    which names each category and product once, so no level compares order ids again.
    """
    level = F.element_at(F.array(F.lit("product"), F.lit("category"), F.lit("total")),
                         (F.grouping("category") + F.grouping("product") + 1).cast("int"))
    sums = (sales.groupBy("category", "product").agg(revenue(), F.sum("quantity").alias("units_sold"))
            .rollup("category", "product")
            .agg(level.alias("level"), F.sum("total_sales").alias("total_sales"), F.sum("units_sold").alias("units_sold"))
            .withColumn("order_count", F.lit(0).cast("long")))
    per_order = sales.where("order_id IS NOT NULL").groupBy("order_id").agg(
        F.collect_set(F.struct("category", "product")).alias("products"))
    group = lambda name, category, product: F.struct(
        F.lit(name).alias("level"), category.cast("string").alias("category"), product.cast("string").alias("product"))
    nothing = F.lit(None)
    orders = (per_order.select(F.inline(F.concat(
        F.transform("products", lambda p: group("product", p["category"], p["product"])),
        F.array_distinct(F.transform("products", lambda p: group("category", p["category"], nothing))),
        F.array(group("total", nothing, nothing)))))
        .groupBy("level", "category", "product").agg(F.count(F.lit(1)).alias("order_count")))
    return (sums.unionByName(orders, allowMissingColumns=True).groupBy("level", "category", "product")
            .agg(F.sum("order_count").alias("order_count"), F.sum("total_sales").cast("decimal(28,2)").alias("total_sales"),
                 F.sum("units_sold").alias("units_sold")))


# The same totals in DuckDB, one level after another.
TREEMAP_TOTALS_SQL = " UNION ALL ".join(f"""
SELECT '{level}' AS level, {category} AS category, {product} AS product,
       count(DISTINCT order_id) AS order_count, CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS units_sold
FROM order_lines {grouping}""" for level, category, product, grouping in [
    ("total", "CAST(NULL AS VARCHAR)", "CAST(NULL AS VARCHAR)", "HAVING count(*) > 0"),
    ("category", "category", "CAST(NULL AS VARCHAR)", "GROUP BY order_lines.category"),
    ("product", "category", "product", "GROUP BY order_lines.category, order_lines.product")])
