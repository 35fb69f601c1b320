"""A clean sales table: no repeated rows, one spelling per name, and gaps filled where the data settles them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.operators.quality import picking, split_repeated
from retailscope.session import stable
from retailscope.sources.sales import ORDER_LINES_SCHEMA, SALES_COLUMNS

# Columns that the lines of one order usually share.
ORDER_COLUMNS = ["order_date", "customer_name", "customer_location", "payment_method", "status"]

OUTER_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def one_spelling(rows: DataFrame, column: str) -> DataFrame:
    """Replace each name by the spelling that most rows of the same name have.

    Names are the same if they differ only in white space or case. On a tie the last
    spelling by code point wins. Only names with several spellings are looked up.
    """
    tidy = F.regexp_replace(F.regexp_replace(column, OUTER_SPACE, ""), r"\p{IsWhite_Space}+", " ")
    rows = rows.withColumn(column, tidy)
    spellings = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    chosen = (spellings.groupBy(F.lower(column).alias("same"))
              .agg(F.max(F.struct("n", column))[column].alias("chosen"), F.count("*").alias("spellings"))
              .where("spellings > 1").drop("spellings"))
    return rows.join(picking(chosen), F.lower(column) == F.col("same"), "left").withColumn(
        column, F.coalesce("chosen", column)).drop("same", "chosen")


def fill_gaps(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Fill NULLs with the only value that other rows of the same non-NULL key hold.

    Rows without a gap skip the join, and keys without a gap are not looked into.
    """
    has_gap = F.col(key).isNotNull() & reduce(Column.__or__, [F.col(c).isNull() for c in columns])
    keys = picking(rows.where(has_gap).select(F.col(key).alias("of_key")).distinct())
    values = rows.join(keys, F.col(key) == F.col("of_key"), "left_semi").select(F.col(key).alias("of_key"), *columns).distinct()
    settled = values.groupBy("of_key").agg(*(F.when(F.min(c) == F.max(c), F.min(c)).alias(f"settled_{c}") for c in columns))
    filled = rows.where(has_gap).join(settled, F.col(key) == F.col("of_key"), "left").select(
        *(F.coalesce(c, f"settled_{c}").alias(c) if c in columns else c for c in rows.columns))
    return rows.where(~has_gap).unionByName(filled)


def clean_sales(order_lines: DataFrame) -> DataFrame:
    """One row per distinct sales row, with its earliest load time.

    Spellings are settled before gaps, and a missing total becomes price times
    quantity. Anything that stays open is left as stored.
    """
    single, repeated = split_repeated(order_lines.select(*SALES_COLUMNS, "ingested_at"))
    rows = single.unionByName(repeated.groupBy(*SALES_COLUMNS).agg(F.min("ingested_at").alias("ingested_at")))
    rows = one_spelling(one_spelling(stable(rows), "product"), "customer_name")
    rows = fill_gaps(stable(rows), "order_id", ORDER_COLUMNS)
    rows = fill_gaps(rows, "product", ["category"])
    total = F.coalesce(F.col("total_sales"), F.col("price") * F.col("quantity")).cast("decimal(28,2)")
    return rows.withColumn("total_sales", total).select(*ORDER_LINES_SCHEMA.fieldNames())


_TIDY = "regexp_replace(regexp_replace({0}, '^[\\s\\p{{Z}}\\x{{85}}\\x0B]+|[\\s\\p{{Z}}\\x{{85}}\\x0B]+$', '', 'g'), '[\\s\\p{{Z}}\\x{{85}}\\x0B]+', ' ', 'g')"
_ONLY = "CASE WHEN min({0}) OVER ({1}) = max({0}) OVER ({1}) THEN min({0}) OVER ({1}) END"


def _filled(column: str, key: str) -> str:
    only = _ONLY.format(column, f"PARTITION BY {key}")
    return f"coalesce({column}, CASE WHEN {key} IS NOT NULL THEN {only} END) AS {column}"


CLEAN_SALES_SQL = f"""
WITH a AS (SELECT {", ".join(SALES_COLUMNS)}, min(ingested_at) AS ingested_at FROM order_lines GROUP BY ALL),
b AS (SELECT * REPLACE ({_TIDY.format("product")} AS product, {_TIDY.format("customer_name")} AS customer_name) FROM a),
p AS (SELECT lower(product) AS k, product AS v, row_number() OVER (PARTITION BY lower(product) ORDER BY count(*) DESC, product DESC) AS i
      FROM b WHERE product IS NOT NULL GROUP BY product),
c AS (SELECT lower(customer_name) AS k, customer_name AS v,
             row_number() OVER (PARTITION BY lower(customer_name) ORDER BY count(*) DESC, customer_name DESC) AS i
      FROM b WHERE customer_name IS NOT NULL GROUP BY customer_name),
d AS (SELECT b.* REPLACE (p.v AS product, c.v AS customer_name) FROM b
      LEFT JOIN p ON lower(b.product) = p.k AND p.i = 1 LEFT JOIN c ON lower(b.customer_name) = c.k AND c.i = 1),
e AS (SELECT * REPLACE ({", ".join(_filled(c, "order_id") for c in ORDER_COLUMNS)}) FROM d),
f AS (SELECT * REPLACE ({_filled("category", "product")}) FROM e)
SELECT order_id, order_date, product, category, price, quantity,
       CAST(coalesce(total_sales, price * quantity) AS DECIMAL(28,2)) AS total_sales,
       customer_name, customer_location, payment_method, status, ingested_at
FROM f
"""
