"""The raw order feed: CSV lines as delivered, turned into typed sales rows.

Each received line is one row of the landing table, all fields as text.
A file may be delivered more than once; only the earliest delivery of each
(file, line) counts. Fields are trimmed and an empty field means NULL.
A line is valid when its order id, date, price, quantity, line total and
status all parse; invalid lines are set aside with the first field that
failed. Every rule is a built-in column expression, so parsing runs inside
Spark's generated code with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.sources.sales import MONEY, SALES_COLUMNS, read_table

FEED_SCHEMA = T.StructType([
    T.StructField("feed_row_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
] + [T.StructField(c, T.StringType()) for c in SALES_COLUMNS])

# Canonical spellings; input matches them ignoring case.
STATUSES = ["Completed", "Pending", "Cancelled"]
STATUS_ALIASES = {"canceled": "Cancelled"}
PAYMENT_METHODS = ["Credit Card", "Debit Card", "Digital Wallet", "Cash on Delivery",
                   "Bank Transfer", "Gift Card"]

# Fields checked for validity, in the order a failure is reported.
CHECKED_FIELDS = ["order_id", "order_date", "price", "quantity", "total_sales", "status"]

# Accepted date layouts: a regular expression for the exact shape, and the
# pattern that parses it (which also rejects impossible dates).
DATE_LAYOUTS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{2}/\d{2}/\d{4}$", "MM/dd/yyyy"),
    (r"^\d{2}\.\d{2}\.\d{4}$", "dd.MM.yyyy"),
]

TYPED_COLUMNS = ["file_name", "line_no", *SALES_COLUMNS, "received_at"]


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, FEED_SCHEMA, fmt)


def clean_text(c: Column) -> Column:
    """Trimmed text; NULL when nothing is left."""
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(F.length(t) > 0, t)


def parse_date(text: Column) -> Column:
    out = F.lit(None).cast("date")
    for shape, pattern in reversed(DATE_LAYOUTS):
        out = F.when(text.rlike(shape), F.try_to_date(text, pattern)).otherwise(out)
    return out


def parse_money(text: Column) -> Column:
    """One leading ``$`` and thousands commas removed; a non-negative amount
    with at most two decimals, else NULL."""
    bare = F.regexp_replace(F.regexp_replace(text, r"^\$", ""), ",", "")
    return F.when(bare.rlike(r"^\d+(\.\d{1,2})?$"), bare.try_cast(MONEY))


def parse_quantity(text: Column) -> Column:
    """Digits, optionally followed by ``.0``, at least 1; else NULL."""
    digits = F.regexp_replace(text, r"\.0$", "")
    value = F.when(text.rlike(r"^\d+(\.0)?$"), digits.try_cast(T.IntegerType()))
    return F.when(value >= 1, value)


def canonical(text: Column, spellings: list[str], aliases: dict[str, str]) -> Column:
    """The canonical spelling ``text`` matches ignoring case, else NULL."""
    low = F.lower(text)
    out = F.lit(None).cast("string")
    for alias, target in aliases.items():
        out = F.when(low == alias, F.lit(target)).otherwise(out)
    for s in spellings:
        out = F.when(low == s.lower(), F.lit(s)).otherwise(out)
    return out


def earliest_deliveries(feed: DataFrame) -> DataFrame:
    """One row per (file, line): the one received first (lowest row id on a tie).

    A grouped ``min`` over a struct led by the receive time, combined
    map-side, so a replayed file never needs a sort per key.
    """
    fields = [c for c in feed.columns if c not in ("file_name", "line_no")]
    first = F.min(F.struct("received_at", "feed_row_id", *[c for c in fields
                                                             if c not in ("received_at",
                                                                          "feed_row_id")]))
    return (feed.groupBy("file_name", "line_no").agg(first.alias("d"))
            .select("file_name", "line_no", "d.*"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed values, a validity flag and the first failing field per line."""
    raw = {c: F.col(c) for c in SALES_COLUMNS}
    txt = {c: clean_text(raw[c]) for c in SALES_COLUMNS}
    typed = {
        "order_id": F.upper(txt["order_id"]),
        "order_date": parse_date(txt["order_date"]),
        "product": txt["product"],
        "category": txt["category"],
        "price": parse_money(txt["price"]),
        "quantity": parse_quantity(txt["quantity"]),
        "total_sales": parse_money(txt["total_sales"]),
        "customer_name": txt["customer_name"],
        "customer_location": txt["customer_location"],
        "payment_method": F.coalesce(canonical(txt["payment_method"], PAYMENT_METHODS, {}),
                                     txt["payment_method"]),
        "status": canonical(txt["status"], STATUSES, STATUS_ALIASES),
    }
    parsed = lines.select("file_name", "line_no", "received_at",
                          *[F.col(c).alias(f"raw_{c}") for c in CHECKED_FIELDS],
                          *[typed[c].alias(c) for c in SALES_COLUMNS])
    reason = F.lit(None).cast("string")
    raw_value = F.lit(None).cast("string")
    for c in reversed(CHECKED_FIELDS):
        failed = F.col(c).isNull()
        reason = F.when(failed, F.lit(c)).otherwise(reason)
        raw_value = F.when(failed, F.col(f"raw_{c}")).otherwise(raw_value)
    return parsed.withColumn("reason", reason).withColumn("raw_value", raw_value)


def typed(parsed: DataFrame) -> DataFrame:
    """The valid ones of parsed lines, as sales rows."""
    return parsed.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    """The invalid ones of parsed lines, with the first failing field and its value as received."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "received_at", "reason", "raw_value")


def ingest_order_feed(feed: DataFrame) -> DataFrame:
    """Valid lines of the earliest deliveries as typed sales rows."""
    return typed(parse_lines(earliest_deliveries(feed)))


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Invalid lines of the earliest deliveries, with the first failing field
    and its value as received."""
    return quarantined(parse_lines(earliest_deliveries(feed)))


def feed_replayed_files(feed: DataFrame) -> DataFrame:
    """Files delivered more than once: deliveries, their times, lines and replayed rows.

    Rows are counted per delivery first, so each file contributes one small
    row per delivery to the per-file step.
    """
    per_delivery = feed.groupBy("file_name", "received_at").agg(
        F.count(F.lit(1)).alias("rows"))
    per_file = (per_delivery.groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("deliveries"),
                     F.min("received_at").alias("first_received_at"),
                     F.max("received_at").alias("last_received_at"),
                     F.sum("rows").alias("_rows"),
                     F.min_by("rows", "received_at").alias("_first_rows"))
                .where(F.col("deliveries") > 1))
    lines = (feed.join(per_file.select("file_name"), "file_name", "left_semi")
             .groupBy("file_name").agg(F.count_distinct("line_no").alias("lines")))
    return (per_file.join(lines, "file_name")
            .select("file_name", "deliveries", "first_received_at", "last_received_at", "lines",
                    (F.col("_rows") - F.col("_first_rows")).alias("replayed_rows")))


EARLIEST_DELIVERY_SQL = """
WITH e AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY received_at, feed_row_id) AS rn
    FROM order_feed) WHERE rn = 1),
t AS (
  SELECT file_name, line_no, received_at, order_id AS raw_order_id, order_date AS raw_order_date,
         price AS raw_price, quantity AS raw_quantity, total_sales AS raw_total_sales, status AS raw_status,
         nullif(regexp_replace(order_id, '^\\s+|\\s+$', '', 'g'), '') AS t_order_id,
         nullif(regexp_replace(order_date, '^\\s+|\\s+$', '', 'g'), '') AS t_order_date,
         nullif(regexp_replace(product, '^\\s+|\\s+$', '', 'g'), '') AS product,
         nullif(regexp_replace(category, '^\\s+|\\s+$', '', 'g'), '') AS category,
         nullif(regexp_replace(price, '^\\s+|\\s+$', '', 'g'), '') AS t_price,
         nullif(regexp_replace(quantity, '^\\s+|\\s+$', '', 'g'), '') AS t_quantity,
         nullif(regexp_replace(total_sales, '^\\s+|\\s+$', '', 'g'), '') AS t_total_sales,
         nullif(regexp_replace(customer_name, '^\\s+|\\s+$', '', 'g'), '') AS customer_name,
         nullif(regexp_replace(customer_location, '^\\s+|\\s+$', '', 'g'), '') AS customer_location,
         nullif(regexp_replace(payment_method, '^\\s+|\\s+$', '', 'g'), '') AS t_payment_method,
         nullif(regexp_replace(status, '^\\s+|\\s+$', '', 'g'), '') AS t_status
  FROM e),
p AS (
  SELECT *, upper(t_order_id) AS order_id,
    CASE WHEN regexp_full_match(t_order_date, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(t_order_date, '%Y-%m-%d')
         WHEN regexp_full_match(t_order_date, '\\d{2}/\\d{2}/\\d{4}') THEN try_strptime(t_order_date, '%m/%d/%Y')
         WHEN regexp_full_match(t_order_date, '\\d{2}\\.\\d{2}\\.\\d{4}') THEN try_strptime(t_order_date, '%d.%m.%Y')
    END::DATE AS order_date,
    CASE WHEN regexp_full_match(replace(regexp_replace(t_price, '^\\$', ''), ',', ''), '\\d+(\\.\\d{1,2})?')
         THEN TRY_CAST(replace(regexp_replace(t_price, '^\\$', ''), ',', '') AS DECIMAL(18,2)) END AS price,
    CASE WHEN regexp_full_match(t_quantity, '\\d+(\\.0)?')
         AND TRY_CAST(regexp_replace(t_quantity, '\\.0$', '') AS INTEGER) >= 1
         THEN TRY_CAST(regexp_replace(t_quantity, '\\.0$', '') AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(replace(regexp_replace(t_total_sales, '^\\$', ''), ',', ''), '\\d+(\\.\\d{1,2})?')
         THEN TRY_CAST(replace(regexp_replace(t_total_sales, '^\\$', ''), ',', '') AS DECIMAL(18,2)) END AS total_sales,
    CASE lower(t_payment_method) WHEN 'credit card' THEN 'Credit Card' WHEN 'debit card' THEN 'Debit Card'
         WHEN 'digital wallet' THEN 'Digital Wallet' WHEN 'cash on delivery' THEN 'Cash on Delivery'
         WHEN 'bank transfer' THEN 'Bank Transfer' WHEN 'gift card' THEN 'Gift Card'
         ELSE t_payment_method END AS payment_method,
    CASE lower(t_status) WHEN 'completed' THEN 'Completed' WHEN 'pending' THEN 'Pending'
         WHEN 'cancelled' THEN 'Cancelled' WHEN 'canceled' THEN 'Cancelled' END AS status
  FROM t),
v AS (
  SELECT *, CASE WHEN order_id IS NULL THEN 'order_id' WHEN order_date IS NULL THEN 'order_date'
                 WHEN price IS NULL THEN 'price' WHEN quantity IS NULL THEN 'quantity'
                 WHEN total_sales IS NULL THEN 'total_sales' WHEN status IS NULL THEN 'status' END AS reason
  FROM p)
"""

INGEST_ORDER_FEED_SQL = EARLIEST_DELIVERY_SQL + """
SELECT file_name, line_no, order_id, order_date, product, category, price, quantity, total_sales,
       customer_name, customer_location, payment_method, status, received_at
FROM v WHERE reason IS NULL
"""

FEED_QUARANTINE_SQL = EARLIEST_DELIVERY_SQL + """
SELECT file_name, line_no, received_at, reason,
       CASE reason WHEN 'order_id' THEN raw_order_id WHEN 'order_date' THEN raw_order_date
                   WHEN 'price' THEN raw_price WHEN 'quantity' THEN raw_quantity
                   WHEN 'total_sales' THEN raw_total_sales WHEN 'status' THEN raw_status END AS raw_value
FROM v WHERE reason IS NOT NULL
"""

FEED_REPLAYED_FILES_SQL = """
WITH d AS (SELECT file_name, received_at, count(*) AS n FROM order_feed GROUP BY 1, 2),
f AS (SELECT file_name, count(*) AS deliveries, min(received_at) AS first_received_at,
             max(received_at) AS last_received_at, sum(n) AS rows_all, arg_min(n, received_at) AS first_rows
      FROM d GROUP BY 1 HAVING count(*) > 1)
SELECT f.file_name, deliveries, first_received_at, last_received_at,
       (SELECT count(DISTINCT line_no) FROM order_feed o WHERE o.file_name = f.file_name) AS lines,
       CAST(rows_all - first_rows AS BIGINT) AS replayed_rows
FROM f
"""
