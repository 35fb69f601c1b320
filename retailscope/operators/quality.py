"""Duplicates, purges and profiling of the sales table.

Copies are rows equal in all eleven business columns, NULL equal to NULL;
the load time is ignored. All duplicate operators first count rows by a hash
of their columns, so only rows whose hash occurs again are compared in full;
most rows are never shuffled or held in memory. Spark combines the counts
map-side, so even a set of copies holding a large share of the table never
lands in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.functions.measures import percentage
from retailscope.session import stable
from retailscope.sources.sales import SALES_COLUMNS

# Output rows of one copy set generated per task when numbering copies.
COPY_CHUNK_ROWS = 1_000_000

# Up to so many keys (some 100 MB) are sent to every executor instead of shuffling the rows that they pick.
BROADCAST_KEYS = 4_000_000

_COLS_SQL = ", ".join(SALES_COLUMNS)


def picking(keys: DataFrame) -> DataFrame:
    """Computed keys, ready to pick rows from a large table by a join."""
    keys = stable(keys)
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def split_repeated(rows: DataFrame, repeats: F.Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows that surely have no copy, and those that may have one.

    Copies share the hash of their columns. Different rows may share it too, so
    the second part is still to be compared in full. ``repeats`` is the
    condition on the rows of one hash, by default that there are several.
    """
    row_hash = F.xxhash64(*SALES_COLUMNS)
    repeated = picking(rows.groupBy(row_hash.alias("repeated")).agg(
        (F.count(F.lit(1)) > 1 if repeats is None else repeats).alias("repeats")).where("repeats").select("repeated"))
    same = row_hash == F.col("repeated")
    return rows.join(repeated, same, "left_anti"), rows.join(repeated, same, "left_semi")


def repeated_rows(sales: DataFrame) -> DataFrame:
    """One row per distinct sales row that has copies, with their number."""
    return split_repeated(sales)[1].groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


def duplicate_rows(sales: DataFrame, chunk_rows: int = COPY_CHUNK_ROWS) -> DataFrame:
    """Second and later copies of each row, numbered ``row_num`` 2, 3, ...

    A set of ``c`` copies gives ``c - 1`` rows. The numbers of a large set
    are cut into chunks of ``chunk_rows`` that are spread over tasks before
    they are expanded, so output generation is parallel too.
    """
    spark = sales.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    chunks = (repeated_rows(sales)
              .select(*SALES_COLUMNS, "copies",
                      F.explode(F.sequence(F.lit(2).cast("long"), F.col("copies"),
                                           F.lit(chunk_rows).cast("long"))).alias("first")))
    spread = chunks.repartition(parts, *SALES_COLUMNS, "first")
    last = F.least(F.col("first") + (chunk_rows - 1), F.col("copies"))
    numbered = spread.select(*SALES_COLUMNS,
                             F.explode(F.sequence(F.col("first"), last)).alias("row_num"))
    return numbered.withColumn("row_num", F.col("row_num").cast("int"))


def duplicated_order_ids(sales: DataFrame) -> DataFrame:
    """Distinct non-NULL order ids of rows that have a copy."""
    return repeated_rows(sales).where(F.col("order_id").isNotNull()).select("order_id").distinct()


def purge_duplicated_orders(sales: DataFrame) -> DataFrame:
    """Every row of any order that has a duplicated row removed.

    This is what deleting by order id does: all lines of an affected order
    go, including lines that had no copy. Rows with a NULL order id can not
    match an id and always stay; they bypass the anti join so they never
    pile up in the join's NULL-key partition.
    """
    keyed = sales.where(F.col("order_id").isNotNull())
    survivors = keyed.join(picking(duplicated_order_ids(sales)), "order_id", "left_anti")
    return (survivors.select(*SALES_COLUMNS)
            .unionByName(sales.where(F.col("order_id").isNull()).select(*SALES_COLUMNS)))


def drop_duplicate_rows(sales: DataFrame) -> DataFrame:
    """Exactly one copy of each distinct row."""
    single, repeated = split_repeated(sales.select(*SALES_COLUMNS))
    return single.unionByName(repeated.distinct())


def validate_sales(sales: DataFrame, start: dt.date = dt.date(2025, 1, 1),
                   end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """One-row profile: rows, NULLs per column and dates outside ``[start, end]``."""
    d = F.col("order_date")
    return sales.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in SALES_COLUMNS],
        F.count_if((d < F.lit(start)) | (d > F.lit(end))).alias("dates_out_of_range"),
    )


def normalized_name(name: F.Column) -> F.Column:
    """Name trimmed, inner white space collapsed to one space, lower-cased."""
    return F.lower(F.regexp_replace(F.regexp_replace(name, r"^\s+|\s+$", ""), r"\s+", " "))


def name_variants(sales: DataFrame, column: str) -> DataFrame:
    """Normalised values of ``column`` that cover two or more stored spellings.

    Counting per spelling first keeps the later grouping to one row per
    spelling, however many rows a value has.
    """
    spellings = (sales.where(F.col(column).isNotNull())
                 .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))
    return (spellings.groupBy(normalized_name(F.col(column)).alias("normalized_name"))
            .agg(F.count(F.lit(1)).alias("variant_count"),
                 F.array_sort(F.collect_list(column)).alias("variants"),
                 F.sum("rows").alias("row_count"))
            .where(F.col("variant_count") >= 2))


def customer_name_variants(sales: DataFrame) -> DataFrame:
    """Customer names that differ only in case or white space."""
    return name_variants(sales, "customer_name")


def product_name_variants(sales: DataFrame) -> DataFrame:
    """Product names that differ only in case or white space, such as a
    trailing space, which split one product's revenue over two rows."""
    return name_variants(sales, "product")


def line_total_mismatches(sales: DataFrame) -> DataFrame:
    """Per category: lines whose stored total is not price times quantity.

    Only lines with price, quantity and total all present are checked.
    ``mismatch_amount`` sums ``total_sales - price * quantity`` over the
    mismatched lines (negative when totals fall short), NULL when none
    differ; ``mismatch_percentage`` is their share of checked lines. A NULL
    category is a group of its own.
    """
    expected = F.col("price") * F.col("quantity")
    checked = (F.col("price").isNotNull() & F.col("quantity").isNotNull()
               & F.col("total_sales").isNotNull())
    differs = checked & (F.col("total_sales") != expected)
    checked_rows = F.count_if(checked)
    mismatched_rows = F.count_if(differs)
    return (sales.groupBy("category")
            .agg(checked_rows.alias("checked_rows"),
                 mismatched_rows.alias("mismatched_rows"),
                 F.sum(F.when(differs, F.col("total_sales") - expected))
                 .cast("decimal(38,2)").alias("mismatch_amount"),
                 percentage(mismatched_rows, checked_rows).alias("mismatch_percentage"))
            .orderBy(F.asc_nulls_first("category")))


def redelivered_rows(order_lines: DataFrame) -> DataFrame:
    """Later loads of a business row first loaded at an earlier time.

    One output row per business row (the eleven columns, NULL equal to
    NULL) and later load time: when it was first loaded, when again, how
    many copies arrived at that later time, the row's number of distinct
    load times and copies over all of them, and the delay in whole days.
    Copies sharing one load time are exact copies, reported by
    ``duplicate_rows``; this report isolates re-deliveries by the loader.

    Rows are counted per (row, load time) and the first load per row is a
    grouped minimum, both combined map-side; the two are then joined on
    the row, so a row loaded very many times is a skewed join partition that
    adaptive execution splits, never one window task.
    """
    # A NULL load time can never be a later load; dropping it up front gives
    # both join sides the same plan, so the grouped loads are computed once.
    # Only rows whose hash has several load times can have been loaded again.
    again = F.min("ingested_at") < F.max("ingested_at")
    loads = (split_repeated(order_lines.where(F.col("ingested_at").isNotNull()), again)[1]
             .groupBy(*SALES_COLUMNS, "ingested_at")
             .agg(F.count(F.lit(1)).alias("copies")))
    first = (loads.groupBy(*SALES_COLUMNS)
             .agg(F.min("ingested_at").alias("first_loaded_at"),
                  F.count(F.lit(1)).alias("load_times"),
                  F.sum("copies").alias("total_copies"))
             .where(F.col("load_times") > 1)
             .select(*[F.col(c).alias(f"_f_{c}") for c in SALES_COLUMNS], "first_loaded_at",
                     "load_times", "total_copies"))
    same_row = None
    for c in SALES_COLUMNS:
        cond = F.col(c).eqNullSafe(F.col(f"_f_{c}"))
        same_row = cond if same_row is None else same_row & cond
    later = loads.join(first, same_row, "inner").where(
        F.col("ingested_at") > F.col("first_loaded_at"))
    return later.select(
        *SALES_COLUMNS, "first_loaded_at", F.col("ingested_at").alias("loaded_at"), "copies",
        "load_times", "total_copies",
        F.floor((F.unix_micros("ingested_at") - F.unix_micros("first_loaded_at"))
                / F.lit(86_400_000_000)).cast("int").alias("delay_days"))


DUPLICATE_ROWS_SQL = f"""
SELECT {_COLS_SQL}, CAST(row_num AS INTEGER) AS row_num
FROM (SELECT *, row_number() OVER (PARTITION BY {_COLS_SQL}) AS row_num FROM order_lines)
WHERE row_num > 1
"""

PURGE_DUPLICATED_ORDERS_SQL = f"""
WITH dup AS (
  SELECT DISTINCT order_id FROM (
    SELECT {_COLS_SQL}, count(*) AS c FROM order_lines GROUP BY ALL)
  WHERE c > 1 AND order_id IS NOT NULL)
SELECT {_COLS_SQL} FROM order_lines s
WHERE s.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM dup WHERE dup.order_id = s.order_id)
"""

DROP_DUPLICATE_ROWS_SQL = f"SELECT DISTINCT {_COLS_SQL} FROM order_lines"

VALIDATE_SALES_SQL = "SELECT count(*) AS row_count, " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_{c}" for c in SALES_COLUMNS) + """,
  count(*) FILTER (WHERE order_date < DATE '2025-01-01' OR order_date > DATE '2025-12-31') AS dates_out_of_range
FROM order_lines"""

def name_variants_sql(column: str) -> str:
    """DuckDB statement for :func:`name_variants` over ``column``."""
    return rf"""
WITH sp AS (
  SELECT {column}, count(*) AS n FROM order_lines
  WHERE {column} IS NOT NULL GROUP BY {column})
SELECT lower(regexp_replace(regexp_replace({column}, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
         AS normalized_name,
       count(*) AS variant_count,
       list_sort(list({column})) AS variants,
       CAST(sum(n) AS BIGINT) AS row_count
FROM sp GROUP BY 1 HAVING count(*) >= 2
"""


CUSTOMER_NAME_VARIANTS_SQL = name_variants_sql("customer_name")

PRODUCT_NAME_VARIANTS_SQL = name_variants_sql("product")

LINE_TOTAL_MISMATCHES_SQL = """
WITH l AS (SELECT category, total_sales, price * quantity AS expected,
                  price IS NOT NULL AND quantity IS NOT NULL AND total_sales IS NOT NULL AS checked
           FROM order_lines)
SELECT category,
       count(*) FILTER (WHERE checked) AS checked_rows,
       count(*) FILTER (WHERE checked AND total_sales <> expected) AS mismatched_rows,
       CAST(sum(total_sales - expected) FILTER (WHERE checked AND total_sales <> expected)
            AS DECIMAL(38,2)) AS mismatch_amount,
       CASE WHEN count(*) FILTER (WHERE checked) > 0
            THEN 100.0::DOUBLE * count(*) FILTER (WHERE checked AND total_sales <> expected)
                 / count(*) FILTER (WHERE checked) END AS mismatch_percentage
FROM l GROUP BY category
"""

REDELIVERED_ROWS_SQL = f"""
WITH loads AS (SELECT {_COLS_SQL}, ingested_at, count(*) AS copies
               FROM order_lines WHERE ingested_at IS NOT NULL GROUP BY ALL),
f AS (SELECT {_COLS_SQL}, min(ingested_at) OVER (PARTITION BY {_COLS_SQL}) AS first_loaded_at,
             count(*) OVER (PARTITION BY {_COLS_SQL}) AS load_times,
             CAST(sum(copies) OVER (PARTITION BY {_COLS_SQL}) AS BIGINT) AS total_copies,
             ingested_at, copies FROM loads)
SELECT {_COLS_SQL}, first_loaded_at, ingested_at AS loaded_at, copies, load_times, total_copies,
       CAST(floor((epoch_us(ingested_at) - epoch_us(first_loaded_at)) / 86400000000) AS INTEGER)
         AS delay_days
FROM f WHERE ingested_at > first_loaded_at
"""
