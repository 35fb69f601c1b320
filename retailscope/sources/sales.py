"""The sales table: one row per order line, read with a declared schema.

The table has no key. ``order_id`` is shared by the lines of one order and
whole rows may repeat; every column may be NULL. ``ingested_at`` records
when a row was loaded and is used only by the load-time reports.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eleven business columns, in table order.
SALES_COLUMNS = [
    "order_id", "order_date", "product", "category", "price", "quantity",
    "total_sales", "customer_name", "customer_location", "payment_method", "status",
]

MONEY = T.DecimalType(18, 2)

SALES_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("product", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("total_sales", MONEY),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_location", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("status", T.StringType()),
])

ORDER_LINES_SCHEMA = T.StructType(
    SALES_SCHEMA.fields + [T.StructField("ingested_at", T.TimestampType())])


# Tables whose files have been checked, by path, list of files and schema.
_checked: set[tuple[str, int, str]] = set()


class SchemaMismatchError(ValueError):
    """A stored table does not have the declared column types."""


def check_schema(path: str, stored_schema: T.StructType, schema: T.StructType) -> None:
    """Fail unless ``stored_schema`` carries every declared column with its type.

    Values are never coerced: a column stored as another type is an error,
    not a cast.
    """
    stored = {f.name: f.dataType for f in stored_schema.fields}
    problems = []
    for field in schema.fields:
        found = stored.get(field.name)
        if found is None:
            problems.append(f"{field.name}: missing")
        elif found != field.dataType:
            problems.append(f"{field.name}: stored {found.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"{path}: " + "; ".join(problems))


# Column defaults, by type, that tell a column missing from a file from stored NULLs.
MISSING_MARKS = {
    "string": "'\uffffmissing'",
    "date": "DATE'9999-12-31'",
    "timestamp": "TIMESTAMP'9999-12-31 00:00:00'",
    "int": "-2147483648",
    "bigint": "-9223372036854775807L",
    "decimal(18,2)": "-9999999999999999.99BD",
}


def check_every_file(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Fail if a Parquet file under ``path`` lacks a column of ``schema``.

    A merged schema does not show this. Spark fills a column that a file lacks with
    the column's default, so the table is searched for marks set as defaults. A complete file
    is skipped by its statistics; only timestamps stored in 96 bits have none and are
    read. A file that really holds a mark passes, as its own footer decides.
    """
    marks = {f.name: MISSING_MARKS[f.dataType.simpleString()] for f in schema.fields}
    marked = spark.read.schema(T.StructType([
        T.StructField(f.name, f.dataType, True, {"CURRENT_DEFAULT": marks[f.name], "EXISTS_DEFAULT": marks[f.name]})
        for f in schema.fields])).parquet(path)
    times = [f.name for f in schema.fields if isinstance(f.dataType, T.TimestampType)]
    others = [name for name in schema.fieldNames() if name not in times]
    suspects = [marked.where(reduce(or_, [F.col(name) == F.expr(marks[name]) for name in names]))
                .select("_metadata.file_path") for names in (others, times) if names]
    for row in reduce(DataFrame.union, suspects).distinct().toLocalIterator():
        check_schema(row.file_path, spark.read.parquet(row.file_path).schema, schema)


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``schema``, after checking the stored types.

    With ``fmt="table"``, ``path`` is the name of a catalog table or view.
    Parquet carries its own types. Spark merges the footers of all files in
    parallel, which fails where two files disagree on a type; the merged types
    are checked, then that every file has all columns, and the files are read with
    ``schema`` itself, so that columns outside it never reach the scan. A list of
    files is checked once, not before every report. CSV has no stored
    types and is read with ``schema`` directly, failing on a malformed row.
    """
    if fmt == "table":
        table = spark.table(path)
        check_schema(path, table.schema, schema)
        return table.select(*schema.fieldNames())
    if fmt == "parquet":
        table = spark.read.schema(schema).parquet(path)
        seen = (path, hash(frozenset(table.inputFiles())), schema.simpleString())
        if seen not in _checked:
            check_schema(path, spark.read.option("mergeSchema", "true").parquet(path).schema, schema)
            check_every_file(spark, path, schema)
            _checked.add(seen)
        return table
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("mode", "FAILFAST")
    return reader.load(path)


def read_order_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The sales table with its load time: the eleven columns plus ``ingested_at``."""
    return read_table(spark, path, ORDER_LINES_SCHEMA, fmt)


# The same scan in DuckDB: the eleven business columns as stored.
SALES_SCAN_SQL = """
SELECT order_id, order_date, product, category, price, quantity, total_sales, customer_name,
       customer_location, payment_method, status
FROM order_lines
"""


def sales_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every stored row, eleven business columns, values exactly as stored.

    Other stored columns (such as the load time) are not read at all.
    """
    return read_table(spark, path, SALES_SCHEMA, fmt)


def sales_only(order_lines: DataFrame) -> DataFrame:
    """Drop the load time, keeping the eleven business columns."""
    return order_lines.select(*SALES_COLUMNS)
