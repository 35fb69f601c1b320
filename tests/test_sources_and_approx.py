"""Typed reads, name variants and the approximate reports against exact answers."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import data_dir
from retailscope import jobs
from retailscope.operators import products, quality, trends
from retailscope.sources.sales import (
    MISSING_MARKS, ORDER_LINES_SCHEMA, SALES_COLUMNS, SALES_SCHEMA, SchemaMismatchError, read_order_lines,
    sales_scan)


def test_scan_keeps_values_and_rows(spark):
    tables = data_dir("sf0.001")
    scanned = jobs.sales_scan(spark, tables)
    assert scanned.schema == SALES_SCHEMA
    assert scanned.count() == spark.read.parquet(f"{tables}/order_lines.parquet").count()


def test_scan_fails_on_a_type_mismatch(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/sales"
    rows = [("O1", "2025-01-01", "P", "C", 1.5, 1, 1.5, "A", "X", "Card", "Completed")]
    bad = spark.createDataFrame(rows, ", ".join(
        f"{f.name} {'string' if f.name == 'order_date' else f.dataType.simpleString()}"
        .replace("decimal(18,2)", "double") for f in SALES_SCHEMA.fields))
    bad.write.parquet(path)
    with pytest.raises(SchemaMismatchError):
        sales_scan(spark, path)


def test_scan_fails_where_one_file_lacks_a_column(spark, work_dir):
    path = f"{work_dir}/uneven_sales"
    # Made-up rows; the second holds the very values that mark missing columns.
    marks = [F.expr(MISSING_MARKS[f.dataType.simpleString()]).alias(f.name) for f in ORDER_LINES_SCHEMA.fields]
    full = spark.createDataFrame([(None,) * 12], ORDER_LINES_SCHEMA).union(spark.range(1).select(*marks))
    full.write.parquet(path)
    assert sales_scan(spark, path).count() == 2
    full.drop("status").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatchError, match="status: missing"):
        sales_scan(spark, path)
    # The load time is missing from no report that does not read it.
    other = f"{work_dir}/sales_without_load_time"
    full.write.parquet(other)
    full.drop("ingested_at").write.mode("append").parquet(other)
    assert sales_scan(spark, other).count() == 4
    with pytest.raises(SchemaMismatchError, match="ingested_at: missing"):
        read_order_lines(spark, other)


def test_jobs_read_a_catalog_database(spark, work_dir):
    folder = data_dir("sf0.001")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS retail_inputs LOCATION '{work_dir}/retail_inputs'")
    for name in ("order_lines", "order_feed", "holiday_dates"):
        spark.sql(f"CREATE OR REPLACE VIEW retail_inputs.{name} AS SELECT * FROM parquet.`{folder}/{name}.parquet`")
    for job in (jobs.monthly_sales, jobs.holiday_sales, jobs.feed_replayed_files, jobs.sales_scan):
        from_catalog, from_files = job(spark, "catalog:retail_inputs"), job(spark, folder)
        assert from_catalog.exceptAll(from_files).count() == 0 and from_catalog.count() == from_files.count()


def test_name_variants(spark):
    # Made-up spellings of two customers, plus one name with no variant.
    names = ["Ana Núñez", "ANA NÚÑEZ", " Ana  Núñez ", "Bo Li", "bo li", "Cy"]
    rows = [("O", dt.date(2025, 1, 1), "P", "C", Decimal("1.00"), 1, Decimal("1.00"), n, "X",
             "Card", "Completed") for n in names + ["Bo Li"]]
    sales = spark.createDataFrame(rows, SALES_SCHEMA)
    got = {r["normalized_name"]: (r["variant_count"], r["variants"], r["row_count"])
           for r in quality.customer_name_variants(sales).collect()}
    assert got == {
        "ana núñez": (3, [" Ana  Núñez ", "ANA NÚÑEZ", "Ana Núñez"], 3),
        "bo li": (2, ["Bo Li", "bo li"], 3),
    }


def test_approx_quantiles_are_close_in_rank(spark):
    sales = jobs.sales(spark, data_dir("sf0.01"))
    approx = {r["category"]: r for r in products.approx_order_value_quantiles(sales).collect()}
    priced = sales.where(F.col("total_sales").isNotNull())
    w = Window.partitionBy("category").orderBy("total_sales")
    ranked = priced.select("category", "total_sales", F.row_number().over(w).alias("rank"),
                           F.count(F.lit(1)).over(Window.partitionBy("category")).alias("n"))
    by_cat = {}
    for r in ranked.collect():
        by_cat.setdefault(r["category"], []).append(r["total_sales"])
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            got = approx[cat][col]
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            exact_rank = q * n
            assert lo - 0.01 * n - 1 <= exact_rank <= hi + 0.01 * n + 1
        assert approx[cat]["p50"] <= approx[cat]["p90"] <= approx[cat]["p99"]


def test_approx_monthly_customers_within_five_percent(spark):
    sales = jobs.sales(spark, data_dir("sf0.01"))
    approx = {r["month"]: r["customers"] for r in trends.approx_monthly_customers(sales).collect()}
    exact = {r["month"]: r["n"] for r in sales.groupBy(F.date_format("order_date", "yyyy-MM")
                                                       .alias("month"))
             .agg(F.count_distinct("customer_name").alias("n")).collect()}
    assert set(approx) == set(exact)
    close = sum(1 for m in exact if abs(approx[m] - exact[m]) <= 0.05 * exact[m])
    assert close >= 0.95 * len(exact)


def test_sales_from_a_catalog_name(spark):
    row = spark.createDataFrame([], ORDER_LINES_SCHEMA)
    row.createOrReplaceTempView("sales_by_name")
    assert sales_scan(spark, "sales_by_name", fmt="table").columns == SALES_COLUMNS
    row.withColumn("price", F.col("price").cast("int")).createOrReplaceTempView("sales_by_name")
    with pytest.raises(SchemaMismatchError, match="price"):
        sales_scan(spark, "sales_by_name", fmt="table")
