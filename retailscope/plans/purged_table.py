"""The purged sales table, stored by month and kept current after each load.

A run writes the months whose rows change to a new batch folder, and then, as
the batch's last step, a small table that says for every month which batch
holds it (see :mod:`retailscope.plans.committed`). Files of other months are
never touched, and a stopped run leaves the previous table in force.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.functions.dates import month_label
from retailscope.operators.quality import duplicated_order_ids, picking
from retailscope.plans import committed
from retailscope.session import stable
from retailscope.sources.sales import ORDER_LINES_SCHEMA

UNDATED = "undated"
MONTHS = "month string, rows bigint, total_sales decimal(28,2), folder string, loaded_through timestamp"


def _months(rows: DataFrame) -> DataFrame:
    return rows.withColumn("month", F.coalesce(month_label(F.col("order_date")), F.lit(UNDATED)))


def stored_months(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per stored month: rows, revenue, its folder and the load time that the table has reached."""
    done = committed.committed(spark, f"{table_dir}/months")
    return spark.read.schema(MONTHS).parquet(done[-1]) if done else spark.createDataFrame([], MONTHS)


def read_purged(spark: SparkSession, months: DataFrame) -> DataFrame:
    """The stored rows of the given months."""
    folders = [r.folder for r in months.where("rows > 0").select("folder").collect()]  # one per month
    return spark.read.schema(ORDER_LINES_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], ORDER_LINES_SCHEMA)


def update_purged(order_lines: DataFrame, table_dir: str, up_to: dt.datetime | None = None) -> DataFrame:
    """Take in the rows loaded since the last run, up to a load time if given.

    Only orders with new rows can gain a duplicate. If one does, all its rows go,
    in every month. Returns per month the stored rows before and after, those
    added and those removed. Without new rows, nothing is written.
    """
    spark = order_lines.sparkSession
    saved = stable(stored_months(spark, table_dir))
    mark = saved.agg(F.max("loaded_through")).first()[0]
    known = order_lines if up_to is None else order_lines.where(F.col("ingested_at") <= F.lit(up_to))
    new = known if mark is None else known.where(F.col("ingested_at") > F.lit(mark))
    newest = new.agg(F.max("ingested_at")).first()[0]
    before = saved.select("month", F.col("rows").alias("rows_before"))
    if newest is None:
        return before.where("rows_before > 0").join(saved, "month").select(
            F.expr(f"nullif(month, '{UNDATED}')").alias("month"), "rows_before", F.lit(0).cast("long").alias("rows_added"),
            F.lit(0).cast("long").alias("rows_removed"), F.col("rows").alias("rows_after"), "total_sales")
    if mark is None:
        bad = picking(duplicated_order_ids(known))
    else:
        touched = picking(new.select("order_id").distinct())
        bad = picking(duplicated_order_ids(known.join(touched, "order_id", "left_semi")))
    keep = lambda rows: rows.where("order_id IS NULL").unionByName(
        rows.where("order_id IS NOT NULL").join(bad, "order_id", "left_anti"))
    added = _months(keep(new)).select(*ORDER_LINES_SCHEMA.fieldNames(), "month", F.lit(True).alias("is_new"))
    stored = read_purged(spark, saved)
    leaving = _months(stored.join(bad, "order_id", "left_semi")).select("month").distinct()
    changed = stable(leaving.unionByName(added.select("month")).distinct())  # a row per month
    staying = _months(keep(read_purged(spark, saved.join(changed, "month", "left_semi")))).withColumn("is_new", F.lit(False))
    rows = stable(staying.unionByName(added))
    target = committed.next_batch(spark, f"{table_dir}/rows")
    # Each month goes to few tasks, a large one to several.
    rows.drop("is_new").hint("rebalance", "month").write.mode("errorifexists").partitionBy("month").parquet(target)
    counts = rows.groupBy("month").agg(
        F.count("*").alias("rows"), F.sum("total_sales").cast("decimal(28,2)").alias("total_sales"),
        F.count_if("is_new").alias("rows_added"))
    now = changed.join(counts, "month", "left").select(
        "month", F.coalesce("rows", F.lit(0)).alias("rows"), "total_sales",
        F.concat(F.lit(f"{target}/month="), "month").alias("folder"), F.coalesce("rows_added", F.lit(0)).alias("rows_added"))
    months = stable(saved.drop("loaded_through").withColumn("rows_added", F.lit(0).cast("long")).join(
        changed, "month", "left_anti").unionByName(now))
    months.drop("rows_added").withColumn("loaded_through", F.lit(newest).cast("timestamp")).coalesce(1).write.mode(
        "errorifexists").parquet(committed.next_batch(spark, f"{table_dir}/months"))
    after = months.join(before, "month", "left").withColumn("rows_before", F.coalesce("rows_before", F.lit(0)))
    return after.where("rows > 0 OR rows_before > 0").select(
        F.expr(f"nullif(month, '{UNDATED}')").alias("month"), "rows_before", "rows_added",
        (F.col("rows_before") + F.col("rows_added") - F.col("rows")).alias("rows_removed"),
        F.col("rows").alias("rows_after"), "total_sales")


def purged_sales_refresh(order_lines: DataFrame, table_dir: str, since: dt.datetime) -> DataFrame:
    """Store the table as loaded by ``since`` if there is none yet, then take in everything loaded later."""
    if not committed.committed(order_lines.sparkSession, f"{table_dir}/months"):
        update_purged(order_lines, table_dir, since)
    return update_purged(order_lines, table_dir)


def purged_sales_refresh_sql(since: str) -> str:
    """The same counts in DuckDB, from two full purges."""
    purged = """SELECT * FROM {0} WHERE order_id IS NULL OR order_id NOT IN (
        SELECT order_id FROM {0} WHERE order_id IS NOT NULL
        GROUP BY order_id, order_date, product, category, price, quantity, total_sales, customer_name,
                 customer_location, payment_method, status HAVING count(*) > 1)"""
    return f"""
WITH early AS (SELECT * FROM order_lines WHERE ingested_at <= TIMESTAMPTZ '{since}'),
a AS ({purged.format("early")}), b AS ({purged.format("order_lines")}),
x AS (SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS n FROM a GROUP BY 1),
y AS (SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS n,
             count(*) FILTER (ingested_at > TIMESTAMPTZ '{since}') AS added,
             CAST(sum(total_sales) AS DECIMAL(28,2)) AS total_sales FROM b GROUP BY 1)
SELECT coalesce(x.month, y.month) AS month, coalesce(x.n, 0) AS rows_before, coalesce(added, 0) AS rows_added,
       coalesce(x.n, 0) + coalesce(added, 0) - coalesce(y.n, 0) AS rows_removed, coalesce(y.n, 0) AS rows_after, total_sales
FROM x FULL JOIN y ON x.month IS NOT DISTINCT FROM y.month
"""
