"""Jobs that keep tables from run to run: catalog, star schema, purged months, daily summaries, clean table."""

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from oracle import data_dir, duckdb_rows
from pyspark.sql import functions as F

from retailscope import jobs
from retailscope.plans import catalog, clean_sales, purged_table, reach, star_schema
from retailscope.sources.sales import ORDER_LINES_SCHEMA, SchemaMismatchError, read_order_lines

D = Decimal
EARLY, LATE = dt.datetime(2025, 5, 1, 8), dt.datetime(2025, 6, 1, 8)


def line(order="O1", date=dt.date(2025, 1, 5), product="Lamp", category="Home", price="10.00", quantity=2,
         total="20.00", customer="Ann", city="Oslo", method="Card", status="Completed", loaded=EARLY):
    money = lambda v: None if v is None else D(v)
    return order, date, product, category, money(price), quantity, money(total), customer, city, method, status, loaded


def table(spark, *rows):
    return spark.createDataFrame(list(rows), ORDER_LINES_SCHEMA)


@pytest.fixture
def folder(work_dir):
    return f"{work_dir}/{uuid.uuid4().hex}"


def test_catalog_objects_are_read_by_other_sessions_and_replaced(spark, folder):
    spark.sql(f"CREATE DATABASE shop LOCATION '{folder}/shop'")
    catalog.publish_sales_catalog(table(spark, line(), line("O2")), f"{folder}/one", "shop", title="Ann's \\ sales")
    other = spark.newSession()
    assert other.table("shop.dashboard_configuration").first().dashboard_title == "Ann's \\ sales"
    catalog.publish_sales_catalog(table(spark, line()), f"{folder}/two", "shop")
    other.catalog.refreshTable("shop.sales")
    assert {r.object_name: (r.object_type, r.row_count, r.total_sales) for r in catalog.catalog_totals(other, "shop").collect()} == {
        "sales": ("table", 1, D("20.00")), "monthly_sales_view": ("view", 1, D("20.00")),
        "dashboard_sales_overview": ("view", 1, D("20.00")), "dashboard_configuration": ("view", 1, D("20.00"))}
    other.sql("CREATE TABLE shop.wrong USING parquet AS SELECT *, 1 AS extra FROM shop.sales")
    assert read_order_lines(other, "shop.wrong", fmt="table").columns == ORDER_LINES_SCHEMA.fieldNames()
    other.sql("CREATE TABLE shop.coerced USING parquet AS SELECT * EXCEPT (quantity), '2' AS quantity FROM shop.sales")
    with pytest.raises(SchemaMismatchError):
        read_order_lines(other, "shop.coerced", fmt="table")


def test_star_schema_equals_the_table_and_keeps_its_keys(spark, folder):
    lines = jobs.order_lines(spark, data_dir("odd"))
    columns = [c for c in star_schema.OUTPUT_COLUMNS if not c.endswith("_key")]
    first = star_schema.write_star_schema(lines.where("ingested_at < '2025-01-01'"), folder)
    keys = {(name, *r[:-1]): r[-1] for name, own in star_schema.DIMENSIONS.items()
            for r in first.select(*own, f"{name}_key").distinct().collect()}
    grown = star_schema.write_star_schema(lines, folder)
    assert grown.select(*columns).exceptAll(lines.select(*columns)).count() == 0 and grown.count() == lines.count()
    now = [((name, *r[:-1]), r[-1]) for name, own in star_schema.DIMENSIONS.items()
           for r in grown.select(*own, f"{name}_key").distinct().collect()]
    assert len(now) == len(dict(now)) == len({(member[0], key) for member, key in now}) > len(keys)
    assert all(key is not None for _, key in now) and keys.items() <= dict(now).items()
    days = lambda rows, column: sorted(str(r[0]) for r in rows.groupBy(column).count().collect())
    assert days(grown, "date_key") == days(lines.selectExpr("date_format(order_date, 'yyyyMMdd') AS day"), "day")


def test_clean_table_settles_names_and_gaps(spark):
    rows = [line(), line(loaded=LATE),  # a copy
            line("O2", customer=" ann "), line("O3", customer="ann"), line("O3", customer=None, city=None, total=None),
            line("O4", customer="ÅSA  LI"), line("O5", customer="åsa li"),  # a tie: the last by code point wins
            line("O6", product="LAMP", category=None), line("O7", city=None), line("O7", city="Rome"), line("O7", city="Bonn", price="1.00"),
            line(None, status=None), line("O8", date=None)]
    found = clean_sales.clean_sales(table(spark, *rows)).collect()
    assert len(found) == 12 and {r.customer_name for r in found} == {"Ann", "åsa li"}
    by_order = {}
    for r in found:
        by_order.setdefault(r.order_id, []).append(r)
    assert by_order["O1"][0].ingested_at == EARLY
    assert [(r.customer_location, r.total_sales) for r in by_order["O3"]] == [("Oslo", D("20.00"))] * 2
    assert (by_order["O6"][0].product, by_order["O6"][0].category) == ("Lamp", "Home")
    assert sum(r.customer_location is None for r in by_order["O7"]) == 1  # two cities settle nothing
    assert by_order[None][0].status is None and by_order["O8"][0].order_date is None


def files(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
            for at, _, names in os.walk(folder) for name in names}


def stored(spark, folder):
    return purged_table.read_purged(spark, purged_table.stored_months(spark, folder))


def test_purged_months_change_only_where_rows_do(spark, folder):
    early = [line("O1"), line("O1", date=dt.date(2025, 3, 1)), line("O2", date=dt.date(2025, 2, 1)), line("O3"),
             line(None), line("O4", date=None)]
    purged_table.update_purged(table(spark, *early), folder)
    kept = [p for p in files(f"{folder}/rows") if "2025-02" in p]
    # A late copy of O1 in January also removes its line in March.
    grown = table(spark, *early, line("O1", loaded=LATE), line("O9", loaded=LATE), line(None, loaded=LATE))
    found = {r.month: tuple(r)[1:5] for r in purged_table.update_purged(grown, folder).collect()}
    assert found == {"2025-01": (3, 2, 1, 4), "2025-02": (1, 0, 0, 1), "2025-03": (1, 0, 1, 0), None: (1, 0, 0, 1)}
    expected = [line(None), line(None, loaded=LATE), line("O2", date=dt.date(2025, 2, 1)), line("O3"), line("O4", date=None), line("O9", loaded=LATE)]
    same = lambda rows: sorted(map(str, rows))
    assert same(map(tuple, stored(spark, folder).collect())) == same(expected)
    assert {p for p in files(f"{folder}/rows") if "2025-02" in p and p.endswith(".parquet")} == {p for p in kept if p.endswith(".parquet")}
    before = files(folder)
    assert {r.month: r.rows_after for r in purged_table.update_purged(grown, folder).collect()} == {"2025-01": 4, "2025-02": 1, None: 1}
    assert files(folder) == before
    # A fourth load; its order was purged before and stays out.
    again = grown.unionByName(table(spark, line("O1", date=dt.date(2025, 4, 1), loaded=LATE + dt.timedelta(days=1))))
    purged_table.update_purged(again, folder)
    assert same(map(tuple, stored(spark, folder).collect())) == same(expected)


def test_purged_months_recover_from_a_stop(spark, folder, monkeypatch):
    early, late = line("O1"), line("O2", loaded=LATE)
    purged_table.update_purged(table(spark, early), folder)

    class Stopped(Exception):
        pass

    def stop(spark_session, root):
        if root.endswith("/months"):
            raise Stopped
        return next_batch(spark_session, root)

    next_batch = purged_table.committed.next_batch
    monkeypatch.setattr(purged_table.committed, "next_batch", stop)
    with pytest.raises(Stopped):
        purged_table.update_purged(table(spark, early, late), folder)
    monkeypatch.undo()
    assert stored(spark, folder).count() == 1
    purged_table.update_purged(table(spark, early, late), folder)
    assert sorted(r.order_id for r in stored(spark, folder).collect()) == ["O1", "O2"]


def test_reach_estimates_and_grows_by_batches(spark, folder):
    tables = data_dir("sf0.01")
    lines = jobs.order_lines(spark, tables)
    reach.add_summaries(lines.where(F.col("ingested_at") <= F.lit(dt.datetime(2025, 6, 1))), folder)
    found = [tuple(r) for r in reach.customer_reach(reach.add_summaries(lines, folder)).orderBy("as_of").collect()]
    exact = duckdb_rows(tables, """
        WITH d AS (SELECT DISTINCT order_date, customer_name FROM order_lines WHERE customer_name IS NOT NULL),
        c AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS as_of FROM order_lines)
        SELECT as_of, count(DISTINCT customer_name) FILTER (as_of - order_date < 7),
               count(DISTINCT customer_name) FILTER (as_of - order_date < 30), count(DISTINCT customer_name)
        FROM c LEFT JOIN d ON as_of - order_date BETWEEN 0 AND 364 GROUP BY 1 ORDER BY 1""")[1]
    assert [r[0] for r in found] == [r[0] for r in exact]
    for column in (1, 2, 3):
        close = sum(abs(a[column] - b[column]) <= 0.05 * b[column] for a, b in zip(found, exact))
        assert close >= 0.95 * len(exact)
