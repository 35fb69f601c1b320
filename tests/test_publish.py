"""Round trips: views read back through SQL, CSV exports, whole-layer runs."""

import tempfile

from oracle import data_dir
from retailscope import jobs
from retailscope.operators import dashboard, quality, trends
from retailscope.plans import publish, refresh


def rows(df):
    return sorted((tuple(str(v) for v in r) for r in df.collect()))


def test_views_read_back_through_sql(spark):
    sales = jobs.sales(spark, data_dir("sf0.001"))
    counts = {r["view_name"]: r["row_count"] for r in publish.register_views(sales).collect()}
    assert counts["dashboard_configuration"] == 1
    assert rows(spark.sql("SELECT * FROM monthly_sales_view")) == rows(trends.monthly_sales(sales))
    assert rows(spark.table("dashboard_sales_overview")) == rows(trends.sales_overview(sales))
    assert rows(spark.table("dashboard_configuration")) == rows(dashboard.dashboard_summary(sales))


def test_csv_bundle_round_trip(spark):
    sales = jobs.sales(spark, data_dir("sf0.001"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/exports"
    bundle = publish.export_report_bundle(sales, out)
    assert list(bundle) == ["monthly_performance", "category_performance", "payment_performance"]
    for name, df in bundle.items():
        back = spark.read.schema(df.schema).option("header", "true").csv(f"{out}/{name}")
        assert rows(back) == rows(df)


def test_script_order_run_reports_on_the_purged_table(spark):
    tables = data_dir("sf0.001")
    sales = jobs.sales(spark, tables)
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/run"
    manifest = {r["output"]: r["row_count"]
                for r in refresh.script_parity_run(sales, jobs.holidays(spark, tables), run).collect()}
    purged = quality.purge_duplicated_orders(sales)
    assert manifest["purged_sales"] == purged.count()
    assert manifest["monthly_sales"] == trends.monthly_sales(purged).count()
    assert manifest["dashboard_summary"] == 1
    assert len(manifest) == 1 + len(refresh.script_reports(sales, jobs.holidays(spark, tables)))


def test_nightly_refresh_writes_every_output(spark):
    tables = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    manifest = {r["output"]: r["row_count"] for r in refresh.nightly_sales_refresh(
        jobs.order_lines(spark, tables), jobs.order_feed(spark, tables),
        jobs.holidays(spark, tables), f"{work}/table", f"{work}/run").collect()}
    loaded = jobs.order_lines(spark, tables).count() + jobs.ingest_order_feed(spark, tables).count()
    assert manifest["clean_sales"] <= loaded
    assert manifest["dashboard_configuration"] == 1
    assert {"monthly_performance", "category_performance", "payment_performance",
            "date_dimension"} <= set(manifest)
