"""Runnable reports: one function per report, taking ``(spark, tables_dir)``.

``tables_dir`` holds the input tables as Parquet: ``order_lines.parquet``
(the sales table with its load time), ``order_feed.parquet`` (raw feed
lines) and ``holiday_dates.parquet``. ``catalog:retail`` in its place reads
the tables of database ``retail``; only streams need a folder. Each function reads what it needs
with the declared schemas and returns the report as a DataFrame; jobs that
publish or merge also write under the session's shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from retailscope.operators import (
    calendar, churn, cohorts, customers, dashboard, demand, forecast, locations, payments, products,
    quality, recommendations, segment_moves, trends)
from retailscope.plans import (
    catalog, clean_sales as cleaning, incremental, publish, purged_table, reach, refresh, star_schema)
from retailscope.session import new_run_dir
from retailscope.sources import feed as feed_source
from retailscope.sources.holidays import read_holidays
from retailscope.sources.sales import (
    ORDER_LINES_SCHEMA, read_order_lines, sales_only, sales_scan as scan_sales)
from retailscope.streaming import feed_stream, sales_streams
from retailscope.streaming.sink import read_stream

# The load time a "as known at" report looks back to: the close of 2025.
YEAR_END_CLOSE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


#: Marks a database of catalog tables in place of a folder: ``catalog:retail`` or ``catalog:lake.retail``.
CATALOG = "catalog:"


def table_path(tables_dir: str, name: str) -> str:
    if tables_dir.startswith(CATALOG):
        return f"{tables_dir.removeprefix(CATALOG)}.{name}"
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_format(tables_dir: str) -> str:
    return "table" if tables_dir.startswith(CATALOG) else "parquet"


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_order_lines(spark, table_path(tables_dir, "order_lines"), table_format(tables_dir))


def sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_only(order_lines(spark, tables_dir))


def order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_source.read_feed(spark, table_path(tables_dir, "order_feed"), table_format(tables_dir))


def holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_holidays(spark, table_path(tables_dir, "holiday_dates"), table_format(tables_dir))


# ---------------------------------------------------------------- load and clean

def sales_scan(spark, tables_dir):
    return scan_sales(spark, table_path(tables_dir, "order_lines"), table_format(tables_dir))


def duplicate_rows(spark, tables_dir):
    return quality.duplicate_rows(sales(spark, tables_dir))


def drop_duplicate_rows(spark, tables_dir):
    return quality.drop_duplicate_rows(sales(spark, tables_dir))


def validate_sales(spark, tables_dir):
    return quality.validate_sales(sales(spark, tables_dir))


def customer_name_variants(spark, tables_dir):
    return quality.customer_name_variants(sales(spark, tables_dir))


def product_name_variants(spark, tables_dir):
    return quality.product_name_variants(sales(spark, tables_dir))


def line_total_mismatches(spark, tables_dir):
    return quality.line_total_mismatches(sales(spark, tables_dir))


def redelivered_rows(spark, tables_dir):
    return quality.redelivered_rows(order_lines(spark, tables_dir))


# ---------------------------------------------------------------- products

def top_products(spark, tables_dir):
    return products.top_products(sales(spark, tables_dir))


def category_revenue(spark, tables_dir):
    return products.category_revenue(sales(spark, tables_dir))


def price_range(spark, tables_dir):
    return products.price_range(sales(spark, tables_dir))


def price_bands(spark, tables_dir):
    return products.price_bands(sales(spark, tables_dir))


def price_bands_closed_gap(spark, tables_dir):
    return products.price_bands(sales(spark, tables_dir), close_gap=True)


def category_product_summary(spark, tables_dir):
    return products.category_product_summary(sales(spark, tables_dir))


def treemap_totals(spark, tables_dir):
    return products.treemap_totals(sales(spark, tables_dir))


def category_performance(spark, tables_dir):
    return products.category_performance(sales(spark, tables_dir))


def category_month_pivot(spark, tables_dir):
    return products.category_month_pivot(sales(spark, tables_dir), year=2025)


def category_growth_by_quarter(spark, tables_dir):
    return products.category_growth_by_quarter(sales(spark, tables_dir))


def basket_size_distribution(spark, tables_dir):
    return products.basket_size_distribution(sales(spark, tables_dir))


def cross_category_pairs(spark, tables_dir):
    return products.cross_category_pairs(sales(spark, tables_dir))


def approx_order_value_quantiles(spark, tables_dir):
    return products.approx_order_value_quantiles(sales(spark, tables_dir))


# ---------------------------------------------------------------- payments and locations

def payment_status_totals(spark, tables_dir):
    return payments.payment_status_totals(sales(spark, tables_dir))


def payment_status_counts(spark, tables_dir):
    return payments.payment_status_counts(sales(spark, tables_dir))


def payment_performance(spark, tables_dir):
    return payments.payment_performance(sales(spark, tables_dir))


def status_share(spark, tables_dir):
    return payments.status_share(sales(spark, tables_dir))


def payment_share(spark, tables_dir):
    return payments.payment_share(sales(spark, tables_dir))


def top_locations(spark, tables_dir):
    return locations.top_locations(sales(spark, tables_dir))


def location_summary(spark, tables_dir):
    return locations.location_summary(sales(spark, tables_dir))


def top_customer_locations(spark, tables_dir):
    return locations.top_customer_locations(sales(spark, tables_dir))


# ---------------------------------------------------------------- customers

def top_customers(spark, tables_dir):
    return customers.top_customers(sales(spark, tables_dir))


def rfm_segments(spark, tables_dir):
    return customers.rfm_segments(sales(spark, tables_dir))


def rfm_segments_best_high(spark, tables_dir):
    return customers.rfm_segments(sales(spark, tables_dir), best_is_high=True)


def rfm_segment_share(spark, tables_dir):
    return customers.rfm_segment_share(sales(spark, tables_dir))


def approx_rfm_segments(spark, tables_dir):
    return customers.approx_rfm_segments(sales(spark, tables_dir))


def buyer_segments(spark, tables_dir):
    return customers.buyer_segments(sales(spark, tables_dir))


def buyer_segment_summary(spark, tables_dir):
    return customers.buyer_segment_summary(sales(spark, tables_dir))


def customer_lifetime_value(spark, tables_dir):
    return customers.customer_lifetime_value(sales(spark, tables_dir))


def mean_customer_lifespan(spark, tables_dir):
    return customers.mean_customer_lifespan(sales(spark, tables_dir))


def customer_reorder_interval(spark, tables_dir):
    return customers.customer_reorder_interval(sales(spark, tables_dir))


def clv_concentration(spark, tables_dir):
    return customers.clv_concentration(sales(spark, tables_dir))


def customer_survival_curve(spark, tables_dir):
    return customers.customer_survival_curve(sales(spark, tables_dir))


def rfm_segment_moves(spark, tables_dir, output_dir=None):
    """Write each customer's segment per quarter end under ``output_dir`` (fresh by default) and count the moves."""
    segments = _written(segment_moves.customer_segments(sales(spark, tables_dir)),
                        output_dir or new_run_dir(spark, "customer_segments"))
    return segment_moves.rfm_segment_moves(segments)


def customer_journey(spark, tables_dir):
    return customers.customer_journey(sales(spark, tables_dir))


def customer_funnel(spark, tables_dir):
    return customers.customer_funnel(sales(spark, tables_dir))


# ---------------------------------------------------------------- cohorts

def cohort_retention(spark, tables_dir):
    return cohorts.cohort_retention(sales(spark, tables_dir))


def cohort_retention_true_size(spark, tables_dir):
    return cohorts.cohort_retention_true_size(sales(spark, tables_dir))


def cohort_revenue(spark, tables_dir):
    return cohorts.cohort_revenue(sales(spark, tables_dir))


def cohort_six_month_retention(spark, tables_dir):
    return cohorts.cohort_six_month_retention(sales(spark, tables_dir))


def new_vs_returning_customers(spark, tables_dir):
    return cohorts.new_vs_returning_customers(sales(spark, tables_dir))


# ---------------------------------------------------------------- time series

def monthly_sales(spark, tables_dir):
    return trends.monthly_sales(sales(spark, tables_dir))


def monthly_sales_ranked(spark, tables_dir):
    return trends.monthly_sales_ranked(sales(spark, tables_dir))


def running_sales(spark, tables_dir):
    return trends.running_sales(sales(spark, tables_dir))


def moving_averages(spark, tables_dir):
    return trends.moving_averages(sales(spark, tables_dir))


def sales_overview(spark, tables_dir):
    return trends.sales_overview(sales(spark, tables_dir))


def unusual_sales_days(spark, tables_dir):
    return trends.unusual_sales_days(sales(spark, tables_dir))


def monthly_performance(spark, tables_dir):
    return trends.monthly_performance(sales(spark, tables_dir))


def pending_backlog(spark, tables_dir):
    return trends.pending_backlog(sales(spark, tables_dir))


def quarterly_sales(spark, tables_dir):
    return trends.quarterly_sales(sales(spark, tables_dir))


def month_of_year_sales(spark, tables_dir):
    return trends.month_of_year_sales(sales(spark, tables_dir))


def weekday_sales(spark, tables_dir):
    return trends.weekday_sales(sales(spark, tables_dir))


def weekly_sales(spark, tables_dir):
    return trends.weekly_sales(sales(spark, tables_dir))


def holiday_sales(spark, tables_dir):
    return trends.holiday_sales(sales(spark, tables_dir), holidays(spark, tables_dir))


def approx_monthly_customers(spark, tables_dir):
    return trends.approx_monthly_customers(sales(spark, tables_dir))


def late_arrivals_report(spark, tables_dir):
    return trends.late_arrivals_report(order_lines(spark, tables_dir))


def monthly_sales_as_known_at(spark, tables_dir):
    return trends.monthly_sales_as_known_at(order_lines(spark, tables_dir), YEAR_END_CLOSE)


def date_dimension(spark, tables_dir):
    return calendar.calendar_for(sales(spark, tables_dir), holidays(spark, tables_dir))


def dashboard_summary(spark, tables_dir):
    return dashboard.dashboard_summary(sales(spark, tables_dir))


# ---------------------------------------------------------------- order feed

def _written(rows, path):
    """Write a table and return it as stored."""
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ingest_order_feed(spark, tables_dir, output_dir=None):
    """Write the feed's typed rows and its quarantined lines under ``output_dir`` (fresh by
    default), and return the typed rows.

    The feed is read, reduced to first deliveries and parsed once; both outputs are taken
    from the parsed lines, which stay beside them in ``parsed``.
    """
    path, feed = output_dir or new_run_dir(spark, "order_feed"), order_feed(spark, tables_dir)
    lines = _written(feed_source.parse_lines(feed_source.earliest_deliveries(feed)), f"{path}/parsed")
    _written(feed_source.quarantined(lines), f"{path}/quarantine")
    return _written(feed_source.typed(lines), f"{path}/typed")


def feed_quarantine(spark, tables_dir, output_dir=None):
    """Write the feed's invalid lines under ``output_dir`` (fresh by default) and return them."""
    path = output_dir or new_run_dir(spark, "order_feed")
    return _written(feed_source.feed_quarantine(order_feed(spark, tables_dir)), f"{path}/quarantine")


def feed_replayed_files(spark, tables_dir):
    return feed_source.feed_replayed_files(order_feed(spark, tables_dir))


# ---------------------------------------------------------------- jobs that write

def purge_duplicated_orders(spark, tables_dir):
    return publish.write_purged_sales(sales(spark, tables_dir), new_run_dir(spark, "purged_sales"))


def register_views(spark, tables_dir):
    return publish.register_views(sales(spark, tables_dir))


def export_report_bundle(spark, tables_dir):
    path = new_run_dir(spark, "exports")
    return publish.read_back_csv(spark, path, publish.export_report_bundle(sales(spark, tables_dir), path))


def publish_sales_catalog(spark, tables_dir, database="default"):
    """Publish the table and its views in ``database``, and count them from another session."""
    return catalog.publish_sales_catalog(order_lines(spark, tables_dir), new_run_dir(spark, "catalog_sales"), database)


def clean_sales_table(spark, tables_dir, output_dir=None):
    """Write the clean table to ``output_dir`` (fresh by default) and return it."""
    return _written(cleaning.clean_sales(order_lines(spark, tables_dir)), output_dir or new_run_dir(spark, "clean_sales"))


def sales_star_schema(spark, tables_dir, schema_dir=None):
    """Write facts and dimensions to ``schema_dir`` (fresh by default), keeping the keys that it holds."""
    return star_schema.write_star_schema(order_lines(spark, tables_dir), schema_dir or new_run_dir(spark, "star_schema"))


def purged_sales_refresh(spark, tables_dir, table_dir=None, since=YEAR_END_CLOSE):
    """Bring the purged table in ``table_dir`` (fresh by default) up to date and report its months."""
    return purged_table.purged_sales_refresh(order_lines(spark, tables_dir), table_dir or new_run_dir(spark, "purged_months"), since)


def customer_reach(spark, tables_dir, summary_dir=None):
    """Add newly loaded rows to the daily summaries in ``summary_dir`` (fresh by default) and answer from them."""
    return reach.customer_reach(reach.add_summaries(
        order_lines(spark, tables_dir), summary_dir or new_run_dir(spark, "daily_customers")))


def monthly_sales_upsert(spark, tables_dir, state_dir=None):
    """One incremental run against ``state_dir`` (a fresh folder by default)."""
    return incremental.monthly_sales_upsert(order_lines(spark, tables_dir),
                                            state_dir or new_run_dir(spark, "monthly_sales"))


def append_feed_to_sales(spark, tables_dir, table_dir=None):
    """Append the feed to the sales table kept in ``table_dir`` (fresh by default)."""
    return incremental.append_feed_to_sales(order_lines(spark, tables_dir), order_feed(spark, tables_dir),
                                            table_dir or new_run_dir(spark, "sales_table"))


def nightly_sales_refresh(spark, tables_dir, table_dir=None):
    return refresh.nightly_sales_refresh(
        order_lines(spark, tables_dir), order_feed(spark, tables_dir), holidays(spark, tables_dir),
        table_dir or new_run_dir(spark, "sales_table"), new_run_dir(spark, "nightly_refresh"))


def script_parity_run(spark, tables_dir):
    return refresh.script_parity_run(sales(spark, tables_dir), holidays(spark, tables_dir),
                                     new_run_dir(spark, "script_parity"))



# ---------------------------------------------------------------- streaming

# A first catch-up over a large table is cut into batches of so many files.
FILES_PER_TRIGGER = 1000


def _stream_dirs(spark, label, state_dir):
    """Output and progress folders; a stream given the same ``state_dir`` again resumes there."""
    run = state_dir or new_run_dir(spark, label)
    return f"{run}/output", f"{run}/checkpoint"


def _sales_stream(spark, tables_dir):
    return read_stream(spark, table_path(tables_dir, "order_lines"), ORDER_LINES_SCHEMA,
                       max_files_per_trigger=FILES_PER_TRIGGER)


def streaming_daily_revenue(spark, tables_dir, state_dir=None):
    return sales_streams.streaming_daily_revenue(_sales_stream(spark, tables_dir),
                                                 *_stream_dirs(spark, "daily_revenue", state_dir))


def streaming_hourly_ingest(spark, tables_dir, state_dir=None):
    return sales_streams.streaming_hourly_ingest(_sales_stream(spark, tables_dir),
                                                 *_stream_dirs(spark, "hourly_ingest", state_dir))


def streaming_dashboard_summary(spark, tables_dir, state_dir=None):
    return sales_streams.streaming_dashboard_summary(_sales_stream(spark, tables_dir),
                                                     *_stream_dirs(spark, "dashboard", state_dir))


def streaming_feed_ingest(spark, tables_dir, state_dir=None):
    stream = read_stream(spark, table_path(tables_dir, "order_feed"), feed_source.FEED_SCHEMA,
                         max_files_per_trigger=FILES_PER_TRIGGER)
    return feed_stream.streaming_feed_ingest(stream, *_stream_dirs(spark, "feed_ingest", state_dir))


# ---------------------------------------------------------------- planning

def sales_forecast(spark, tables_dir):
    return forecast.sales_forecast(sales(spark, tables_dir))


def churn_propensity(spark, tables_dir):
    return churn.churn_propensity(sales(spark, tables_dir))


def product_recommendations(spark, tables_dir):
    return recommendations.product_recommendations(sales(spark, tables_dir))


def product_demand_forecast(spark, tables_dir):
    return demand.product_demand_forecast(sales(spark, tables_dir))
