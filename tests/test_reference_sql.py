"""Every report with a reference statement equals it, on two data sets.

The reference statements are plain DuckDB SQL over the same Parquet tables;
``odd`` holds NULLs in every column, repeated rows and repeated keys.
"""

import pytest

from oracle import assert_same, data_dir
from retailscope import jobs
from retailscope.operators import (
    calendar, cohorts, customers, dashboard, locations, payments, products, quality, segment_moves, trends)
from retailscope.plans import catalog, clean_sales, incremental, purged_table
from retailscope.sources import feed, sales
from retailscope.streaming import sales_streams

CASES = {
    "sales_scan": (jobs.sales_scan, sales.SALES_SCAN_SQL),
    "duplicate_rows": (jobs.duplicate_rows, quality.DUPLICATE_ROWS_SQL),
    "purge_duplicated_orders": (jobs.purge_duplicated_orders, quality.PURGE_DUPLICATED_ORDERS_SQL),
    "drop_duplicate_rows": (jobs.drop_duplicate_rows, quality.DROP_DUPLICATE_ROWS_SQL),
    "validate_sales": (jobs.validate_sales, quality.VALIDATE_SALES_SQL),
    "customer_name_variants": (jobs.customer_name_variants, quality.CUSTOMER_NAME_VARIANTS_SQL),
    "product_name_variants": (jobs.product_name_variants, quality.PRODUCT_NAME_VARIANTS_SQL),
    "line_total_mismatches": (jobs.line_total_mismatches, quality.LINE_TOTAL_MISMATCHES_SQL),
    "redelivered_rows": (jobs.redelivered_rows, quality.REDELIVERED_ROWS_SQL),
    "top_products": (jobs.top_products, products.TOP_PRODUCTS_SQL),
    "category_revenue": (jobs.category_revenue, products.CATEGORY_REVENUE_SQL),
    "price_range": (jobs.price_range, products.PRICE_RANGE_SQL),
    "price_bands": (jobs.price_bands, products.PRICE_BANDS_SQL),
    "price_bands_closed_gap": (jobs.price_bands_closed_gap, products.PRICE_BANDS_CLOSED_GAP_SQL),
    "category_product_summary": (jobs.category_product_summary,
                                 products.CATEGORY_PRODUCT_SUMMARY_SQL),
    "category_performance": (jobs.category_performance, products.CATEGORY_PERFORMANCE_SQL),
    "category_month_pivot": (jobs.category_month_pivot, products.CATEGORY_MONTH_PIVOT_SQL),
    "category_growth_by_quarter": (jobs.category_growth_by_quarter,
                                   products.CATEGORY_GROWTH_BY_QUARTER_SQL),
    "cross_category_pairs": (jobs.cross_category_pairs, products.CROSS_CATEGORY_PAIRS_SQL),
    "basket_size_distribution": (jobs.basket_size_distribution,
                                 products.BASKET_SIZE_DISTRIBUTION_SQL),
    "payment_status_totals": (jobs.payment_status_totals, payments.PAYMENT_STATUS_TOTALS_SQL),
    "payment_status_counts": (jobs.payment_status_counts, payments.PAYMENT_STATUS_COUNTS_SQL),
    "payment_performance": (jobs.payment_performance, payments.PAYMENT_PERFORMANCE_SQL),
    "status_share": (jobs.status_share, payments.STATUS_SHARE_SQL),
    "payment_share": (jobs.payment_share, payments.PAYMENT_SHARE_SQL),
    "top_locations": (jobs.top_locations, locations.TOP_LOCATIONS_SQL),
    "location_summary": (jobs.location_summary, locations.LOCATION_SUMMARY_SQL),
    "top_customer_locations": (jobs.top_customer_locations, locations.TOP_CUSTOMER_LOCATIONS_SQL),
    "top_customers": (jobs.top_customers, customers.TOP_CUSTOMERS_SQL),
    "rfm_segments": (jobs.rfm_segments, customers.RFM_SEGMENTS_SQL),
    "rfm_segments_best_high": (jobs.rfm_segments_best_high, customers.RFM_SEGMENTS_BEST_HIGH_SQL),
    "rfm_segment_share": (jobs.rfm_segment_share, customers.RFM_SEGMENT_SHARE_SQL),
    "buyer_segments": (jobs.buyer_segments, customers.BUYER_SEGMENTS_SQL),
    "buyer_segment_summary": (jobs.buyer_segment_summary, customers.BUYER_SEGMENT_SUMMARY_SQL),
    "customer_lifetime_value": (jobs.customer_lifetime_value,
                                customers.CUSTOMER_LIFETIME_VALUE_SQL),
    "mean_customer_lifespan": (jobs.mean_customer_lifespan, customers.MEAN_CUSTOMER_LIFESPAN_SQL),
    "customer_reorder_interval": (jobs.customer_reorder_interval,
                                  customers.CUSTOMER_REORDER_INTERVAL_SQL),
    "clv_concentration": (jobs.clv_concentration, customers.CLV_CONCENTRATION_SQL),
    "customer_journey": (jobs.customer_journey, customers.CUSTOMER_JOURNEY_SQL),
    "customer_funnel": (jobs.customer_funnel, customers.CUSTOMER_FUNNEL_SQL),
    "cohort_retention": (jobs.cohort_retention, cohorts.COHORT_RETENTION_SQL),
    "cohort_retention_true_size": (jobs.cohort_retention_true_size,
                                   cohorts.COHORT_RETENTION_TRUE_SIZE_SQL),
    "cohort_revenue": (jobs.cohort_revenue, cohorts.COHORT_REVENUE_SQL),
    "cohort_six_month_retention": (jobs.cohort_six_month_retention,
                                   cohorts.COHORT_SIX_MONTH_RETENTION_SQL),
    "new_vs_returning_customers": (jobs.new_vs_returning_customers,
                                   cohorts.NEW_VS_RETURNING_CUSTOMERS_SQL),
    "monthly_sales": (jobs.monthly_sales, trends.MONTHLY_SALES_SQL),
    "monthly_sales_ranked": (jobs.monthly_sales_ranked, trends.MONTHLY_SALES_RANKED_SQL),
    "running_sales": (jobs.running_sales, trends.RUNNING_SALES_SQL),
    "moving_averages": (jobs.moving_averages, trends.MOVING_AVERAGES_SQL),
    "sales_overview": (jobs.sales_overview, trends.SALES_OVERVIEW_SQL),
    "monthly_performance": (jobs.monthly_performance, trends.MONTHLY_PERFORMANCE_SQL),
    "pending_backlog": (jobs.pending_backlog, trends.PENDING_BACKLOG_SQL),
    "quarterly_sales": (jobs.quarterly_sales, trends.QUARTERLY_SALES_SQL),
    "month_of_year_sales": (jobs.month_of_year_sales, trends.MONTH_OF_YEAR_SALES_SQL),
    "weekday_sales": (jobs.weekday_sales, trends.WEEKDAY_SALES_SQL),
    "weekly_sales": (jobs.weekly_sales, trends.WEEKLY_SALES_SQL),
    "holiday_sales": (jobs.holiday_sales, trends.HOLIDAY_SALES_SQL),
    "late_arrivals_report": (jobs.late_arrivals_report, trends.LATE_ARRIVALS_REPORT_SQL),
    "monthly_sales_as_known_at": (jobs.monthly_sales_as_known_at,
                                  trends.monthly_sales_as_known_at_sql("2026-01-01 00:00:00+00")),
    "date_dimension": (jobs.date_dimension, calendar.DATE_DIMENSION_SQL),
    "dashboard_summary": (jobs.dashboard_summary, dashboard.DASHBOARD_SUMMARY_SQL),
    "ingest_order_feed": (jobs.ingest_order_feed, feed.INGEST_ORDER_FEED_SQL),
    "feed_quarantine": (jobs.feed_quarantine, feed.FEED_QUARANTINE_SQL),
    "feed_replayed_files": (jobs.feed_replayed_files, feed.FEED_REPLAYED_FILES_SQL),
    "treemap_totals": (jobs.treemap_totals, products.TREEMAP_TOTALS_SQL),
    "customer_survival_curve": (jobs.customer_survival_curve, customers.CUSTOMER_SURVIVAL_CURVE_SQL),
    "unusual_sales_days": (jobs.unusual_sales_days, trends.UNUSUAL_SALES_DAYS_SQL),
    "rfm_segment_moves": (jobs.rfm_segment_moves, segment_moves.RFM_SEGMENT_MOVES_SQL),
    "publish_sales_catalog": (jobs.publish_sales_catalog, catalog.PUBLISH_SALES_CATALOG_SQL),
    "clean_sales_table": (jobs.clean_sales_table, clean_sales.CLEAN_SALES_SQL),
    "purged_sales_refresh": (jobs.purged_sales_refresh,
                             purged_table.purged_sales_refresh_sql("2026-01-01 00:00:00+00")),
    "monthly_sales_upsert": (jobs.monthly_sales_upsert, incremental.MONTHLY_SALES_UPSERT_SQL),
    "append_feed_to_sales": (jobs.append_feed_to_sales, incremental.APPEND_FEED_TO_SALES_SQL),
    "streaming_daily_revenue": (jobs.streaming_daily_revenue, sales_streams.DAILY_REVENUE_SQL),
    "streaming_hourly_ingest": (jobs.streaming_hourly_ingest, sales_streams.HOURLY_INGEST_SQL),
    "streaming_dashboard_summary": (jobs.streaming_dashboard_summary,
                                    dashboard.DASHBOARD_SUMMARY_SQL),
    "streaming_feed_ingest": (jobs.streaming_feed_ingest, feed.INGEST_ORDER_FEED_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    tables = data_dir(scale)
    assert_same(job(spark, tables), tables, sql)
