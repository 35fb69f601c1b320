"""Reports on the twelve-row edge table, against values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from edge_rows import ROWS, edge_sales
from retailscope.operators import (
    calendar, cohorts, customers, dashboard, locations, payments, products, quality, trends)

D = Decimal
AS_OF = dt.date(2025, 5, 1)


@pytest.fixture(scope="module")
def sales(spark):
    return edge_sales(spark).cache()


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_top_products_and_order(sales):
    rows = [tuple(r) for r in products.top_products(sales).collect()]
    assert rows == [("Phone", D("1000.01")), ("Desk", D("701.00")), ("Lamp", D("650.99")),
                    ("Cable", D("340.00"))]


def test_price_bands_as_written_put_the_gap_and_nulls_in_premium(sales):
    got = {r[0]: (r[1], r[2]) for r in products.price_bands(sales).collect()}
    assert got == {
        "Premium Price (Above $500)": (D("901.01"), 4),
        "High Price ($201 - $500)": (D("701.00"), 2),
        "Medium Price ($50 - $200)": (D("700.00"), 6),
        "Low Price (Below $50)": (D("389.99"), 35),
    }
    ordered = [r[0] for r in products.price_bands(sales).collect()]
    assert ordered[0] == "Premium Price (Above $500)"


def test_price_bands_closed_gap(sales):
    got = {r[0]: (r[1], r[2]) for r in products.price_bands(sales, close_gap=True).collect()}
    assert got["High Price ($201 - $500)"] == (D("1102.00"), 4)
    assert got["Premium Price (Above $500)"] == (D("500.01"), 1)
    assert got[None] == (None, 1)


def test_payment_status_totals_skip_null_status(sales):
    assert as_dict(payments.payment_status_totals(sales), "payment_method", "status_count") == {
        "Card": 5, "Cash": 3, "Wallet": 3}


def test_top_locations_keep_ties(sales):
    got = as_dict(locations.top_locations(sales, 3), "customer_location", "ranking")
    assert got == {"North": 1, "South": 2, "East": 3, "West": 3}


def test_cohort_retention_month_boundaries(sales):
    rows = cohorts.cohort_retention(sales).collect()
    dec = [r["months_since_first_purchase"] for r in rows if r["cohort_month"] == "2024-12"]
    assert dec == [0, 1, 2, 4]
    jan = [(r["months_since_first_purchase"], r["active_customers"], r["retention_rate"])
           for r in rows if r["cohort_month"] == "2025-01"]
    assert jan == [(0, 2, 100.0), (1, 1, 50.0)]
    assert [r["cohort_month"] for r in rows][0] is None


def test_cohort_revenue_counts_rows_not_orders(sales):
    feb = [r for r in cohorts.cohort_revenue(sales).collect() if r["cohort_month"] == "2025-02"]
    assert len(feb) == 1
    assert feb[0]["number_of_orders"] == 2 and feb[0]["average_order_value"] == 250.0


def test_customer_funnel(sales):
    r = customers.customer_funnel(sales).first()
    assert tuple(r) == (6, 3, 2, 1, D("1662.00"), D("530.00"), D("500.00"))


def test_monthly_label_and_null_group(sales):
    got = as_dict(trends.monthly_sales_ranked(sales), "month", "total_sales")
    assert len(got) == 5 and got["-"] is None and got["2025-01"] == D("1001.00")


def test_running_total_and_moving_average_rows(sales):
    run = trends.running_sales(sales).collect()
    assert len(run) == 6 and run[-1]["rolling_total"] == D("2692.00")
    moving = trends.moving_averages(sales).collect()
    assert len(moving) == 7 and moving[0]["order_date"] is None
    assert moving[0]["seven_day_moving_avg"] is None
    assert moving[1]["seven_day_moving_avg"] == pytest.approx(49.99)


def test_sales_overview_growth_skips_gaps(sales):
    rows = {(r["year"], r["month"]): r for r in trends.sales_overview(sales).collect()}
    jan = rows[(2025, 1)]
    assert jan["ytd_sales"] == D("1001.00") and jan["previous_month_sales"] == D("49.99")
    apr = rows[(2025, 4)]
    assert apr["previous_month_sales"] == D("1231.01")
    assert apr["mom_growth_percentage"] == pytest.approx(-66.6944, abs=1e-3)
    assert apr["month_name"] == "April"


def test_dashboard_summary(sales):
    r = dashboard.dashboard_summary(sales, "Edge").first()
    assert r["dashboard_title"] == "Edge"
    assert r["last_update"] == "Data last updated: 2025-04-10"
    assert (r["total_orders"], r["total_customers"], r["total_revenue"]) == (11, 5, D("2692.00"))
    assert r["completion_rate"] == pytest.approx(61.738, abs=1e-3)
    assert r["average_order_value"] == pytest.approx(2692.0 / 11)


def test_rfm_scores_and_segments(sales):
    got = {r["customer_name"]: (r["recency"], r["rfm_combined"], r["customer_segment"])
           for r in customers.rfm_segments(sales, as_of=AS_OF).collect()}
    assert got == {
        "C1": (21, "211", "At Risk"),
        "C2": (89, "411", "Others"),
        "C3": (116, "532", "Potential Loyalists"),
        "C4": (76, "343", "Loyal Customers"),
        "C5": (None, "155", "Others"),
        None: (21, "124", "Others"),
    }


def test_rfm_best_high_turns_scores_round(sales):
    low = {r["customer_name"]: r for r in customers.rfm_segments(sales, as_of=AS_OF).collect()}
    high = {r["customer_name"]: r
            for r in customers.rfm_segments(sales, as_of=AS_OF, best_is_high=True).collect()}
    for name, r in low.items():
        assert high[name]["r_score"] == 6 - r["r_score"]
        assert high[name]["m_score"] == 6 - r["m_score"]


def test_rfm_segment_share_sums_to_100(sales):
    rows = customers.rfm_segment_share(sales, as_of=AS_OF).collect()
    assert sum(r["customer_count"] for r in rows) == 6
    assert sum(r["percentage"] for r in rows) == pytest.approx(100.0)


def test_buyer_types_cover_all_five(sales):
    got = as_dict(customers.buyer_segments(sales), "customer_name", "purchase_segment")
    assert got == {
        "C1": "Diverse Premium Buyer", "C2": "Diverse Value Buyer",
        "C3": "Category Specialist (High-End)", "C4": "Category Specialist (Budget)",
        "C5": "Occasional Buyer", None: "Category Specialist (Budget)",
    }
    c4 = [r for r in customers.buyer_segments(sales).collect() if r["customer_name"] == "C4"][0]
    assert c4["price_variety"] == pytest.approx(63.6396, abs=1e-4)
    c3 = [r for r in customers.buyer_segments(sales).collect() if r["customer_name"] == "C3"][0]
    assert c3["price_variety"] is None


def test_lifetime_value_jumps(sales):
    got = as_dict(customers.customer_lifetime_value(sales), "customer_name", "projected_3_year_clv")
    assert got["C1"] == pytest.approx(11497.5)
    assert got["C2"] == pytest.approx(692040.0)
    assert got["C3"] == pytest.approx(1500.0) and got["C4"] == pytest.approx(1500.0)
    assert got["C5"] is None and got[None] == pytest.approx(30.0)


def test_duplicate_variants(spark):
    dup = ROWS + [ROWS[8]]
    s = edge_sales(spark, dup)
    assert quality.duplicate_rows(s).count() == 1
    assert quality.duplicate_rows(s).first()["row_num"] == 2
    assert quality.purge_duplicated_orders(s).count() == 10
    assert quality.drop_duplicate_rows(s).count() == 12
    no_id = ROWS + [(None,) + ROWS[0][1:]] * 2
    s = edge_sales(spark, no_id)
    assert quality.duplicate_rows(s).count() == 1
    assert quality.purge_duplicated_orders(s).count() == 14
    assert quality.drop_duplicate_rows(s).count() == 13


def test_many_copies_are_numbered_across_chunks(spark):
    s = edge_sales(spark, [ROWS[0]] * 25)
    nums = sorted(r["row_num"] for r in quality.duplicate_rows(s, chunk_rows=4).collect())
    assert nums == list(range(2, 26))


def test_zero_revenue_gives_null_ratios(spark):
    zero = [r[:6] + (D("0.00") if r[6] is not None else None,) + r[7:] for r in ROWS]
    s = edge_sales(spark, zero)
    assert dashboard.dashboard_summary(s).first()["completion_rate"] is None
    growth = [r["mom_growth_percentage"] for r in trends.sales_overview(s).collect()]
    assert all(g is None for g in growth)


def test_empty_input(spark):
    s = edge_sales(spark, [])
    assert products.price_range(s).count() == 1
    assert customers.customer_funnel(s).count() == 1
    assert dashboard.dashboard_summary(s).count() == 1
    assert quality.validate_sales(s).first()["row_count"] == 0
    assert products.top_products(s).count() == 0
    assert trends.monthly_sales(s).count() == 0


def test_validate_sales_counts_nulls_and_range(sales):
    r = quality.validate_sales(sales).first()
    assert r["row_count"] == 12 and r["null_order_date"] == 1 and r["null_price"] == 1
    assert r["null_customer_name"] == 1 and r["dates_out_of_range"] == 1


def test_category_month_pivot_has_all_months(sales):
    df = products.category_month_pivot(sales, 2025)
    assert df.columns[1:] == ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep",
                              "oct", "nov", "dec"]
    tech = [r for r in df.collect() if r["category"] == "Tech"][0]
    assert tech["jan"] == D("500.00") and tech["feb"] == D("830.01") and tech["mar"] is None


def test_date_dimension_defaults(spark):
    cal = calendar.date_dimension(spark)
    rows = {r["full_date"]: r for r in cal.collect()}
    assert len(rows) == 365
    assert sum(r["is_weekend"] for r in rows.values()) == 104
    assert sum(r["is_holiday"] for r in rows.values()) == 2
    first = rows[dt.date(2025, 1, 1)]
    assert (first["date_key"], first["day_of_week"], first["day_name"], first["week_of_year"],
            first["quarter_name"], first["is_holiday"]) == (20250101, 4, "Wednesday", 1, "Q1", True)
    sunday = rows[dt.date(2025, 1, 5)]
    assert (sunday["day_of_week"], sunday["week_of_year"], sunday["is_weekend"]) == (1, 2, True)
    assert rows[dt.date(2025, 12, 31)]["week_of_year"] == 53
    y2000 = calendar.date_dimension(spark, dt.date(2000, 12, 31), dt.date(2000, 12, 31), ())
    assert y2000.first()["week_of_year"] == 54
    assert calendar.date_dimension(spark, dt.date(2025, 2, 1), dt.date(2025, 1, 1)).count() == 0


def test_week_number_matches_day_by_day_count(spark):
    cal = calendar.date_dimension(spark, dt.date(1995, 1, 1), dt.date(2030, 12, 31), ())
    got = {r["full_date"]: r["week_of_year"] for r in cal.select("full_date", "week_of_year").collect()}
    day, week = dt.date(1995, 1, 1), 1
    while day <= dt.date(2030, 12, 31):
        if day.month == 1 and day.day == 1:
            week = 1
        elif day.isoweekday() == 7:
            week += 1
        assert got[day] == week, day
        day += dt.timedelta(days=1)


def test_cross_category_pairs_matches_brute_force(sales):
    got = {(r[0], r[1]): r[2] for r in products.cross_category_pairs(sales).collect()}
    assert got == {("Home", "Tech"): 1}
    share = products.cross_category_pairs(sales).first()["share_of_orders"]
    assert share == pytest.approx(100.0 / 11)


def test_status_and_payment_shares(sales):
    shares = as_dict(payments.status_share(sales), "status", "percentage")
    assert sum(shares.values()) == pytest.approx(100.0)
    pay = {r["payment_method"]: r for r in payments.payment_share(sales).collect()}
    assert pay["Cash"]["completion_percentage"] == 0.0
    assert pay["Card"]["completed_count"] == 5


def test_revenue_breakdowns_sum_to_total(sales):
    total = sales.agg(F.sum("total_sales")).first()[0]
    for df in (products.price_bands(sales), products.category_revenue(sales),
               trends.monthly_sales(sales)):
        assert sum(r["total_sales"] or 0 for r in df.collect()) == total
