"""Data-quality, basket, backlog and new-customer reports on small hand-built tables.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from edge_rows import ROWS, edge_sales
from retailscope.operators import cohorts, products, quality, trends
from retailscope.sources.sales import ORDER_LINES_SCHEMA

D = Decimal
UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def sales(spark):
    return edge_sales(spark).cache()


def line(order_id, product, price, quantity, total, category="Home", customer="C1"):
    return (order_id, dt.date(2025, 3, 1), product, category, price, quantity, total,
            customer, "North", "Card", "Completed")


def test_product_name_variants_group_case_and_space(spark):
    rows = [line("A", "Lamp", D("1.00"), 1, D("1.00")),
            line("B", "Lamp", D("1.00"), 1, D("1.00")),
            line("C", "Lamp ", D("1.00"), 1, D("1.00")),
            line("D", "LAMP", D("1.00"), 1, D("1.00")),
            line("E", "Desk", D("1.00"), 1, D("1.00")),
            line("F", None, D("1.00"), 1, D("1.00"))]
    got = [tuple(r) for r in quality.product_name_variants(edge_sales(spark, rows)).collect()]
    assert got == [("lamp", 3, ["LAMP", "Lamp", "Lamp "], 4)]


def test_line_total_mismatches_check_only_complete_lines(spark):
    rows = [line("A", "Desk", D("50.00"), 2, D("95.00")),
            line("B", "Desk", D("50.00"), 2, D("100.00")),
            line("C", "Desk", D("10.00"), 1, D("12.50")),
            line("D", "Desk", None, 2, D("100.00")),
            line("E", "Desk", D("50.00"), 2, None),
            line("F", "Pen", D("1.00"), 1, D("1.00"), category="Office"),
            line("G", "Pen", D("1.00"), None, D("1.00"), category=None)]
    got = {r[0]: tuple(r[1:]) for r in
           quality.line_total_mismatches(edge_sales(spark, rows)).collect()}
    assert got["Home"][:3] == (3, 2, D("-2.50"))
    assert got["Home"][3] == pytest.approx(200.0 / 3)
    assert got["Office"] == (1, 0, None, 0.0)
    assert got[None] == (0, 0, None, None)


def test_basket_sizes_leave_out_rows_without_order(spark, sales):
    rows = ROWS + [(None, dt.date(2025, 2, 1), "Pen", "Office", D("1.00"), 1, D("1.00"),
                    "C1", "North", "Card", "Completed")]
    got = [tuple(r) for r in products.basket_size_distribution(edge_sales(spark, rows)).collect()]
    assert [g[:3] for g in got] == [(1, 10, D("2192.00")), (2, 1, D("500.00"))]
    assert got[0][3] == pytest.approx(2192.0 / 9)
    assert got[1][3] == pytest.approx(500.0)
    assert got[0][4] == pytest.approx(1000.0 / 11)
    assert got[1][4] == pytest.approx(100.0 / 11)


def test_pending_backlog_per_month(sales):
    got = {r["month"]: tuple(r)[1:] for r in trends.pending_backlog(sales).collect()}
    assert list(got) == ["2024-12", "2025-01", "2025-02", "2025-04"]
    assert got["2024-12"] == (0, 0, D("0.00"), D("49.99"), 0.0)
    assert got["2025-01"][:4] == (0, 0, D("0.00"), D("1001.00"))
    assert got["2025-02"][:4] == (3, 2, D("530.00"), D("1231.01"))
    assert got["2025-02"][4] == pytest.approx(53000.0 / 1231.01)


def test_new_and_returning_customers(sales):
    got = {r["month"]: tuple(r)[1:] for r in cohorts.new_vs_returning_customers(sales).collect()}
    assert list(got) == ["2024-12", "2025-01", "2025-02", "2025-04"]
    assert got["2024-12"] == (1, 0, D("49.99"), None, 0.0)
    assert got["2025-01"][:4] == (2, 1, D("901.00"), D("100.00"))
    assert got["2025-01"][4] == pytest.approx(100.0 / 3)
    assert got["2025-02"][:4] == (1, 2, D("500.00"), D("731.01"))
    assert got["2025-04"] == (0, 1, None, D("400.00"), 100.0)


def test_redelivered_rows_match_null_keys_and_skip_same_time_copies(spark):
    t0 = dt.datetime(2025, 3, 1, 8, 0, tzinfo=UTC)
    r1 = line("A", "Desk", D("5.00"), 1, D("5.00"))
    r2 = line("B", "Desk", D("5.00"), 1, D("5.00"), category=None)
    r3 = line("C", "Desk", D("5.00"), 1, D("5.00"))
    rows = [r1 + (t0,), r1 + (t0,), r1 + (t0 + dt.timedelta(days=3, hours=1),),
            r2 + (t0,), r2 + (t0 + dt.timedelta(days=1),), r2 + (t0 + dt.timedelta(days=2),),
            r3 + (t0,), r3 + (t0,)]
    loaded = spark.createDataFrame(rows, ORDER_LINES_SCHEMA)
    got = sorted((r["order_id"], r["loaded_at"], r["copies"], r["load_times"],
                  r["total_copies"], r["delay_days"])
                 for r in quality.redelivered_rows(loaded).collect())
    by_order = {r[0]: r for r in got}
    assert [g[0] for g in got] == ["A", "B", "B"]
    assert by_order["A"][2:] == (1, 2, 3, 3)
    assert [(g[2], g[3], g[4], g[5]) for g in got if g[0] == "B"] == [(1, 3, 3, 1), (1, 3, 3, 2)]
