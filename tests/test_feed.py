"""Feed parsing rules, replay handling and quarantine, on made-up lines."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from oracle import data_dir
from retailscope import jobs
from retailscope.sources import feed

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 9, 3, 8, 0, tzinfo=UTC)
T1 = T0 + dt.timedelta(hours=5)

GOOD = ["SO-1", "2025-09-01", "Lamp", "Home", "10.00", "2", "20.00", "Ann", "Oslo",
        "Credit Card", "Completed"]


def line(row_id, name, no, received, **changes):
    values = list(GOOD)
    for key, value in changes.items():
        values[feed.SALES_COLUMNS.index(key)] = value
    return (row_id, name, no, received, *values)


@pytest.fixture(scope="module")
def lines(spark):
    # Made-up delivered lines: one file replayed later, and every field dirty in turn.
    rows = [
        line(1, "a.csv", 2, T0),
        line(2, "a.csv", 3, T0, order_id=" so-2 ", order_date="09/02/2025", price="$1,234.50",
             total_sales="$2,469.00", quantity="2.0", status=" canceled", payment_method="DEBIT CARD"),
        line(3, "a.csv", 4, T0, order_date="03.09.2025", payment_method="Crypto"),
        line(4, "a.csv", 5, T0, order_date="2025-02-30"),
        line(5, "a.csv", 6, T0, price="1O.00"),
        line(6, "a.csv", 7, T0, quantity="two"),
        line(7, "a.csv", 8, T0, total_sales="-20.00"),
        line(8, "a.csv", 9, T0, status="Shipped"),
        line(9, "a.csv", 10, T0, order_id="   "),
        line(10, "a.csv", 11, T0, quantity="0"),
        line(11, "a.csv", 12, T0, price="12.345"),
        line(12, "a.csv", 13, T0, order_date="TBD", price="n/a"),
        line(13, "a.csv", 14, T0, quantity="1e3"),
        line(14, "b.csv", 2, T0, product="  ", customer_name=" Bo  "),
        line(21, "a.csv", 2, T1),
        line(22, "a.csv", 3, T1),
    ]
    return spark.createDataFrame(rows, feed.FEED_SCHEMA).cache()


def test_valid_lines_are_typed_and_normalised(lines):
    got = {(r["file_name"], r["line_no"]): r for r in feed.ingest_order_feed(lines).collect()}
    assert set(got) == {("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("b.csv", 2)}
    r = got[("a.csv", 3)]
    assert r["order_id"] == "SO-2" and r["order_date"] == dt.date(2025, 9, 2)
    assert r["price"] == Decimal("1234.50") and r["total_sales"] == Decimal("2469.00")
    assert r["quantity"] == 2 and r["status"] == "Cancelled" and r["payment_method"] == "Debit Card"
    assert got[("a.csv", 4)]["order_date"] == dt.date(2025, 9, 3)
    assert got[("a.csv", 4)]["payment_method"] == "Crypto"
    assert got[("b.csv", 2)]["product"] is None and got[("b.csv", 2)]["customer_name"] == "Bo"


def test_replays_keep_the_earliest_delivery(lines):
    got = {(r["file_name"], r["line_no"]): r["received_at"]
           for r in feed.ingest_order_feed(lines).collect()}
    assert got[("a.csv", 2)].replace(tzinfo=None) == T0.replace(tzinfo=None)


def test_quarantine_reports_first_failing_field(lines):
    got = {r["line_no"]: (r["reason"], r["raw_value"])
           for r in feed.feed_quarantine(lines).collect() if r["file_name"] == "a.csv"}
    assert got == {
        5: ("order_date", "2025-02-30"), 6: ("price", "1O.00"), 7: ("quantity", "two"),
        8: ("total_sales", "-20.00"), 9: ("status", "Shipped"), 10: ("order_id", "   "),
        11: ("quantity", "0"), 12: ("price", "12.345"), 13: ("order_date", "TBD"),
        14: ("quantity", "1e3"),
    }


def test_every_counted_line_lands_once(lines):
    valid = feed.ingest_order_feed(lines).select("file_name", "line_no")
    bad = feed.feed_quarantine(lines).select("file_name", "line_no")
    both = valid.unionByName(bad)
    assert both.count() == both.distinct().count() == 14


def test_replayed_files(lines):
    rows = feed.feed_replayed_files(lines).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["file_name"], r["deliveries"], r["lines"], r["replayed_rows"]) == ("a.csv", 2, 13, 2)


def test_feed_load_writes_every_line_once(spark):
    tables = data_dir("sf0.001")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/feed"
    typed = jobs.ingest_order_feed(spark, tables, output_dir=path)
    keys = typed.select("file_name", "line_no").union(
        spark.read.parquet(f"{path}/quarantine").select("file_name", "line_no"))
    delivered = jobs.order_feed(spark, tables).select("file_name", "line_no").distinct()
    assert sorted(keys.collect()) == sorted(delivered.collect())
