"""A twelve-row sales table that touches every rule edge.

The rows are made up for the tests: band edges (49.99, 50.00, 200.00,
200.50, 201.00, 500.00, 500.01), a month boundary (31 January to 1
February), a two-line order, a revenue tie, an undated row with NULL price
and status, and a row with no customer.
"""

import datetime as dt
from decimal import Decimal

from retailscope.sources.sales import SALES_SCHEMA

D = Decimal

ROWS = [
    ("O01", dt.date(2024, 12, 31), "Lamp", "Home", D("49.99"), 1, D("49.99"), "C1", "North", "Card", "Completed"),
    ("O02", dt.date(2025, 1, 31), "Desk", "Office", D("50.00"), 2, D("100.00"), "C1", "North", "Card", "Completed"),
    ("O03", dt.date(2025, 2, 1), "Phone", "Tech", D("500.01"), 1, D("500.01"), "C1", "North", "Wallet", "Completed"),
    ("O04", dt.date(2025, 4, 10), "Desk", "Office", D("200.00"), 2, D("400.00"), "C1", "North", "Card", "Completed"),
    ("O05", dt.date(2025, 1, 31), "Lamp", "Home", D("200.50"), 2, D("401.00"), "C2", "South", "Card", "Completed"),
    ("O06", dt.date(2025, 2, 1), "Desk", "Office", D("201.00"), 1, D("201.00"), "C2", "South", "Wallet", "Completed"),
    ("O07", dt.date(2025, 2, 1), "Cable", "Tech", D("10.00"), 3, D("30.00"), "C2", "South", "Cash", "Pending"),
    ("O08", dt.date(2025, 1, 5), "Phone", "Tech", D("500.00"), 1, D("500.00"), "C3", "East", "Wallet", "Cancelled"),
    ("O09", dt.date(2025, 2, 14), "Cable", "Tech", D("10.00"), 30, D("300.00"), "C4", "West", "Cash", "Pending"),
    ("O09", dt.date(2025, 2, 14), "Lamp", "Home", D("100.00"), 2, D("200.00"), "C4", "West", "Cash", "Pending"),
    ("O10", None, "Lamp", "Home", None, 1, None, "C5", "Centre", "Cash", None),
    ("O11", dt.date(2025, 4, 10), "Cable", "Tech", D("10.00"), 1, D("10.00"), None, "Centre", "Card", "Completed"),
]


def edge_sales(spark, rows=None):
    return spark.createDataFrame(ROWS if rows is None else rows, SALES_SCHEMA)
