"""Business rules as column expressions.

Each rule is a ``CASE`` chain: branches are tried in order and the first that
holds wins. A comparison with NULL never holds, so NULL inputs fall through
to the last branch unless a rule says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price band labels, cheapest first.
BAND_LOW = "Low Price (Below $50)"
BAND_MEDIUM = "Medium Price ($50 - $200)"
BAND_HIGH = "High Price ($201 - $500)"
BAND_PREMIUM = "Premium Price (Above $500)"

# RFM segment labels.
SEGMENT_VIP = "VIP Customers"
SEGMENT_LOYAL = "Loyal Customers"
SEGMENT_POTENTIAL = "Potential Loyalists"
SEGMENT_AT_RISK = "At Risk"
SEGMENT_LOST = "Lost Customers"
SEGMENT_OTHERS = "Others"

# Buyer type labels.
BUYER_DIVERSE_PREMIUM = "Diverse Premium Buyer"
BUYER_DIVERSE_VALUE = "Diverse Value Buyer"
BUYER_SPECIALIST_HIGH = "Category Specialist (High-End)"
BUYER_SPECIALIST_BUDGET = "Category Specialist (Budget)"
BUYER_OCCASIONAL = "Occasional Buyer"


def price_band(price: Column, close_gap: bool = False) -> Column:
    """Band of a unit price.

    As written, the rules leave prices strictly between 200 and 201, and NULL
    prices, in the Premium band. ``close_gap=True`` makes High start just
    above 200 and gives a NULL price a NULL band.
    """
    if close_gap:
        return (F.when(price < 50, BAND_LOW)
                .when(price.between(50, 200), BAND_MEDIUM)
                .when((price > 200) & (price <= 500), BAND_HIGH)
                .when(price > 500, BAND_PREMIUM))
    return (F.when(price < 50, BAND_LOW)
            .when(price.between(50, 200), BAND_MEDIUM)
            .when(price.between(201, 500), BAND_HIGH)
            .otherwise(BAND_PREMIUM))


def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    """Segment label from the three quintile scores (1 to 5)."""
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), SEGMENT_VIP)
            .when((r >= 3) & (f >= 3) & (m >= 3), SEGMENT_LOYAL)
            .when((r >= 3) & (f >= 1) & (m >= 2), SEGMENT_POTENTIAL)
            .when((r <= 2) & (f <= 2) & (m <= 2), SEGMENT_AT_RISK)
            .when((r == 1) & (f == 1) & (m >= 1), SEGMENT_LOST)
            .otherwise(SEGMENT_OTHERS))


def buyer_type(diversity: Column, premium_purchases: Column, avg_price: Column) -> Column:
    """Buyer type from category diversity, premium rows and mean unit price."""
    return (F.when((diversity >= 3) & (premium_purchases > 0), BUYER_DIVERSE_PREMIUM)
            .when((diversity >= 3) & (premium_purchases == 0), BUYER_DIVERSE_VALUE)
            .when((diversity < 3) & (avg_price > 200), BUYER_SPECIALIST_HIGH)
            .when((diversity < 3) & (avg_price <= 200), BUYER_SPECIALIST_BUDGET)
            .otherwise(BUYER_OCCASIONAL))
