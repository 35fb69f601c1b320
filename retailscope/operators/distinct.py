"""Distinct orders and customers at several levels of the sales table, counted in one pass.

Each order or customer is reduced to one row with the months, products and
places that it occurs in. These are few for any of them, so even an id that a
large share of all rows has in common stays small. Only the finished counts are
grouped by level, so the ids cross the network once for all levels.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The columns that name a group of each level; month is the first day of the month.
LEVELS = {
    "total": [],
    "month": ["month"],
    "category": ["category"],
    "product": ["category", "product"],
    "location": ["customer_location"],
}
KEYS = {"month": "date", "category": "string", "product": "string", "customer_location": "string"}


def distinct_counts(sales: DataFrame, column: str, levels: list[str]) -> DataFrame:
    """Distinct non-NULL values of column in each group of the given levels: level, keys and n."""
    inside = lambda level, other: set(LEVELS[level]) < set(LEVELS[other])
    finest = [level for level in levels if LEVELS[level] and not any(inside(level, other) for other in levels)]
    rows = sales.where(F.col(column).isNotNull()).withColumn("month", F.trunc("order_date", "month"))
    if column == "order_id":
        # An order has few lines: combined before the shuffle, they would take more room, not less.
        rows = rows.select(column, *{key: None for level in finest for key in LEVELS[level]}).repartition(column)
    sets = [F.collect_set(F.struct(*LEVELS[level])).alias(f"in_{level}") for level in finest]
    values = rows.groupBy(column).agg(*sets) if sets else rows.select(column).distinct()

    def group(level: str, keys: Column | None = None) -> Column:
        return F.struct(F.lit(level).alias("level"), *(
            (keys[key] if key in LEVELS[level] else F.lit(None)).cast(kind).alias(key) for key, kind in KEYS.items()))

    def groups(level: str) -> Column:
        if not LEVELS[level]:
            return F.array(group(level))
        source = next(other for other in finest if level == other or inside(level, other))
        return F.array_distinct(F.transform(f"in_{source}", lambda keys: group(level, keys)))

    return (values.select(F.inline(F.concat(*map(groups, levels))))
            .groupBy("level", *KEYS).agg(F.count(F.lit(1)).alias("n")))


def with_distinct(groups: DataFrame, sales: DataFrame, level: str, name: str, column: str,
                  counts: dict[str, DataFrame] | None = None) -> DataFrame:
    """Add to each group of a level how many distinct values of column it has in sales.

    ``counts`` may hold the finished ``distinct_counts`` of the column, for reports that share them.
    """
    counted = counts[column] if counts else distinct_counts(sales, column, [level])
    found = counted.where(F.col("level") == level).select(
        *(F.col(key).alias(f"of_{key}") for key in LEVELS[level]), F.col("n").alias(name))
    same = reduce(and_, (F.col(key).eqNullSafe(F.col(f"of_{key}")) for key in LEVELS[level]), F.lit(True))
    return groups.join(found, same, "left").drop(*(f"of_{key}" for key in LEVELS[level])).withColumn(
        name, F.coalesce(name, F.lit(0).cast("long")))
