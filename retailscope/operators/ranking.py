"""Global positions and equal-count tiles without a single-partition window.

``F.ntile`` and ``F.row_number`` over a window with no partitioning move
every row to one task. Here Spark range-partitions the rows on the ordering
and sorts each partition; a row's place in its partition plus the rows of all
partitions before it, from a table of one row per partition, is its global
position. The result equals a global ``row_number`` over the same total
order, so tiles derived from it equal ``F.ntile``.

Orderings are lists of ``(column, descending, nulls_first)``. The last
column must make the order total (the group key), so positions are
deterministic; ties in the metric are broken by that key ascending.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.session import stable

# Rows per range partition, which bounds a task's sort.
DEFAULT_BUCKET_ROWS = 250_000
# monotonically_increasing_id holds the partition above this bit, the row's place below it.
PLACE_BITS = 33
# Sample size for approximate tiles: the rank error of a sampled boundary is
# about 0.5 / sqrt(size) of the rows, 0.0022 at 50,000.
APPROX_SAMPLE_ROWS = 50_000


@dataclass(frozen=True)
class Ordering:
    """A total order over rows: ``(column, descending, nulls_first)`` terms."""

    terms: tuple[tuple[str, bool, bool], ...]

    def components(self, df: DataFrame) -> list[Column]:
        """Non-NULL ascending columns whose lexicographic order is this order."""
        types = dict((f.name, f.dataType) for f in df.schema.fields)
        out: list[Column] = []
        for name, descending, nulls_first in self.terms:
            c = F.col(name)
            out.append(F.when(c.isNull(), 0 if nulls_first else 1)
                       .otherwise(1 if nulls_first else 0))
            dtype = types[name]
            if isinstance(dtype, T.StringType):
                if descending:
                    raise ValueError("descending string terms are not supported")
                out.append(F.coalesce(c, F.lit("")))
            else:
                value = -c if descending else c
                out.append(F.coalesce(value, F.lit(0).cast(dtype)))
        return out

    def sort_columns(self) -> list[Column]:
        cols = []
        for name, descending, nulls_first in self.terms:
            c = F.col(name)
            if descending:
                cols.append(c.desc_nulls_first() if nulls_first else c.desc_nulls_last())
            else:
                cols.append(c.asc_nulls_first() if nulls_first else c.asc_nulls_last())
        return cols


def _key_at_most(components: list[Column], bound: tuple) -> Column:
    """``components <= bound`` in lexicographic order."""
    expr = components[-1] <= F.lit(bound[-1])
    for comp, value in zip(reversed(components[:-1]), reversed(bound[:-1])):
        expr = (comp < F.lit(value)) | ((comp == F.lit(value)) & expr)
    return expr


def _sample_keys(df: DataFrame, orderings: dict[str, Ordering], n: int,
                 rows: int, seed: int = 17) -> dict[str, list[tuple]]:
    """Sorted sampled key tuples per ordering (at most about ``rows`` rows)."""
    fraction = min(1.0, rows / max(n, 1))
    cols = []
    widths = {}
    for name, ordering in orderings.items():
        comps = ordering.components(df)
        widths[name] = len(comps)
        cols += comps
    sampled = df if fraction >= 1.0 else df.sample(fraction=fraction, seed=seed)
    rows_back = sampled.select(*cols).collect()
    keys: dict[str, list[tuple]] = {}
    start = 0
    for name in orderings:
        w = widths[name]
        keys[name] = sorted(tuple(r[start:start + w]) for r in rows_back)
        start += w
    return keys


def with_global_positions(df: DataFrame, orderings: dict[str, Ordering],
                          bucket_rows: int = DEFAULT_BUCKET_ROWS) -> tuple[DataFrame, int]:
    """Add, for each named ordering, the row's 1-based position in that order.

    ``df`` is evaluated more than once, so pass a checkpointed or otherwise
    stable input. Returns the frame and the row count.
    """
    n = df.count()
    ranges = max(1, math.ceil(n / bucket_rows))
    out = df
    for name, ordering in orderings.items():
        order = ordering.sort_columns()
        place = F.monotonically_increasing_id()
        out = out.repartitionByRange(ranges, *order).sortWithinPartitions(*order).withColumn("_place", place)
        if ranges > 1:
            # Range limits come from a sample; the checkpoint fixes them for both uses below.
            out = stable(out)
        out = out.withColumn("_range", F.shiftright("_place", PLACE_BITS))
        in_range = F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) + 1
        if ranges > 1:
            before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            offsets = out.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select(
                "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
            out = out.join(F.broadcast(offsets), "_range").withColumn(name, F.col("_before") + in_range).drop("_before")
        else:
            out = out.withColumn(name, in_range)
        out = out.drop("_range", "_place")
    return out, n


def tile_of(position: Column, n: int, tiles: int) -> Column:
    """Equal-count tile (1..tiles) of a 1-based position among ``n`` rows.

    Tile sizes differ by at most one and earlier tiles are the larger, as
    with ``F.ntile``.
    """
    base, extra = divmod(n, tiles)
    big = extra * (base + 1)
    first = F.floor((position - 1) / (base + 1)) + 1
    if base == 0:
        return first.cast("int")
    rest = F.floor((position - 1 - big) / base) + extra + 1
    return F.when(position <= big, first).otherwise(rest).cast("int")


def tile_in_group(position: Column, n: Column, tiles: int) -> Column:
    """``tile_of`` where the number of rows is a column, as for positions within groups."""
    base, extra = F.floor(n / tiles), n % tiles
    big = extra * (base + 1)
    rest = F.floor((position - 1 - big) / F.greatest(base, F.lit(1))) + extra + 1
    return F.when(position <= big, F.floor((position - 1) / (base + 1)) + 1).otherwise(rest).cast("int")


def exact_tiles(df: DataFrame, orderings: dict[str, Ordering], tiles: int = 5,
                bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add one tile column per ordering, equal to ``F.ntile(tiles)`` over it."""
    ranked, n = with_global_positions(df, orderings, bucket_rows)
    for name in orderings:
        ranked = ranked.withColumn(name, tile_of(F.col(name), n, tiles))
    return ranked


def tile_boundaries(sorted_keys: list[tuple], n: int, tiles: int) -> list[tuple]:
    """Keys closing each tile but the last, read off a sorted sample."""
    if not sorted_keys:
        return []
    s = len(sorted_keys)
    base, extra = divmod(n, tiles)
    bounds, closed = [], 0
    for t in range(tiles - 1):
        closed += base + (1 if t < extra else 0)
        if closed == 0:
            continue
        idx = min(s - 1, max(0, math.ceil(closed * s / n) - 1))
        bounds.append(sorted_keys[idx])
    return bounds


def approx_tiles(df: DataFrame, orderings: dict[str, Ordering], tiles: int = 5,
                 sample_rows: int = APPROX_SAMPLE_ROWS, seed: int = 29) -> DataFrame:
    """Tiles from sampled boundaries: one sample job, no shuffle of ``df``.

    A row's tile may differ from the exact one only near a tile boundary
    (within about 0.01 of the rows for the default sample); tiles never
    decrease along the ordering. With fewer rows than the sample size the
    whole input is used and the tiles are exact.
    """
    n = df.count()
    keys = _sample_keys(df, orderings, n, sample_rows, seed)
    out = df
    for name, ordering in orderings.items():
        comps = ordering.components(df)
        bounds = tile_boundaries(keys[name], n, tiles)
        tile = F.lit(1)
        for b in bounds:
            tile = tile + F.when(_key_at_most(comps, b), 0).otherwise(1)
        out = out.withColumn(name, tile.cast("int"))
    return out
