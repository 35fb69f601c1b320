"""Sharding through a fixed number of virtual slots.

Rows are hashed into slots once and for all. A small map says which shard
holds each slot; it is stored with a version, and rebalancing edits the map,
so only the rows of moved slots change their shard.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailscope.plans.committed import committed, next_batch
from retailscope.session import new_run_dir

SLOTS = 4096
ROW_OVERHEAD = 16


def slot_of(key: Column, text: Column, slots: int = SLOTS) -> Column:
    """The slot of a row, by its key; rows without a key go by their text."""
    return F.pmod(F.xxhash64(F.coalesce(F.xxhash64(key), F.lit(0)),
                             F.when(key.isNull(), text)), F.lit(slots)).cast("int")


def rebalance(shard_of: list[int], sizes: list[int], shards: int) -> list[int]:
    """Edit a slot map so that shards get about equal sizes, moving few slots.

    Shards above the mean give slots away until they are at it or below, and
    each slot given away goes to the shard that is then the lightest, the
    largest slots first.
    """
    loads, mean = [0] * shards, sum(sizes) / shards
    for slot, shard in enumerate(shard_of):
        if shard < shards:
            loads[shard] += sizes[slot]
    edited, given = list(shard_of), []
    for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
        shard = shard_of[slot]
        if shard >= shards:
            given.append(slot)
        elif loads[shard] > mean:
            loads[shard] -= sizes[slot]
            given.append(slot)
    lightest = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(lightest)
    for slot in given:
        load, shard = lightest[0]
        edited[slot] = shard
        heapq.heapreplace(lightest, (load + sizes[slot], shard))
    return even_out(edited, sizes, {shard: load for load, shard in lightest})


def even_out(shard_of: list[int], sizes: list[int], loads: dict[int, int]) -> list[int]:
    """Narrow the gap between the heaviest and the lightest shard, while one slot or a swap of two can.

    The best transfer is half the gap: a slot of the heaviest shard, less one
    of the lightest's or nothing.
    """
    held: dict[int, list[int]] = {shard: [] for shard in loads}
    for slot, shard in enumerate(shard_of):
        held[shard].append(slot)
    for _ in shard_of:
        heavy, light = max(loads, key=loads.get), min(loads, key=loads.get)
        gap = loads[heavy] - loads[light]
        back = sorted([(0, -1), *((sizes[s], s) for s in held[light])])
        best = None
        for slot in held[heavy]:
            at = bisect_left(back, (sizes[slot] - gap / 2, -1))
            for size, other in back[max(at - 1, 0):at + 1]:
                transfer = sizes[slot] - size
                if 0 < transfer < gap and (best is None or abs(2 * transfer - gap) < best[0]):
                    best = abs(2 * transfer - gap), slot, other, transfer
        if best is None:
            break
        _, slot, other, transfer = best
        for moved, source, target in ((slot, heavy, light), (other, light, heavy)):
            if moved >= 0:
                held[source].remove(moved)
                held[target].append(moved)
                shard_of[moved] = target
        loads[heavy] -= transfer
        loads[light] += transfer
    return shard_of


def newest_slot_map(spark: SparkSession, folder: str) -> list[int] | None:
    """The shard of each slot in the newest whole version of the map, or None before the first."""
    versions = committed(spark, folder)
    if not versions:
        return None
    return [row.shard for row in spark.read.parquet(versions[-1]).orderBy("virtual_slot").select("shard").collect()]


def write_slot_map(spark: SparkSession, folder: str, previous: list[int], shard_of: list[int],
                   sizes: list[int], rows: list[int]) -> DataFrame:
    """Store the next version of the map; older versions stay readable beside it.

    previous_shard tells where a slot's rows were, so those that move can be told from the map alone.
    """
    first, table = [0] * (max(shard_of, default=0) + 1), []
    for slot, shard in enumerate(shard_of):
        table.append((slot, shard, previous[slot], sizes[slot], rows[slot], first[shard]))
        first[shard] += rows[slot]
    path = next_batch(spark, folder)
    spark.createDataFrame(
        table, "virtual_slot int, shard int, previous_shard int, slot_bytes long, slot_rows long, first_place long",
    ).coalesce(1).write.parquet(path)
    return spark.read.parquet(path).withColumn("map_version", F.lit(int(path.rpartition("=")[2])))


def shard_rows(documents: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
               slots: int = SLOTS, folder: str | None = None) -> DataFrame:
    """Every row's size, slot, shard and place in the shard; shards get near-equal bytes.

    Returns key, size, text_crc32, virtual_slot, shard, place (gapless from 0
    in each shard) and map_version; other columns don't matter. The size is the
    text's UTF-8 bytes plus 16; a null text has none. A text of any length is one
    row, and rows with the same key share a slot. An empty table has no rows.

    A folder keeps the map: called again with it, for more rows or another
    number of shards, this edits the newest version, so most rows stay in their
    shard. Only one figure per slot reaches the driver, however many rows there are.
    """
    spark = documents.sparkSession
    folder = folder or new_run_dir(spark, "slot-map")
    before = newest_slot_map(spark, folder) or [slot % shards for slot in range(slots)]
    if len(before) != slots:
        raise ValueError(f"the map in {folder} has {len(before)} slots, not {slots}")
    body = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(
        F.col(key), (F.octet_length(body) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        slot_of(F.col(key), F.col(text), slots).alias("virtual_slot"))
    sizes, counts = [0] * slots, [0] * slots
    for slot, size, count in rows.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect():
        sizes[slot], counts[slot] = size, count
    slot_map = write_slot_map(spark, folder, before, rebalance(before, sizes, shards), sizes, counts)
    in_slot = Window.partitionBy("virtual_slot").orderBy(key, "text_crc32", "size")
    return rows.withColumn("place", F.row_number().over(in_slot) - 1).join(
        F.broadcast(slot_map), "virtual_slot",
    ).withColumn("place", F.col("place") + F.col("first_place")).select(
        key, "size", "text_crc32", "virtual_slot", "shard", "place", "map_version")
