"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

A text is its set of 2-word shingles. Equal sets are one node. Nodes that
agree on a band of MinHash values are candidates; an odd sketch, a bitmap of
the parity of hashed MinHash samples, rejects most false ones by a population
count; the rest are confirmed on their full sets. Within a bucket all nodes are
first compared with its most central one. Nodes of a bucket that are then still in
different components are compared only where they share one of their rarest
shingles, as similar sets must, and enough is left of both behind it. So neither a large group of copies nor texts
around a common passage meet pair by pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructField, StructType

from retailscope.llm.components import connected_components
from retailscope.llm.storage import stored
from retailscope.llm.words import in_slices, slices, split_words

#: At the similarity 0.8, 32 bands of 5 values miss a pair once in 300,000 times.
BANDS, ROWS = 32, 5

#: MinHash samples, of which the bands take the first, and the bits that all are folded into.
SAMPLES = 512
SKETCH_BITS = 1024
SHINGLES_AT_ONCE = 4096

#: Text worked on at once. Sketching takes memory for each text too, as much as for 1 KB of it.
AT_ONCE = {"limit": 512 << 10, "per_text": 1 << 10}

RANDOM = np.random.default_rng(2)
FACTORS = RANDOM.integers(0, 2**32, SAMPLES, np.uint32) | np.uint32(1)
ROW_FACTORS = RANDOM.integers(0, 2**64, (BANDS, ROWS), np.uint64) | np.uint64(1)
SAMPLE_KEYS = RANDOM.integers(0, 2**64, SAMPLES, np.uint64)
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD)]

SKETCH = StructType([
    StructField("n_shingles", LongType()), StructField("node", LongType()),
    StructField("bands", ArrayType(LongType())), StructField("odd", ArrayType(LongType()))])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(33))) * ODD[2]
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct 2-word shingles; a single word is its own shingle."""
    words = split_words(texts, lower=True)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words.distinct.to_pylist()], np.uint64)[words.codes]
    pairs = mixed(hashes[:-1] * ODD[0] + mixed(hashes[1:]) * ODD[1])
    return [np.unique(pairs[a:b - 1]) if b - a > 1 else mixed(hashes[a:b]) for a, b in pairwise(words.bounds)]


def each_shingle_set(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shingle sets of any number of texts, a run of them at a time."""
    for run in slices(texts, **AT_ONCE):
        yield from shingle_sets(run)


def sketch(texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts)
    lowest = np.full((len(sets), SAMPLES), 2**32 - 1, np.uint32)
    for row, shingles in zip(lowest, sets):
        for at in range(0, len(shingles), SHINGLES_AT_ONCE):
            part = shingles[at:at + SHINGLES_AT_ONCE].astype(np.uint32)
            np.minimum(row, (FACTORS[:, None] * part).min(axis=1), out=row)
    wide = lowest.astype(np.uint64)
    bands = mixed((wide[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS) * ROW_FACTORS).sum(axis=2, dtype=np.uint64) + ROW_FACTORS[:, 0])
    places = mixed(wide * ODD[0] + SAMPLE_KEYS) >> np.uint64(64 - int(math.log2(SKETCH_BITS)))
    counts = np.bincount((places.astype(np.int64) + np.arange(len(sets))[:, None] * SKETCH_BITS).ravel(),
                         minlength=len(sets) * SKETCH_BITS)
    odd = np.packbits((counts & 1).astype(bool)).view(np.int64)
    sizes = np.array([len(s) for s in sets], np.int64)
    nodes = np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
    lists = lambda values, width: pa.ListArray.from_arrays(
        pa.array(np.arange(len(sets) + 1, dtype=np.int32) * width), pa.array(values))
    return pa.StructArray.from_arrays(
        [pa.array(sizes), pa.array(nodes, mask=sizes == 0), lists(bands.ravel().view(np.int64), BANDS),
         lists(odd, SKETCH_BITS // 64)], ["n_shingles", "node", "bands", "odd"])


@F.arrow_udf(SKETCH)
def sketches(texts: pa.Array) -> pa.Array:
    """Size, identity, band hashes and odd sketch of each text's shingle set."""
    return in_slices(sketch, texts, **AT_ONCE)


@F.arrow_udf(ArrayType(LongType()))
def shingles(texts: pa.Array) -> pa.Array:
    """The shingle set of each text, as hashes."""
    sets = list(each_shingle_set(texts))
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *map(len, sets)]).astype(np.int32)),
        pa.array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)))


def pairs_with_rare_shingles(nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes of different parts that may be similar enough; none is missed.

    With all shingles in one order, the rarest first, sets that share a given
    part of their union have their first common one near the front of both. No
    shingle before it is common, so what is left from there on, in either set,
    must hold the whole overlap that their sizes ask for.
    """
    sets = stored(nodes.select("node", "part", F.explode(shingles("text")).alias("shingle")), "open-shingles")
    # Shingles of a single part can't be common to a pair: they come before all others and are only counted.
    counts = sets.groupBy("shingle").agg(
        F.count("*").alias("count"), F.min("part").alias("least"), F.max("part").alias("most")).where(
        "least < most").select("shingle", "count")
    sizes = sets.groupBy("node").agg(F.count("*").alias("size"))
    listed = sets.join(counts, "shingle").groupBy("node", "part").agg(
        F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("common")).join(sizes, "node")
    wanted = F.floor(F.col("size") * (100 - percent) / 100) + 1 - (F.col("size") - F.size("common"))
    rare = stored(listed.where(wanted > 0).select(
        "node", "part", "size", F.size("common").alias("n"),
        F.posexplode(F.slice("common", F.lit(1), wanted.cast("int"))).alias("at", "c")).select(
        "node", "part", "size", "c.shingle", (F.col("n") - F.col("at")).alias("left")), "rare-shingles")

    def enough(left: Column, size_a: str, size_b: str) -> Column:
        return (100 + percent) * left >= percent * (F.col(size_a) + F.col(size_b))

    others = rare.groupBy("shingle", F.col("part").alias("other")).agg(
        F.max("left").alias("most_left"), F.min("size").alias("least_size"))
    facing = rare.join(others, "shingle").where(F.col("part") < F.col("other")).where(
        enough(F.least("left", "most_left"), "size", "least_size")).select(
        "shingle", "other", F.col("node").alias("a"), F.col("size").alias("size_a"), F.col("left").alias("left_a"))
    facing_to = rare.select("shingle", F.col("part").alias("other"), F.col("node").alias("b"),
                            F.col("size").alias("size_b"), F.col("left").alias("left_b"))
    return facing.join(facing_to, ["shingle", "other"]).where(
        enough(F.least("left_a", "left_b"), "size_a", "size_b")).select("a", "b")


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity by the population count of two odd sketches' XOR."""
    flipped = sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    differing = -SKETCH_BITS / 2 * F.log(F.greatest(1 - 2 * flipped / SKETCH_BITS, F.lit(1e-9)))
    return 1 - differing / (2 * SAMPLES)


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    @F.arrow_udf(BooleanType())
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(each_shingle_set(left), each_shingle_set(right)):
            shared = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pa.array(found, pa.bool_())

    of = lambda side: texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").where(similar("text_a", "text_b")).select("a", "b")


def find_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         percent: int = 80) -> DataFrame:
    """Every document as struct doc, with n_shingles, component_id and kept.

    Documents are linked when their 2-word shingle sets share at least percent
    of their union; component_id is the smallest id that links reach. Texts
    without words are linked with nothing. Rows without an id count as copies
    but give no component its id.
    """
    rows = documents.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"), sketches(F.col(text)).alias("s"))
    # Five times the spread of the estimate: 0.018 from sampling and 0.01 from folding, at 0.8.
    least = percent / 100 - 5 * math.sqrt(percent / 100 * (1 - percent / 100) / SAMPLES + 0.01 ** 2)
    sketched = stored(rows.select("id", "hash", "s.*"), "sketches")
    nodes = stored(sketched.where("node is not null").groupBy("node").agg(
        F.min("hash").alias("hash"), F.first("bands").alias("bands"), F.first("odd").alias("odd"),
        F.first("n_shingles").alias("size")), "nodes")
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(sizes, "bucket"), "buckets")
    # The text that a group's copies stem from shares most buckets with them, so it makes the best hub.
    central = members.groupBy("node").agg(F.sum("n").alias("shared"))
    hubs = members.select("bucket", "node").join(central, "node").groupBy("bucket").agg(
        F.max_by("node", F.struct("shared", "node")).alias("hub"))
    members = members.join(hubs, "bucket")
    singles = stored(nodes.select("node", "hash", "odd", "size").join(central, "node", "left_semi"), "nodes")
    texts = stored(documents.select(F.xxhash64(text).alias("hash"), F.col(text).alias("text")).join(
        singles.select("node", "hash"), "hash").groupBy("node").agg(F.first("text").alias("text")), "node-texts")

    def likely(pairs: DataFrame) -> DataFrame:
        odd = lambda side: singles.select(
            F.col("node").alias(side), F.col("odd").alias(f"odd_{side}"), F.col("size").alias(f"size_{side}"))
        return pairs.distinct().join(odd("a"), "a").join(odd("b"), "b").where(
            100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")).where(
            estimated_similarity(F.col("odd_a"), F.col("odd_b")) >= least).select("a", "b")

    with_hubs = members.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    links = stored(confirmed(likely(with_hubs), texts, percent), "near-links")
    parts = connected_components(links)
    placed = stored(members.select("bucket", "node").join(parts, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("part")), "placed")
    mixed_buckets = placed.groupBy("bucket").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a < b")
    still_open = placed.join(mixed_buckets.select("bucket"), "bucket").select("node", "part").distinct()
    across = pairs_with_rare_shingles(still_open.join(texts, "node"), percent)
    more = stored(confirmed(likely(across), texts, percent), "near-links")
    parts = connected_components(links.unionByName(more))

    grouped = stored(sketched.select("id", "hash", "n_shingles", "node").distinct().join(parts, "node", "left").withColumn(
        "component", F.coalesce("component", "node")), "grouped")
    first = grouped.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    found = grouped.join(first, "component", "left").select(
        F.col("id").alias("of_id"), F.col("hash").alias("of_hash"), "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"))
    rows = documents.select(F.struct("*").alias("doc"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"))
    return rows.join(found, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("hash") == F.col("of_hash"))).select(
        "doc", "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each group of near duplicates, with its own columns; repeated rows go too."""
    return find_near_duplicates(documents, doc_id, text, **options).where("kept").select(
        "doc.*").dropDuplicates([doc_id, text])
