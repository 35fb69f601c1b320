"""Fingerprints of documents from closed syncmers, and how alike two fingerprints are.

A closed syncmer is a run of 39 bytes whose smallest inner run of 8 bytes, by
hash, lies at its start or its end. Whether a run is chosen depends on its own
bytes alone, so a passage has the same anchors wherever it stands, and at least
one in 32 places is chosen. A fingerprint lists the anchors of the whole text
with their distances, which lets passages be matched by place.
"""

from __future__ import annotations

import binascii
import zlib

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from retailscope.llm.words import in_slices, slices, text_bytes

INNER = 8  # bytes, one 64-bit integer
PLACES = 32  # inner runs of an anchor; a power of two
LENGTH = INNER + PLACES - 1

MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)

#: Pairs of fingerprints compared together, so that memory doesn't follow the batch.
ROWS_AT_ONCE = 256

#: Text in a range of documents that one task puts in order.
RANGE_BYTES = 8 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread hashes of 64-bit integers."""
    values = (values ^ (values >> np.uint64(32))) * MIX[0]
    return (values ^ (values >> np.uint64(29))) * MIX[1]


def find_anchors(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and 24-bit hash of every closed syncmer of texts given end to end, in order."""
    if len(raw) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32)
    inner = mixed(np.ndarray(len(raw) - INNER + 1, "<u8", np.ascontiguousarray(raw), strides=(1,)).copy())
    least, width = inner, 1
    while width < PLACES:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    chosen = (inner[:len(least)] == least) | (inner[PLACES - 1:] == least)
    change = np.zeros(len(raw) + 1, np.int32)  # runs that would cross into the next text don't count
    np.add.at(change, np.maximum(bounds[1:] - LENGTH + 1, bounds[:-1]), 1)
    np.add.at(change, bounds[1:], -1)
    at = np.flatnonzero(chosen & (np.cumsum(change)[:len(least)] == 0))
    steps = (0, 8, 16, 24, PLACES - 1)  # inner runs that cover the anchor
    key = sum((inner[at + step] * factor for step, factor in zip(steps, MIX)), np.zeros(len(at), np.uint64))
    return at, (mixed(key) >> np.uint64(40)).astype(np.uint32)


def fingerprints(texts: pa.Array) -> pa.Array:
    raw, bounds = text_bytes(texts)
    at, hashes = find_anchors(raw, bounds)
    edges = np.searchsorted(at, bounds)
    gaps = np.diff(at, prepend=0)
    first = edges[:-1][edges[:-1] < edges[1:]]
    gaps[first] = at[first] - bounds[:-1][edges[:-1] < edges[1:]]
    packed = (hashes << np.uint32(8) | gaps.astype(np.uint32)).astype("<u4")
    found = [packed[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
    for text in np.flatnonzero((edges[:-1] == edges[1:]) & (bounds[:-1] < bounds[1:])):
        whole = zlib.crc32(raw[bounds[text]:bounds[text + 1]])  # too short for an anchor: one for the whole text
        found[text] = (whole & 0xFFFFFF00).to_bytes(4, "little")
    return pa.array([binascii.b2a_base64(f, newline=False).decode() for f in found], pa.string())


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Anchors of each text: 24 bits of hash and 8 of distance to the one before, in base64.

    Equal texts have equal fingerprints. Null and empty texts have an empty one.
    """
    return in_slices(fingerprints, texts, limit=1 << 20)


def unpack(prints: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and place of all anchors, and the number of anchors in each row."""
    found = [binascii.a2b_base64(p or "") for p in prints.to_pylist()]
    sizes = np.fromiter((len(f) // 4 for f in found), np.int64, len(found))
    packed = np.frombuffer(b"".join(found), "<u4")
    rows = np.repeat(np.arange(len(sizes)), sizes)
    places = np.cumsum(packed & 0xFF, dtype=np.int64)  # places of different rows are never compared
    return rows, packed >> 8, places, sizes


def occurrences(groups: np.ndarray) -> np.ndarray:
    """For each value, how many equal ones stand before it."""
    order = np.argsort(groups, kind="stable")
    ordered = groups[order]
    starts = np.flatnonzero(np.diff(ordered, prepend=-1))
    rank = np.empty(len(groups), np.int64)
    rank[order] = np.arange(len(groups)) - np.repeat(starts, np.diff(np.append(starts, len(groups))))
    return rank


def compare(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Likeness of the fingerprints in each row."""
    (row_a, hash_a, place_a, size_a), (row_b, hash_b, place_b, size_b) = unpack(left), unpack(right)
    keys = np.concatenate((row_a << 24 | hash_a, row_b << 24 | hash_b))
    groups = np.unique(keys, return_inverse=True)[1]
    ranks = np.concatenate((occurrences(groups[:len(row_a)]), occurrences(groups[len(row_a):])))
    exact = groups * (ranks.max(initial=0) + 1) + ranks
    _, in_a, in_b = np.intersect1d(exact[:len(row_a)], exact[len(row_a):], assume_unique=True, return_indices=True)
    order = np.argsort(in_a)
    in_a, in_b = in_a[order], in_b[order]
    row, shift = row_a[in_a], place_b[in_b] - place_a[in_a]
    together = (row[1:] == row[:-1]) & (shift[1:] == shift[:-1])
    matched = np.zeros(len(row), bool)
    matched[1:] |= together
    matched[:-1] |= together
    matched |= np.minimum(size_a, size_b)[row] == 1
    hits, total = np.bincount(row[matched], minlength=len(size_a)), size_a + size_b
    return np.where(total == 0, 1.0, 2 * hits / np.maximum(total, 1))


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Share of the anchors of two fingerprints that match in hash and place, from 0 to 1.

    An anchor matches in place if a neighbouring match lies at the same distance
    in both texts, so passages may move but chance hits don't count. Equal
    fingerprints, empty ones included, have 1.
    """
    parts = [compare(left.slice(at, ROWS_AT_ONCE), right.slice(at, ROWS_AT_ONCE)) for at in range(0, len(left), ROWS_AT_ONCE)]
    return pa.array(np.concatenate([np.zeros(0), *parts]))


@F.arrow_udf(StructType([
    StructField("fingerprint", StringType()), StructField("edited_fingerprint", StringType()),
    StructField("near_edited", DoubleType()), StructField("near_next", DoubleType())]))
def compare_texts(texts: pa.Array, edited: pa.Array, following: pa.Array) -> pa.Array:
    """Fingerprints of a text and its edited version, and the likeness of the text to that and to a third one.

    All in one pass, so that a task needs one Python process and no fingerprint goes back and forth.
    """
    rows = pa.record_batch([texts, edited, following], names=["text", "edited", "following"])
    parts = []
    for run in list(slices(rows, "text", 1 << 20)) or [rows]:
        own, changed, after = map(fingerprints, run.columns)
        parts.append(pa.StructArray.from_arrays(
            [own, changed, pa.array(compare(own, changed)), pa.array(compare(own, after))],
            ["fingerprint", "edited_fingerprint", "near_edited", "near_next"]))
    return pa.concat_arrays(parts)


def id_ranges(rows: DataFrame, key: str, ranges: int) -> DataFrame:
    """Add range: rows with keys of near-equal number, lower keys first."""
    limits = rows.approxQuantile(key, [i / ranges for i in range(1, ranges)], 1 / (4 * ranges)) if ranges > 1 else []
    splits = [-float("inf"), *sorted(set(limits)), float("inf")]
    if len(splits) < 3:
        return rows.withColumn("range", F.lit(0))
    return Bucketizer(splits=splits, inputCol=f"{key}_double", outputCol="range").transform(
        rows.withColumn(f"{key}_double", F.col(key).cast("double"))).drop(f"{key}_double").withColumn(
            "range", F.col("range").cast("int"))


def with_next_document(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every document as doc_id and text, with the text of the document that follows by id.

    The last one is followed by the first. Documents without an id come first;
    equal ids are ordered by the hash of their texts. Null texts are empty. Texts
    are shuffled once, by ranges of ids; the first document of each range goes to
    the range before it too.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                            F.coalesce(F.col(doc_id).cast("long"), F.lit(-2**63)).alias("key"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = id_ranges(rows, "key", -(-size // range_bytes))
    heads = [tuple(r) for r in rows.groupBy("range").agg(F.min("key")).orderBy("range").collect()]  # a row per range
    before = documents.sparkSession.createDataFrame(
        [(key, heads[i - 1][0]) for i, (_, key) in enumerate(heads)], "head long, earlier int")
    copies = rows.join(F.broadcast(before), F.col("key") == F.col("head"), "left").select(
        "doc_id", "text", "key", F.explode(F.array_compact(F.array(
            F.struct("range", F.lit(False).alias("copy")),
            F.when(F.col("earlier").isNotNull(), F.struct(F.col("earlier").alias("range"), F.lit(True).alias("copy"))))),
        ).alias("to")).select("doc_id", "text", "key", "to.*")
    order = Window.partitionBy("range").orderBy("copy", "key", F.xxhash64("text"))
    return copies.withColumn("next_text", F.lead("text").over(order)).where("not copy").select(
        "doc_id", "text", "next_text")
