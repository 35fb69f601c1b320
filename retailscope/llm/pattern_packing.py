"""Packing documents into training sequences by length patterns.

Only the histogram of piece lengths decides how pieces are combined. Patterns
of a few lengths that fill a sequence are enumerated, their repeat counts are
fitted to the histogram by non-negative least squares and rounded down, and the
pieces left over are packed best-fit, longest first. The plan has a fixed size
bound by the sequence length, so it is made in one place; numbering the pieces
of each length and looking up their seats is left to Spark.
"""

from __future__ import annotations

import zlib
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, IntegerType, LongType, StructField, StructType)

from retailscope.llm.storage import stored
from retailscope.llm.tokens import chunk_encoder
from retailscope.llm.words import in_slices

END_ID = 0

PIECES = ArrayType(StructType([
    StructField("piece", IntegerType()), StructField("start", LongType()),
    StructField("length", LongType()), StructField("ids_crc32", LongType())]))


def cut_into_pieces(texts: pa.Array, tokenizer: str, capacity: int) -> pa.Array:
    """Encode texts, close each by the end token and cut the longer ones every capacity tokens."""
    ids, bounds = chunk_encoder(tokenizer).encode(texts)
    ids = np.insert(ids, bounds[1:], END_ID).astype("<u4")
    firsts, sizes = bounds[:-1] + np.arange(len(texts)), np.diff(bounds) + 1
    counts = -(-sizes // capacity)
    ends = np.cumsum(counts)
    piece = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
    start = piece * capacity
    length = np.minimum(np.repeat(sizes, counts) - start, capacity)
    at = np.repeat(firsts, counts) + start
    sums = [zlib.crc32(ids[a:a + n]) for a, n in zip(at, length)]
    rows = pa.StructArray.from_arrays(
        [pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(sums, pa.int64())],
        ["piece", "start", "length", "ids_crc32"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)), rows)


def pieces_of(text: Column, tokenizer: str, capacity: int) -> Column:
    """The pieces of a text as an array of structs."""

    @F.arrow_udf(PIECES)
    def cut(texts: pa.Array) -> pa.Array:
        return in_slices(partial(cut_into_pieces, tokenizer=tokenizer, capacity=capacity), texts)

    return cut(text)


def length_patterns(histogram: np.ndarray, per_length: int = 24) -> list[tuple[int, ...]]:
    """Two or three lengths that fill a sequence exactly, or as nearly as the histogram allows.

    Each length opens patterns with partners spread over the lengths that occur.
    """
    capacity = len(histogram) - 1
    present = np.flatnonzero(histogram)
    found: set[tuple[int, ...]] = set()

    def largest(room: int) -> int:
        at = np.searchsorted(present, room, side="right") - 1
        return int(present[at]) if at >= 0 else 0

    for first in map(int, present):
        if first == capacity:
            continue
        rest = largest(capacity - first)
        if rest:
            found.add(tuple(sorted((first, rest), reverse=True)))
        partners = present[:np.searchsorted(present, capacity - first, side="right")]
        for second in map(int, partners[np.unique(np.linspace(
                0, len(partners) - 1, min(per_length, len(partners))).astype(int))] if len(partners) else []):
            if third := largest(capacity - first - second):
                found.add(tuple(sorted((first, second, third), reverse=True)))
    return sorted(found)


def fit_repeats(patterns: list[tuple[int, ...]], histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative least squares: repeats of each pattern whose lengths add up to the histogram.

    Multiplicative updates keep the repeats non-negative and need no matrix
    beyond the patterns themselves.
    """
    width = max(map(len, patterns))
    padded = np.array([p + (0,) * (width - len(p)) for p in patterns])
    used = (padded > 0).astype(float)
    wanted = histogram.astype(float)
    project = lambda by_length: (by_length[padded] * used).sum(axis=1)
    target = project(wanted)
    repeats = target / project(np.bincount(padded.ravel(), used.ravel(), len(histogram)) + 1e-9)
    for _ in range(steps):
        made = np.bincount(padded.ravel(), (repeats[:, None] * used).ravel(), len(histogram))
        repeats *= target / (project(made) + 1e-9)
    return repeats


def plan_packing(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns with their whole repeat counts; together they use up the histogram exactly."""
    left, capacity = histogram.astype(np.int64).copy(), len(histogram) - 1
    plan: list[tuple[tuple[int, ...], int]] = []
    patterns = length_patterns(histogram)
    if patterns:
        repeats = fit_repeats(patterns, histogram)
        for i in np.argsort(-repeats, kind="stable"):
            need = Counter(patterns[i])
            times = min(int(repeats[i]), *(int(left[n]) // k for n, k in need.items()))
            if times > 0:
                plan.append((patterns[i], times))
                for length, k in need.items():
                    left[length] -= k * times
    while left.any():
        pattern, room = [], capacity
        while room and (fitting := np.flatnonzero(left[:room + 1] > np.bincount(pattern, minlength=capacity + 1)[:room + 1])).size:
            pattern.append(int(fitting[-1]))
            room -= pattern[-1]
        times = min(int(left[n]) // k for n, k in Counter(pattern).items())
        plan.append((tuple(pattern), times))
        for length, k in Counter(pattern).items():
            left[length] -= k * times
    return plan


def seats_by_length(plan: list[tuple[tuple[int, ...], int]], capacity: int) -> dict[str, np.ndarray]:
    """For each length, runs of seats in order: number of the run's first seat, its sequence and offset."""
    taken, first, rows = [0] * (capacity + 1), 0, []
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], first, offset))
            taken[length] += times
            offset += length
        first += times
    rows.sort()
    columns = np.array(rows, np.int64).reshape(-1, 4).T
    return dict(zip(("length", "seat", "sequence", "offset"), columns))


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048,
                   doc_id: str = "doc_id", text: str = "text", rows_per_group: int = 200_000) -> DataFrame:
    """Every piece of every document with its sequence_id and offset.

    A document is its token ids and an end token; null and empty texts are the
    end token alone. Only documents over capacity are cut. Repeated rows are
    packed as often as they occur. Pieces of one length are numbered in groups,
    so a length that very many documents share is spread over tasks.
    """
    pieces = stored(documents.select(
        F.col(doc_id).alias("doc_id"), F.explode(pieces_of(F.col(text), tokenizer, capacity)).alias("p"),
    ).select("doc_id", "p.*"), "pieces")
    groups = 1 + pieces.count() // rows_per_group * 4
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(max(16, groups))))
    counts = stored(grouped.groupBy("length", "part").count(), "length-counts")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts.groupBy("length").agg(F.sum("count")).collect():
        histogram[length] = count
    seats = seats_by_length(plan_packing(histogram), capacity)
    key = seats["length"] << 40 | seats["seat"]

    @F.arrow_udf(StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())]))
    def seat(length: pa.Array, number: pa.Array) -> pa.Array:
        number = number.to_numpy()
        run = np.searchsorted(key, length.to_numpy() << 40 | number, side="right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(seats["sequence"][run] + number - seats["seat"][run]), pa.array(seats["offset"][run])],
            ["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.withColumn("first", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    return grouped.withColumn("number", F.row_number().over(inside) - 1).join(
        firsts, ["length", "part"],
    ).withColumn("seat", seat("length", F.col("number") + F.col("first"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "seat.sequence_id", "seat.offset")
