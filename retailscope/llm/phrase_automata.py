"""Collocations of a corpus, from weighted acyclic automata of its phrases.

At every word starts a window of up to five words. The sorted windows of a
shard of text form an automaton: equal beginnings are one path, and a state's
weight is the number of windows that pass through it, which is how often the
phrase on its path occurs. Automata are cut at limits common to all shards,
so that each task unites those of one range of phrases and adds up their
weights. Phrases that occur often enough are then looked up part by part.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.llm.storage import stored
from retailscope.llm.words import LOWER, slices, text_bytes, words_in

ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True

BETWEEN_WORDS = ENDS_PIECE.copy()
BETWEEN_WORDS[[9, 32]] = True

#: Text in a shard, and text whose phrases one range holds on average.
SHARD_BYTES, RANGE_BYTES = 8 << 20, 16 << 20
#: Windows per range from which the limits are taken.
SAMPLED_WINDOWS = 32
#: Distinct windows that a task gathers before it unites them.
GATHERED_WINDOWS = 1_500_000


class Automaton(NamedTuple):
    """Distinct windows in the order of their words' bytes; each says how many words it shares with the one before."""

    words: pa.Array  # sorted, binary
    windows: np.ndarray  # one row per place in a window: 1 + place in words, or 0 behind the end
    counts: np.ndarray
    shared: np.ndarray

    def state_starts(self, depth: int) -> np.ndarray:
        """Where the windows of each state begin that lies so many words deep."""
        new = self.shared < depth
        new[:1] = True
        return np.flatnonzero(new & (self.windows[depth - 1] > 0)) if depth else np.flatnonzero(new)[:1]

    def weights(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and weights of all states of a depth."""
        starts = self.state_starts(depth)
        if not depth:
            return starts, self.counts.sum(keepdims=True)[:len(starts)]
        total = np.concatenate(([0], np.cumsum(self.counts)))
        new = self.shared < depth
        new[:1] = True
        edges = np.append(np.flatnonzero(new), len(new))
        return starts, total[edges[np.searchsorted(edges, starts) + 1]] - total[starts]


def build(words: pa.Array, windows: np.ndarray, counts: np.ndarray) -> Automaton:
    """The automaton of windows in any order over sorted words; equal windows are added up."""
    if not len(counts):
        return Automaton(words, windows, counts, np.zeros(0, np.int8))
    base = np.int64(len(words) + 1)
    pairs = [windows[i].astype(np.int64) * base + windows[i + 1] if i + 1 < len(windows) else windows[i]
             for i in range(0, len(windows), 2)]
    order = np.lexsort(pairs[::-1])
    windows = windows[:, order]
    differs = windows[:, 1:] != windows[:, :-1]
    first = np.flatnonzero(np.concatenate(([True], differs.any(axis=0))))
    shared = np.concatenate(([0], differs.argmax(axis=0)))[first].astype(np.int8)
    return Automaton(words, windows[:, first], np.add.reduceat(counts[order], first), shared)


def renumbered(words: pa.Array, codes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words that codes use, sorted, and codes into them; 0 stays."""
    used = np.flatnonzero(np.bincount(codes.ravel(), minlength=len(words) + 1)[1:])
    order = used[pc.sort_indices(words.take(pa.array(used))).to_numpy()]
    number = np.zeros(len(words) + 1, np.int32)
    number[order + 1] = np.arange(1, len(order) + 1)
    return words.take(pa.array(order)), number[codes]


def count_windows(texts: pa.Array, size: int) -> Automaton:
    """The automaton of a run of texts."""
    raw, bounds = text_bytes(texts)
    raw = LOWER[raw]
    found, at = words_in(raw, bounds, BETWEEN_WORDS)
    distinct, codes = renumbered(found.distinct, found.codes.astype(np.int64) + 1)
    marks = ENDS_PIECE[raw].astype(np.int64)
    marks[bounds[:-1][bounds[:-1] < bounds[1:]]] += 1
    piece = np.cumsum(marks)[at]
    windows = np.zeros((size, len(codes)), np.int32)
    windows[0] = codes
    for step in range(1, min(size, len(codes))):
        windows[step, :-step] = np.where(piece[step:] == piece[:-step], codes[step:], 0)
    return build(distinct, windows, np.ones(len(codes), np.int64))


def unite(parts: list[Automaton]) -> Automaton:
    """One automaton whose weights are the sums of those given."""
    encoded = pa.concat_arrays([p.words for p in parts]).dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
    starts = np.cumsum([0, *(len(p.words) for p in parts)])
    windows = np.concatenate(
        [np.append(0, codes[a:b])[p.windows] for p, a, b in zip(parts, starts[:-1], starts[1:])], axis=1)
    words, windows = renumbered(encoded.dictionary, windows)
    return build(words, windows, np.concatenate([p.counts for p in parts]))


def place_of(limit: tuple[bytes, ...], words: list[bytes], windows: np.ndarray) -> int:
    """How many windows lie before a limit."""
    low, high = 0, windows.shape[1]
    for word, column in zip(limit, windows):
        code = bisect_left(words, word) + 1 if word else 0
        found = low + np.searchsorted(column[low:high], code)
        if word and (code > len(words) or words[code - 1] != word):
            return int(found)
        low, high = int(found), int(low + np.searchsorted(column[low:high], code, "right"))
    return low


def packed(automaton: Automaton, start: int, end: int) -> bytes:
    """A stretch of the automaton as a compressed Arrow stream: its words, and what windows don't share."""
    words, windows = renumbered(automaton.words, automaton.windows[:, start:end].astype(np.int64))
    shared = automaton.shared[start:end].copy()
    shared[:1] = 0
    own = (np.arange(len(windows))[:, None] >= shared) & (windows > 0)
    labels = windows.T[own.T].astype(np.uint16 if len(words) < 1 << 16 else np.uint32)
    columns = {"words": words.cast(pa.binary()), "labels": pa.array(labels), "shared": pa.array(shared),
               "lengths": pa.array((windows > 0).sum(axis=0).astype(np.int8)), "counts": pa.array(automaton.counts[start:end])}
    row = pa.record_batch([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns.values()],
                          names=list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, row.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(row)
    return sink.getvalue().to_pybytes()


def unpacked(data: bytes, size: int) -> Automaton:
    row = pa.ipc.open_stream(data).read_next_batch()
    words, labels, shared, lengths, counts = (row.column(i).flatten() for i in range(5))
    shared, lengths = shared.to_numpy(), lengths.to_numpy()
    places = np.arange(size)[:, None]
    own = (places >= shared) & (places < lengths)
    windows = np.zeros((len(shared), size), np.int32)
    windows[own.T] = labels.to_numpy()
    windows = windows.T
    source = np.maximum.accumulate(np.where(places >= shared, np.arange(len(shared)), 0), axis=1)
    return Automaton(words.cast(pa.large_binary()), np.take_along_axis(windows, source, axis=1), counts.to_numpy(), shared)


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """The texts of each language in every shard."""
    for batch in batches:
        for rows in slices(batch, "text", SHARD_BYTES):
            for lang in rows["lang"].unique().to_pylist():
                yield lang, rows.filter(pc.equal(rows["lang"], lang))["text"]


def text_of(words: pa.Array, windows: np.ndarray) -> pa.Array:
    """Windows of full length as strings, their words joined by spaces."""
    parts = [words.take(pa.array(column - 1)) for column in windows]
    return pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string()).cast(pa.string())


def range_limits(texts: DataFrame, size: int, range_bytes: int) -> dict[str, list[tuple[int, tuple[bytes, ...]]]]:
    """Numbered limits between the ranges of phrases, by language, from a sample of windows.

    The sample grows with the number of ranges, a few windows for each. It only
    evens out the ranges: every window is counted, whatever the limits.
    """
    rows, total = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    ranges = -(-(total or 0) // range_bytes)
    if ranges < 2:
        return {}
    share = min(1.0, 256 * ranges / rows)
    step = max(1, int(share * total / 6 / (SAMPLED_WINDOWS * ranges)))

    def sample(batches):
        for lang, found in by_language(batches):
            automaton = count_windows(found, size)
            words = automaton.words.to_pylist()
            at = np.searchsorted(np.cumsum(automaton.counts), np.arange(step // 2, automaton.counts.sum(), step), "right")
            for window in automaton.windows[:, at].T:
                yield pa.record_batch([pa.array([lang]), pa.array(
                    [[words[c - 1] if c else b"" for c in window]], pa.list_(pa.binary()))], names=["lang", "window"])

    drawn = sorted((r.lang, tuple(map(bytes, r.window))) for r in texts.sample(share, seed=13).mapInArrow(
        sample, "lang string, window array<binary>").collect())
    limits: dict[str, list] = {}
    chosen = sorted({drawn[i * len(drawn) // ranges] for i in range(1, ranges)}) if drawn else []
    for number, (lang, window) in enumerate(chosen, 1):
        limits.setdefault(lang, []).append((number, window))
    return limits


def frequent_phrases(documents: DataFrame, text: str = "text", lang: str = "lang", max_words: int = 5,
                     min_count: int = 100, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Per language, every phrase that occurs min_count times: lang, n_words, phrase and n.

    A row with n_words 0 and an empty phrase counts all words of the language.
    Words are lower-cased from A to Z and never cross punctuation or a line end.
    Null texts are empty, a null language is und, and repeated rows count again.
    """
    texts = documents.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    limits = range_limits(texts, max_words, range_bytes)

    def shards(batches):
        for language, found in by_language(batches):
            automaton = count_windows(found, max_words)
            words = automaton.words.to_pylist()
            cuts = [(number, place_of(limit, words, automaton.windows)) for number, limit in limits.get(language, ())]
            numbers, places = [0, *(n for n, _ in cuts)], [0, *(p for _, p in cuts), len(automaton.counts)]
            for number, start, end in zip(numbers, places[:-1], places[1:]):
                if start < end:
                    yield pa.record_batch([pa.array([language]), pa.array([number], pa.int32()), pa.array(
                        [packed(automaton, start, end)], pa.binary())], names=["lang", "range", "automaton"])

    # Spark hands over a group batch by batch because of the types.
    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting = [], 0
        for batch in batches:
            for data in batch.column(batch.schema.names.index("automaton")).to_pylist():
                parts.append(unpacked(data, max_words))
                waiting += len(parts[-1].counts)
                if waiting > GATHERED_WINDOWS and len(parts) > 1:
                    parts, waiting = [unite(parts)], 0
        automaton = unite(parts)
        for depth in range(max_words + 1):
            starts, weights = automaton.weights(depth)
            kept = weights >= min_count
            # Other ranges may hold more windows of the phrases that begin the first or the last one.
            outer = automaton.windows[:depth, [0, -1]]
            for window in outer.T:
                kept |= (automaton.windows[:depth, starts] == window[:, None]).all(axis=0)
            windows = automaton.windows[:depth, starts[kept]]
            phrases = text_of(automaton.words, windows) if depth else pa.array([""] * int(kept.sum()), pa.string())
            yield pa.record_batch([pa.array([key[0].as_py()] * len(phrases), pa.string()), pa.array(
                np.full(len(phrases), depth, np.int32)), phrases, pa.array(weights[kept])],
                names=["lang", "n_words", "phrase", "n"])

    counted = texts.mapInArrow(shards, "lang string, range int, automaton binary").groupBy("lang", "range").applyInArrow(
        merge, "lang string, n_words int, phrase string, n long")
    return counted.groupBy("lang", "n_words", "phrase").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= min_count) | (F.col("n_words") == 0))


def find_collocations(documents: DataFrame, text: str = "text", lang: str = "lang", max_words: int = 5,
                      min_count: int = 100, top: int = 2000, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The phrases of each language whose words occur together most strikingly, best first.

    A phrase occurs a times. Cut in two, its parts occur l and r times among n
    words, and the cut scores 1000*a*n/(l*r), rounded down. The phrase has the
    lowest score of its cuts. Phrases that only ever occur inside a longer one
    are left out. An empty table has no phrases.
    """
    phrases = stored(frequent_phrases(documents, text, lang, max_words, min_count, range_bytes), "frequent-phrases")
    total = phrases.where("n_words = 0").select(F.col("lang").alias("n_lang"), F.col("n").alias("n_all"))
    named = lambda name: phrases.where("n_words > 0").select(
        F.col("lang").alias(f"{name}_lang"), F.col("phrase").alias(f"{name}_phrase"), F.col("n").alias(name))
    words = F.split("phrase", " ", -1)
    join = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    k, size = F.col("k"), F.col("n_words")
    cuts = phrases.where("n_words > 1").select("lang", "phrase", "n_words", F.col("n").alias("a"), F.explode(
        F.sequence(F.lit(1), size - 1)).alias("k")).select(
            "lang", "phrase", "n_words", "a", "k", join(F.lit(1), k).alias("first"), join(k + 1, size - k).alias("rest"))
    parts = cuts.join(named("l"), (F.col("lang") == F.col("l_lang")) & (F.col("first") == F.col("l_phrase"))).join(
        named("r"), (F.col("lang") == F.col("r_lang")) & (F.col("rest") == F.col("r_phrase"))).join(
            F.broadcast(total), F.col("lang") == F.col("n_lang"))  # a row per language
    # Products may pass 64 bits, so they are decimals; div rounds down.
    scored = parts.select("lang", "phrase", "a", "k", "l", "r", "n_all", F.expr(
        "cast(1000 * a as decimal(19,0)) * cast(n_all as decimal(18,0)) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))",
    ).alias("score"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n_all")).alias("cut"))
    inside = phrases.where("n_words > 2").select("lang", "n", F.explode(F.array(
        join(F.lit(1), size - 1), join(F.lit(2), size - 1))).alias("part")).groupBy("lang", "part").agg(F.max("n").alias("longer"))
    free = lowest.join(inside.withColumnRenamed("lang", "part_lang"), (F.col("lang") == F.col("part_lang")) & (
        F.col("phrase") == F.col("part")) & (F.col("longer") >= F.col("cut.a")), "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    return free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", F.col("cut.n_all").alias("n"), "cut.score")
