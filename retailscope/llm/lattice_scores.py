"""Probability of texts under a unigram model over an existing subword vocabulary.

A word can be cut into vocabulary pieces in many ways. The model gives every
piece a weight, learned from the training documents, and the probability of a
word is the sum over all ways to cut it, computed by a forward recursion in
log space. The uncut word is one more way where training texts hold it: its
count, less a discount, gives its share, and the discounts are the share of
the lattice. A text is its words and an end token. Each distinct word of the
corpus is scored once; frequent words are then looked up where the texts are
read, and the others are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from retailscope.llm.storage import stored
from retailscope.llm.words import slices, split_words, sums

#: Words that every task holds in memory; all others are joined.
FREQUENT_WORDS = 150_000

#: Added to the count of each piece, so that all pieces can occur.
SMOOTHING = 0.1

#: Taken off the count of each word seen in training, in favour of words cut into pieces.
DISCOUNT = 0.75


@lru_cache(maxsize=1)
def vocabulary(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of runs of texts, with their counts overall and in training texts."""
    for batch in batches:
        for rows in slices(batch, "text"):
            words = split_words(rows["text"], lower=True)
            learned = np.repeat(rows["learned"].to_numpy(zero_copy_only=False), np.diff(words.bounds))
            n = len(words.distinct)
            yield pa.record_batch([
                words.distinct.cast(pa.string()), pa.array(np.bincount(words.codes, minlength=n)),
                pa.array(np.bincount(words.codes[learned], minlength=n))], names=["word", "n", "c"])


def count_pieces(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Counts of the pieces into which the vocabulary itself cuts the training words.

    Each distinct word counts once, as the words that must be cut are rare ones.
    """
    model = vocabulary(path)
    for batch in batches:
        cut = model.encode(batch["word"].to_pylist(), num_threads=1)
        pieces = np.fromiter((p for word in cut for p in word), np.int64)
        total = np.bincount(pieces, minlength=model.get_piece_size())
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["piece", "c"])


class Lattice:
    """Log10 probability of words, summed over all their segmentations."""

    def __init__(self, path: str, counts: dict[int, int]):
        model = vocabulary(path)
        size = model.get_piece_size()
        total = math.log(sum(counts.values()) + SMOOTHING * size)
        weight = lambda c: math.log(c + SMOOTHING) - total
        usual = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.pieces = {model.id_to_piece(i): weight(counts.get(i, 0)) for i in usual}
        self.bytes = [weight(counts.get(model.piece_to_id(f"<0x{b:02X}>"), 0)) for b in range(256)]
        self.starts = {piece[:n] for piece in self.pieces for n in range(1, len(piece) + 1)}

    def score(self, word: str) -> float:
        """Characters that are no piece of their own are spelled in bytes."""
        text = "▁" + word
        forward = [-math.inf] * (len(text) + 1)
        forward[0] = 0.0
        for start, character in enumerate(text):
            so_far = forward[start]
            if character not in self.pieces:
                spelled = so_far + sum(self.bytes[b] for b in character.encode())
                forward[start + 1] = add_logs(forward[start + 1], spelled)
            end = start + 1
            while end <= len(text) and (piece := text[start:end]) in self.starts:
                if piece in self.pieces:
                    forward[end] = add_logs(forward[end], so_far + self.pieces[piece])
                end += 1
        return forward[-1] / math.log(10)


def add_logs(a: float, b: float) -> float:
    """Logarithm of the sum of two numbers given by their logarithms."""
    if a < b:
        a, b = b, a
    return a if b == -math.inf else a + math.log1p(math.exp(b - a))


def is_held_out(doc_id: Column) -> Column:
    """A seventh of the documents, by the checksum of their id, is kept from training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 7 == 2


def look_up(batches: Iterator[pa.RecordBatch], frequent: dict[str, tuple]) -> Iterator[pa.RecordBatch]:
    """Sums over the frequent words of each text, and the list of its other words."""
    missing = (math.nan, 0.0, 0.0)
    for batch in batches:
        for rows in slices(batch, "text"):
            words = split_words(rows["text"], lower=True)
            distinct = words.distinct.cast(pa.string())
            table = np.array([frequent.get(w, missing) for w in distinct.to_pylist()], float).reshape(-1, 3)
            other = np.isnan(table[:, 0])[words.codes]
            known, base, score = np.nan_to_num(table)[words.codes].T
            total = lambda x: np.add.reduceat(np.append(x, 0.0), words.bounds[:-1]) * (np.diff(words.bounds) > 0)
            yield pa.record_batch([
                rows["doc_id"], rows["held_out"], pa.array(np.diff(words.bounds)), pa.array(sums(known > 0, words.bounds)),
                pa.array(total(base)), pa.array(total(score)),
                pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum(sums(other, words.bounds)))).astype(np.int32)),
                    distinct.take(pa.array(words.codes[other])))],
                names=["doc_id", "held_out", "words", "known", "base", "score", "others"])


def score_documents(documents: DataFrame, vocabulary_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text, by the lattice and by counts of whole words.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score. Null and empty texts are the end token alone. Repeated rows are
    scored alike. An empty corpus gives no rows.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"),
                            is_held_out(F.col(doc_id)).alias("held_out"))
    words = stored(rows.select("text", (~F.col("held_out")).alias("learned")).mapInArrow(
        count_words, "word string, n long, c long").groupBy("word").agg(
            F.sum("n").alias("n"), F.sum("c").alias("c")), "word-counts")
    ends = rows.where("not held_out").count()
    train_tokens, types = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    train_tokens, types = train_tokens + ends, types + (ends > 0)
    pieces = dict(words.where("c > 0").select("word").mapInArrow(
        lambda batches: count_pieces(batches, vocabulary_path), "piece long, c long",
    ).groupBy("piece").agg(F.sum("c")).collect())  # no more rows than the vocabulary has pieces

    @F.arrow_udf(DoubleType())
    def marginal(word: pa.Array) -> pa.Array:
        lattice = cached_lattice(vocabulary_path, tuple(pieces.items()))
        return pa.array(map(lattice.score, word.to_pylist()), pa.float64())

    size = math.log10(train_tokens + types + 1)
    base = F.log10(F.col("c") + 1) - size
    cut_share = DISCOUNT * types / train_tokens if train_tokens else 1.0
    whole = (F.col("c") - DISCOUNT) / max(train_tokens, 1)
    scored = stored(words.select("word", "n", "c", base.alias("base"), marginal("word").alias("cut")).select(
        "word", "n", "c", "base", F.when(F.col("c") > 0, F.log10(whole + cut_share * F.pow(F.lit(10.0), "cut"))).otherwise(
            F.col("cut") + math.log10(cut_share)).alias("score")), "word-scores")
    frequent = {word: (float(c), b, s) for word, c, b, s in scored.orderBy(
        F.desc("n"), "word").limit(FREQUENT_WORDS).select("word", "c", "base", "score").collect()}
    shared = spark.sparkContext.broadcast(frequent)
    sums_of_frequent = stored(rows.mapInArrow(
        lambda batches: look_up(batches, shared.value),
        f"doc_id {documents.schema[doc_id].dataType.simpleString()}, held_out boolean, words long, known long, "
        "base double, score double, others array<string>",
    ).withColumn("row", F.monotonically_increasing_id()), "frequent-sums")
    others = sums_of_frequent.select("row", F.explode("others").alias("word")).join(
        scored, "word").groupBy("row").agg(
            F.count_if(F.col("c") > 0).alias("more_known"), F.sum("base").alias("more_base"), F.sum("score").alias("more_score"))
    end_score = math.log10((ends - DISCOUNT) / train_tokens) if ends else 0.0
    plus = lambda name: F.col(name) + F.coalesce(f"more_{name}", F.lit(0))
    return sums_of_frequent.drop("others").join(others, "row", "left").select(
        "doc_id", "held_out", (F.col("words") + 1).alias("n_tokens"), (plus("known") + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (plus("base") + (math.log10(ends + 1) - size)).alias("base_score"), (plus("score") + end_score).alias("score"))


@lru_cache(maxsize=1)
def cached_lattice(path: str, counts: tuple) -> Lattice:
    return Lattice(path, dict(counts))
