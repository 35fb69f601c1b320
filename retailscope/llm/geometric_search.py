"""Exact ranked search of a corpus for a set of queries, with blocks of similar documents.

Every run of documents is a small index. The list of documents that hold a term
is clustered by similarity into blocks, and each block stores the greatest value
that any of its documents has for each term. The score of such a summary is an
upper bound for the whole block, so a block is left out only when that bound is
below the lowest score that can still enter a query's result. The first such
scores come from a sample of the corpus, so most runs return few documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.llm.storage import stored
from retailscope.llm.words import LOWER, slices, text_bytes, words_in

#: A term is a run of ASCII letters, digits and all characters beyond ASCII.
BETWEEN_TERMS = np.ones(256, bool)
BETWEEN_TERMS[48:58] = BETWEEN_TERMS[65:91] = BETWEEN_TERMS[97:123] = BETWEEN_TERMS[128:] = False

#: Text of the queries that are answered in one pass over the corpus.
QUERY_BYTES = 256 << 10
INDEX_BYTES = 8 << 20
BLOCK_DOCUMENTS = 32
DIRECTIONS = 16
SAMPLE = 1 / 64
NO_ID = -2**63


class Queries(NamedTuple):
    """Queries as counts of terms, which are numbers in the vocabulary."""

    vocabulary: pa.Array
    terms: list[np.ndarray]
    repeats: list[np.ndarray]


class Collection(NamedTuple):
    """Figures of the whole corpus: documents with a term, their terms, and the weight of each query term."""

    documents: int
    length: int
    weights: np.ndarray


def split_terms(texts: pa.Array):
    raw, bounds = text_bytes(texts)
    return words_in(LOWER[raw], bounds, BETWEEN_TERMS)[0]


def read_queries(texts: list[str | None]) -> Queries:
    found = split_terms(pa.array(texts, pa.string()))
    counted = [np.unique(found.codes[a:b], return_counts=True) for a, b in zip(found.bounds[:-1], found.bounds[1:])]
    return Queries(found.distinct, [terms.astype(np.int64) for terms, _ in counted], [n for _, n in counted])


def term_counts(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text, and for every text and query term in it: text, term and how often it occurs."""
    found = split_terms(texts)
    known = pc.fill_null(pc.index_in(found.distinct, value_set=vocabulary), -1).to_numpy(zero_copy_only=False)
    lengths = np.diff(found.bounds)
    term, row = known[found.codes].astype(np.int64), np.repeat(np.arange(len(lengths)), lengths)
    keys, times = np.unique(row[term >= 0] * len(vocabulary) + term[term >= 0], return_counts=True)
    return lengths, *np.divmod(keys, max(len(vocabulary), 1)), times


def measure_collection(texts: DataFrame, vocabulary: pa.Array) -> Collection:
    """Count documents and terms in one pass; a task returns one sum for each query term that it met."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            for rows in slices(batch, "text", INDEX_BYTES):
                lengths, _, term, _ = term_counts(rows["text"], vocabulary)
                totals[:-2] += np.bincount(term, minlength=len(vocabulary))
                totals[-2:] += np.count_nonzero(lengths), lengths.sum()
        met = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(met), pa.array(totals[met])], names=["term", "n"])

    sums = np.zeros(len(vocabulary) + 2, np.int64)
    for row in texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        sums[row[0]] = row[1]
    documents, length = int(sums[-2]), int(sums[-1])
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in sums[:-2]]
    return Collection(documents, length, np.array(weights, np.int64))


class Index(NamedTuple):
    """The query terms of a run of documents with their share of a score, by document and by term."""

    bounds: np.ndarray  # of each document in terms and values
    terms: np.ndarray
    values: np.ndarray
    list_bounds: np.ndarray  # of each term in members
    members: np.ndarray
    greatest: np.ndarray  # value of each term
    directions: np.ndarray  # documents in a space of few dimensions, for their similarity


def build_index(texts: pa.Array, vocabulary: pa.Array, collection: Collection) -> Index:
    lengths, row, term, times = term_counts(texts, vocabulary)
    damping = 75 + 25 * lengths * collection.documents // max(collection.length, 1)
    values = collection.weights[term] * (1_000_000_000 * times // (1000 * times + 12 * damping[row]))
    order = np.argsort(term, kind="stable")
    greatest = np.zeros(len(vocabulary), np.int64)
    np.maximum.at(greatest, term, values)
    signs = np.random.default_rng(11).choice([-1.0, 1.0], (DIRECTIONS, len(vocabulary)))
    directions = np.stack([np.bincount(row, values * sign[term], len(lengths)) for sign in signs], axis=1)
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-9)
    return Index(np.searchsorted(row, np.arange(len(lengths) + 1)), term, values,
                 np.searchsorted(term[order], np.arange(len(vocabulary) + 1)), row[order], greatest, directions)


def entries_of(index: Index, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the documents' terms and values, and which document each belongs to."""
    sizes = index.bounds[documents + 1] - index.bounds[documents]
    owner = np.repeat(np.arange(len(documents)), sizes)
    return np.arange(len(owner)) + np.repeat(index.bounds[documents] - np.cumsum(sizes) + sizes, sizes), owner


def similar_blocks(index: Index, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The documents that hold a term, the block of each, and the greatest values of each block.

    Documents join the one of evenly drawn members that lies in the most similar direction.
    """
    members = index.members[index.list_bounds[term]:index.list_bounds[term + 1]]
    centres = index.directions[members[::BLOCK_DOCUMENTS]]
    block = np.concatenate([(index.directions[part] @ centres.T).argmax(axis=1)
                            for part in np.array_split(members, len(members) // 4096 + 1)])
    summary = np.zeros((len(centres), len(index.greatest)), np.int64)
    at, owner = entries_of(index, members)
    np.maximum.at(summary.reshape(-1), block[owner] * len(index.greatest) + index.terms[at], index.values[at])
    return members, block, summary


def search_index(index: Index, queries: Queries, least: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, documents and scores of at least its least score, which is above 0.

    A query's weakest terms that can't reach that score together need no lists:
    a document with no other term can't either.
    """
    wanted: dict[int, list[int]] = {}
    for query, (terms, repeats) in enumerate(zip(queries.terms, queries.repeats)):
        most = index.greatest[terms] * repeats
        order = np.argsort(most)
        for term in terms[order[np.cumsum(most[order]) >= least[query]]]:
            if index.greatest[term]:
                wanted.setdefault(int(term), []).append(query)
    candidates: dict[int, list[np.ndarray]] = {}
    for term, asking in wanted.items():
        members, block, summary = similar_blocks(index, term)
        for query in asking:
            bounds = summary[:, queries.terms[query]] @ queries.repeats[query]
            open_blocks = bounds >= least[query]
            if open_blocks.any():
                candidates.setdefault(query, []).append(members[open_blocks[block]])
    repeats = np.zeros(len(index.greatest), np.int64)
    for query, lists in candidates.items():
        documents = np.unique(np.concatenate(lists))
        repeats[queries.terms[query]] = queries.repeats[query]
        at, owner = entries_of(index, documents)
        scores = np.zeros(len(documents), np.int64)
        np.add.at(scores, owner, index.values[at] * repeats[index.terms[at]])
        repeats[queries.terms[query]] = 0
        enough = scores >= least[query]
        yield query, documents[enough], scores[enough]


def best_documents(texts: DataFrame, queries: Queries, collection: Collection, least: np.ndarray, top: int) -> DataFrame:
    """Documents that may be among the best of a query: at most top from each task, as query, doc_id and score."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit = least.copy()
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(limit)
        for batch in batches:
            for rows in slices(batch, "text", INDEX_BYTES):
                ids = pc.fill_null(rows["doc_id"], NO_ID).to_numpy(zero_copy_only=False)
                index = build_index(rows["text"], queries.vocabulary, collection)
                for query, documents, scores in search_index(index, queries, limit):
                    scores = np.concatenate((best[query][0], scores))
                    found = np.concatenate((best[query][1], ids[documents]))
                    order = np.lexsort((found, -scores))[:top]
                    best[query] = scores[order], found[order]
                    if len(order) == top:
                        limit[query] = scores[order[-1]]
        sizes = [len(scores) for scores, _ in best]
        found = np.concatenate([ids for _, ids in best])
        yield pa.record_batch([
            pa.array(np.repeat(np.arange(len(best)), sizes)), pa.array(found, mask=found == NO_ID),
            pa.array(np.concatenate([scores for scores, _ in best]))], names=["query", "doc_id", "score"])

    return texts.mapInArrow(search, "query long, doc_id long, score long")


def ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def query_batches(items: DataFrame, item_id: str, text: str) -> Iterator[list]:
    """Distinct queries with a text, in groups of bounded size; a longer text is a group of its own."""
    group, size = [], 0
    rows = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")).where("text <> ''").distinct()
    for row in rows.toLocalIterator():
        if group and size + len(row.text) > QUERY_BYTES:
            yield group
            group, size = [], 0
        group.append(row)
        size += len(row.text)
    if group:
        yield group


def search_documents(documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     item_id: str = "item_id", item_text: str = "text", top: int = 20) -> DataFrame:
    """The top documents of each item: item_id, rank from 1, doc_id and score.

    Scores follow BM25 in whole numbers: rare terms weigh more, repeats count
    ever less, and long documents count less. Only scores above 0 count; equal
    ones rank by doc_id, null first. Null and empty texts have no terms, and items
    without terms no results. Repeated documents are ranked each, repeated items
    once; items that share an id but not a text are ranked apart.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    id_type = items.schema[item_id].dataType.simpleString()
    results = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    for group in query_batches(items, item_id, item_text):
        queries = read_queries([row.text for row in group])
        collection = measure_collection(texts, queries.vocabulary)
        least = np.ones(len(group), np.int64)
        sample = ranked(best_documents(texts.sample(SAMPLE, seed=7), queries, collection, least, top), top)
        for row in sample.where(F.col("rank") == top).collect():
            least[row.query] = row.score
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(group)], f"query long, item_id {id_type}")
        found = stored(best_documents(texts, queries, collection, least, top), "search-results")
        results = results.unionByName(ranked(found, top).join(F.broadcast(names), "query").select(
            "item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))
    return results
