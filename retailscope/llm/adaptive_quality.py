"""Document quality rules whose cut-offs adapt to each language and source.

Each document is reduced to a few counts and rates. Quantile sketches of the
rates are built per language and source, merged per language, and turned into
cut-offs that are joined back to the documents. A sketch has a fixed size, so
a source that holds a third of all rows costs no more than a small one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from retailscope.llm.storage import stored
from retailscope.llm.words import IS_SPACE, in_slices, split_words, sums, text_bytes

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = StructType([StructField(name, LongType()) for name in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")])


def repeated_words(codes: np.ndarray, bounds: np.ndarray, n_codes: int) -> np.ndarray:
    """Per text, the words inside any 8-word window that the text holds twice or more.

    Windows are compared by 64-bit hashes of random values per word and place.
    """
    n = len(codes) - WINDOW + 1
    if n <= 0:
        return np.zeros(len(bounds) - 1, np.int64)
    random = np.random.default_rng(8)
    draw = lambda size: random.integers(0, 2**64, size, np.uint64) | np.uint64(1)
    value, factors = draw(n_codes), draw(WINDOW)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    mixed, key = value[codes], draw(len(bounds) - 1)[text[:n]]
    for place, factor in enumerate(factors):
        key += mixed[place:place + n] * factor
    whole = np.flatnonzero(text[:n] == text[WINDOW - 1:])
    order = whole[np.argsort(key[whole])]
    same = key[order[1:]] == key[order[:-1]]
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    change = np.zeros(len(codes) + 1, np.int64)
    change[order[twice]] += 1
    change[order[twice] + WINDOW] -= 1
    return sums(np.cumsum(change)[:-1] > 0, bounds)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of the text."""
    lines = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    text = pc.list_parent_indices(lines).to_numpy()
    encoded = lines.flatten().dictionary_encode()
    _, bounds = text_bytes(encoded.dictionary)
    has_word = sums(~IS_SPACE[text_bytes(encoded.dictionary)[0]], bounds) > 0
    codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    text, codes = text[has_word[codes]], codes[has_word[codes]]
    first = np.unique(text * (len(has_word) + 1) + codes, return_index=True)[1]
    return np.bincount(text, minlength=len(texts)) - np.bincount(text[first], minlength=len(texts))


def measure(texts: pa.Array) -> pa.Array:
    raw, bounds = text_bytes(texts)
    words = split_words(texts, lower=False)
    counts = {
        "n_words": np.diff(words.bounds),
        "word_chars": sums(~IS_SPACE[raw] & ((raw & 0xC0) != 0x80), bounds),
        "n_symbols": sums(IS_SYMBOL[raw], bounds),
        "n_dup_lines": repeated_lines(texts),
        "n_repeat_words": repeated_words(words.codes, words.bounds, len(words.distinct)),
    }
    return pa.StructArray.from_arrays(
        [pa.array(x.astype(np.int64)) for x in counts.values()], list(counts))


@F.arrow_udf(MEASURES)
def text_measures(texts: pa.Array) -> pa.Array:
    """Counts of words, their characters, symbols, repeated lines and repeated words."""
    return in_slices(measure, texts, limit=512 << 10)  # memory is some 18 times the limit


# Spark would call a deterministic function once more for the filters on its result, in further Python processes.
text_measures = text_measures.asNondeterministic()


#: Rates by which documents are judged, each with the least spread that its cut-off allows for.
RATES = {
    "word_length": ("try_divide(m.word_chars, m.n_words)", 0.3),
    "symbols": ("try_divide(m.n_symbols, m.n_words)", 0.01),
    "repeated_lines": ("try_divide(m.n_dup_lines, m.n_words)", 0.005),
    "repeated_words": ("try_divide(m.n_repeat_words, m.n_words)", 0.03),
}


def rate_cutoffs(measured: DataFrame, spreads: float, min_documents: int) -> DataFrame:
    """Lowest and highest accepted value of each rate per language and source.

    A cut-off lies so many spreads from the median, where the spread is the
    distance between the median and the quartile on the other side: junk in
    the judged tail therefore can't widen it. A source's own cut-offs are
    blended with those of its whole language: they weigh more the more documents
    it has, and half with min_documents, so no single document shifts them much.
    """
    words = measured.where("m.n_words > 0")
    sources = stored(words.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *(F.kll_sketch_agg_double(F.expr(rate), F.lit(400)).alias(name) for name, (rate, _) in RATES.items())),
        "quality-sketches")
    languages = sources.groupBy(F.col("lang").alias("language")).agg(
        *(F.kll_merge_agg_double(name).alias(f"{name}_all") for name in RATES))
    joined = sources.join(languages, F.col("lang").eqNullSafe(F.col("language")))
    weight = F.col("n") / (F.col("n") + min_documents)
    cutoffs = []
    for name, (_, least) in RATES.items():
        bounds = []
        for sketch in (name, f"{name}_all"):
            low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
            bounds.append((middle - spreads * F.greatest(high - middle, F.lit(least)),
                           middle + spreads * F.greatest(middle - low, F.lit(least))))
        cutoffs += [(weight * own + (1 - weight) * shared).alias(f"{name}_{side}")
                    for side, own, shared in zip(("low", "high"), *bounds)]
    return joined.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *cutoffs)


def judge_quality(documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  spreads: float = 6.0, min_documents: int = 200) -> DataFrame:
    """Every document as struct doc, its counts as struct m, base_failed and kept.

    base_failed: under 20 words, or over 30% of the words in repeated windows.
    kept: not base_failed, and every rate within the cut-offs of the document's
    language and source. Null and empty texts have no words and fail. Null
    languages and sources form groups of their own. Repeated rows are judged alike.
    The cut-offs are written once, so a task that runs again judges the same.
    """
    measured = documents.select(
        F.struct("*").alias("doc"), text_measures(F.col(text)).alias("m"),
        F.col(lang).alias("lang"), F.col(source).alias("source"))
    cutoffs = stored(rate_cutoffs(measured, spreads, min_documents), "quality-cutoffs")
    failed = (F.col("m.n_words") < MIN_WORDS) | (
        100 * F.col("m.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("m.n_words"))
    within = F.lit(True)
    for name, (rate, _) in RATES.items():
        within &= F.expr(rate).between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    return measured.join(
        cutoffs, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")),
        "left",
    ).select("doc", "m", failed.alias("base_failed"),
             (~failed & F.coalesce(within, F.lit(False))).alias("kept"))


def keep_good_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents that pass judge_quality, with their own columns."""
    return judge_quality(documents, **options).where("kept").select("doc.*")
