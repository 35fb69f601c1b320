"""Finding benchmark passages in a corpus through a positional inverted index.

Benchmark items are cut into windows of ten words. The index stores where the
corpus holds the two rarest words of each window; intersecting their lists,
adjusted by the words' places in the window, leaves few places to compare word
by word. Everything runs on built-in functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.llm.storage import left_join_few, stored

#: A word is a run of ASCII letters, digits and all characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words with A-Z lower-cased; none for null."""
    lower = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lower, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def phrase_windows(items: DataFrame, item_id: str, text: str, size: int) -> DataFrame:
    """Distinct windows with the items that hold them; a shorter item is one window."""
    words = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
                         words_of(F.col(text)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return words.select("item", "words", F.explode(starts).alias("start")).select(
        "item", F.slice("words", F.col("start"), size).alias("terms"),
    ).groupBy("terms").agg(F.collect_set("item").alias("items")).withColumn("window", F.xxhash64("terms"))


def rarest_terms(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """Each window with the places of the two terms that the corpus holds least often.

    Windows with a term that no document has are left out.
    """
    places = windows.select("window", F.posexplode("terms").alias("place", "term"))
    vocabulary = stored(places.select("term").distinct(), "benchmark-terms")
    # The outer forms spare a filter that would split every text once more.
    counts = documents.select(F.explode_outer("words").alias("term")).join(
        vocabulary, "term", "left_semi").groupBy("term").agg(F.count("*").alias("n"))
    ranked = places.join(counts, "term", "left").groupBy("window").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "term"))).alias("r"))
    return ranked.where(F.col("r")[0]["n"] > 0).select(
        "window", F.col("r")[0].alias("first"),
        F.element_at("r", F.least(F.size("r"), F.lit(2))).alias("second")).join(
            windows.select("window", F.size("terms").alias("length"), "items"), "window")


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                            text: str = "text", item_id: str = "item_id", item_text: str = "text",
                            window: int = 10) -> DataFrame:
    """Every document as struct doc, with n_words, n_hit, n_near and items.

    n_hit counts the words inside any occurrence of a benchmark window, items
    lists the benchmark items whose windows occur, and n_near counts places
    where the two rarest words of a window keep their distance but other words
    differ. Null and empty texts have no words; repeated rows get equal results.
    """
    rows = documents.select(F.struct("*").alias("doc"), F.col(doc_id).alias("id"),
                            F.xxhash64(text).alias("hash"), words_of(F.col(text)).alias("words"))
    windows = stored(phrase_windows(benchmark, item_id, item_text, window), "benchmark-windows")
    anchors = stored(rarest_terms(windows, rows), "benchmark-anchors")
    rare = stored(anchors.select(F.explode(F.array("first.term", "second.term")).alias("term")).distinct(),
                  "rare-terms")
    postings = stored(rows.select("id", "hash", F.posexplode_outer("words").alias("position", "term")).join(
        rare, "term", "left_semi").distinct(), "postings")
    starts = postings.join(anchors, F.col("term") == F.col("first.term")).select(
        "id", "hash", (F.col("position") - F.col("first.place")).alias("start"),
        F.col("second.term").alias("term"), F.col("second.place").alias("place"), "window", "length", "items")
    other = postings.select(F.col("id").alias("other_id"), F.col("hash").alias("other_hash"),
                            F.col("term").alias("other_term"), "position")
    found = starts.where("start >= 0").join(
        other, F.col("id").eqNullSafe(F.col("other_id")) & (F.col("hash") == F.col("other_hash"))
        & (F.col("term") == F.col("other_term")) & (F.col("start") + F.col("place") == F.col("position")),
        "left_semi")
    candidates = stored(found.groupBy(F.col("id").alias("of_id"), F.col("hash").alias("of_hash")).agg(
        F.collect_list(F.struct("start", "length", "window", "items")).alias("places")), "passage-places")
    exact = F.filter("places", lambda p: F.xxhash64(
        F.slice("words", p["start"] + 1, p["length"])) == p["window"])
    covered = F.array_distinct(F.flatten(F.transform(
        "exact", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1))))
    return left_join_few(rows, candidates).select("doc", F.size("words").cast("long").alias("n_words"), "places", exact.alias("exact")).select(
        "doc", "n_words",
        F.coalesce(F.size(covered), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("places") - F.size("exact"), F.lit(0)).cast("long").alias("n_near"),
        F.coalesce(F.array_sort(F.array_distinct(F.flatten(F.transform("exact", lambda p: p["items"])))),
                   F.array().cast("array<string>")).alias("items"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents in which no benchmark window occurs, with their own columns."""
    return find_benchmark_passages(documents, benchmark, **options).where("n_hit = 0").select("doc.*")
