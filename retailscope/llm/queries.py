"""One function per corpus job: read the tables in a folder, apply an operator, return its figures."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm import (
    adaptive_quality, contextual_pii, geometric_search, html_wrappers, lattice_scores, near_duplicates,
    pattern_packing, phrase_automata, phrase_index, slot_sharding, syncmers, token_counts, token_files)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents over 40 shards of near-equal size."""
    return slot_sharding.shard_rows(read_table(spark, tables_dir, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("place").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot", "map_version")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 1,024."""
    return read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(F.col("text"), tokenizer("byte_bpe_50k.json")).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > 1024)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and the verdict of the adaptive quality rules for each document."""
    judged = adaptive_quality.judge_quality(read_table(spark, tables_dir, "documents"))
    return judged.select("doc.doc_id", "m.*", "base_failed", "kept")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place and checksum of each document in the token files written for the corpus."""
    manifest = token_files.write_token_files(
        read_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    return token_files.documents_in_files(manifest)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 2,048 tokens."""
    return pattern_packing.pack_documents(
        read_table(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items."""
    found = phrase_index.find_benchmark_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "n_near")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in each document: those found by form are counted and digested."""
    found = contextual_pii.with_personal_data(
        read_table(spark, tables_dir, "documents"), columns=("doc_id",))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["base"])
    return found.select(
        "doc.doc_id",
        *(F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
          for kind in contextual_pii.KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of each document, and whether it is the one to keep."""
    return near_duplicates.find_near_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc.doc_id", "n_shingles", "component_id", "kept")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document under the subword lattice and under word counts."""
    return lattice_scores.score_documents(
        read_table(spark, tables_dir, "documents"), tokenizer("piece_bpe_32k.model"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    return html_wrappers.extract_main_text(read_table(spark, tables_dir, "pages")).select(
        "page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return geometric_search.search_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), top=20)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document, compared with the next one and with a text made from the halves of both."""
    length, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    return syncmers.with_next_document(read_table(spark, tables_dir, "documents")).withColumn("edited", edited).select(
        "doc_id", length.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        syncmers.compare_texts("text", "edited", "next_text").alias("compared"),
    ).select("doc_id", "n_chars", "edited_sha256", "compared.*")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 most striking phrases of each language."""
    return phrase_automata.find_collocations(read_table(spark, tables_dir, "documents"), min_count=100, top=2000)
