"""Cleaning a document corpus into packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again as the docs of the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailscope.llm.adaptive_quality import keep_good_documents
from retailscope.llm.contextual_pii import mask_personal_data
from retailscope.llm.near_duplicates import drop_near_duplicates
from retailscope.llm.pattern_packing import pack_documents
from retailscope.llm.phrase_index import drop_contaminated
from retailscope.llm.queries import read_table, tokenizer
from retailscope.llm.storage import stored


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return keep_good_documents(docs)


def deduplication(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def privacy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data masked in their texts."""
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents placed in training sequences."""
    return pack_documents(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality", quality),
    ("deduplication", deduplication),
    ("decontamination", decontamination),
    ("privacy", privacy),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
