"""Prepare a text corpus for training: filter, deduplicate, mix and encode its documents.

Each stage takes (spark, docs, folder) and returns a DataFrame; its result is
written as Parquet and read again as the next stage's ``docs``.

Defined results for odd input: null and empty texts are too short and go in the first
stage; null languages and sources are groups of their own; of repeated rows one stays;
all other columns are kept, whatever their names; an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnolog.llm import exact_dedup, mixing, ngram_join, pieces, quality_rules
from turnolog.llm.tables import documents
from turnolog.session import saved


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the adaptive quality rules reject."""
    return quality_rules.keep_good_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.keep_one_of_each_text(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents so that small sources weigh more, in random order."""
    return mixing.mixed_to_weights(docs, mixing.source_rates(docs)).select(*[f"`{c}`" for c in docs.columns])


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the SentencePiece ids of every text."""
    return pieces.encoded(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix_sources),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
