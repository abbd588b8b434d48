"""Prepare a training corpus: from raw documents to token ids.

Each stage takes the session, the documents its predecessor kept and the folder
of the input tables. All but the last return documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import decontamination, mixing, near_duplicates, quality_rules, token_store
from eventide.llm.storage import read_table, staged
from eventide.session import new_run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs, read_table(spark, base, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return near_duplicates.keep_one_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth."""
    return decontamination.clean_documents(docs, read_table(spark, base, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat documents so that the sources come near their target weights."""
    return mixing.mixed(docs, mixing.cycled_weights(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Write the token store; one row per document with its place, length and checksum."""
    path = new_run_dir(spark, "corpus-tokens")
    token_store.write_tokens(docs, path, token_store.tokenizer_file())
    return token_store.per_document(token_store.read_store(spark, path), "ids_crc32 long", token_store.ids_crc32)


STAGES = [
    ("quality_rules", keep_good_texts),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("token_store", encode_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``base``; each result is written before the next stage."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base), name)
    return docs
