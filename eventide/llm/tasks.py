"""Ready-to-run corpus jobs over a folder of tables.

Each function takes a session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet``, works on the
whole table and returns one row per document (or page).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    decontamination, mixing, near_duplicates, personal_data, quality_rules, repeated_bytes,
    repeated_lines, repeated_text, token_alignment, token_counts, token_store, url_filter, whitening,
)
from eventide.llm.storage import read_table, staged
from eventide.session import new_run_dir
from eventide.tables import table_path


def judge_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts, base verdict and final verdict of the quality rules for every document."""
    verdicts = quality_rules.quality_verdicts(
        read_table(spark, base, "documents"), read_table(spark, base, "labels")
    )
    return verdicts.select("doc_id", "counts.*", "base_failed", "kept")


def encode_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place, length and checksum, read back from a written token store."""
    path = new_run_dir(spark, "tokens")
    token_store.write_tokens(read_table(spark, base, "documents"), path, token_store.tokenizer_file())
    store = token_store.read_store(spark, path)
    return token_store.per_document(store, "ids_crc32 long", token_store.ids_crc32)


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """How often the mix takes each document; sources weigh 5, 2, 1 in turn and repeat at most 3 times."""
    docs = read_table(spark, base, "documents")
    sized = staged(docs.select("doc_id", "source", mixing.n_words().alias("size")), "document-sizes")
    plan = mixing.plan_mix(sized, mixing.cycled_weights(sized))
    taken = mixing.repetitions(sized, plan)
    return taken.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )


def decontaminate(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document inside benchmark passages, and whether they make it contaminated."""
    docs, benchmark = read_table(spark, base, "documents"), read_table(spark, base, "benchmark")
    found = decontamination.with_contamination(docs, benchmark, ["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Each document's group of texts that share four fifths of their four-word shingles."""
    docs = read_table(spark, base, "documents").select(F.col("doc_id").alias("id"), "text")
    found = near_duplicates.near_duplicates(docs, near_duplicates.word_shingles(4))
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def filter_urls(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page by its URL."""
    found = url_filter.judged_urls(read_table(spark, base, "pages"), URL_RULES)
    return found.select("page_id", "host", "path", "rule", "verdict", "score")


def remove_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document, those in passages that occur earlier, and a digest of the rest."""
    return repeated_text.removed_words(
        read_table(spark, base, "documents"), "n_words long, n_removed long, kept_sha256 string", repeated_text.repeat_digest
    )


def find_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Number of mail addresses, IP addresses, card and phone numbers of each document, and where they are."""
    found = personal_data.per_document(read_table(spark, base, "documents"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s.startswith(kind + ":"))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(F.array_join("base_spans", ","), 256).alias("base_sha256"),
        F.array_join("spans", ",").alias("spans"),
    )


def remove_similar_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of each document, those similar to an earlier one anywhere, and a digest of the rest."""
    found = repeated_lines.with_lines_kept(read_table(spark, base, "documents"))
    return found.select("doc_id", "n_lines", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_bytes(spark: SparkSession, base: str) -> DataFrame:
    """Bytes of each document, those in passages found anywhere else, and a digest of the rest."""
    return repeated_bytes.removed_bytes(
        read_table(spark, base, "documents"), "n_bytes long, n_removed long, n_spans long, kept_sha256 string", repeated_bytes.byte_digest
    )


def count_tokens(spark: SparkSession, base: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a context of ``limit`` tokens."""
    counted = token_counts.with_token_counts(read_table(spark, base, "documents"), token_store.tokenizer_file())
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return counted.select("doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def align_tokenizers(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two tokenizers meet in each document, and how well its links fit all documents."""
    return token_alignment.aligned_tokens(
        read_table(spark, base, "documents"), token_store.tokenizer_file(), token_store.tokenizer_file("piece_bpe_32k.model"),
        "groups_sha256 string", lambda groups: hashlib.sha256(groups).hexdigest() if groups else "",
    )


def whiten_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Each embedding on the four leading components, scaled to unit variance."""
    white = whitening.whitened(spark.read.parquet(table_path(base, "embeddings")).select("vec_id", "embedding"))
    return white.select(
        "vec_id", "white.component", "white.n", F.col("white.deviation").cast("long").alias("deviation"),
        F.col("white.value").alias("whitened"), "white.explained", "white.identity_error",
    )
