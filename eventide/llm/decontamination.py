"""Find benchmark passages in documents by a prefix-filtered set join.

A window of 13 item words can only occur in a document that holds the window's
rarest word. So the words of each item are ordered by how often the corpus has
them, and only the rarest word of each window is joined with the documents'
words. Each match places the whole item over an item-sized stretch of the
document; the two are compared word by word, and every run that covers a window
counts.

Items with fewer than 13 words are one window; items and documents without words
match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import staged

WINDOW = 13

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words are runs of digits, letters and signs outside ASCII.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Naming the signs that belong to a word is several times faster than excluding all others.
WORD_ANY_CASE = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def words(text: Column) -> Column:
    """The words of a text with A to Z in lower case; null has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), GAP), "")


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def distinct_items(benchmark: DataFrame) -> DataFrame:
    """item (its words, joined by spaces), words, window length and item_ids."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
    return (
        items.where(F.size("words") > 0)
        .groupBy(F.array_join("words", " ").alias("item"))
        .agg(F.first("words").alias("words"), F.collect_set("item_id").alias("item_ids"))
        .withColumn("window", F.least(F.size("words"), F.lit(WINDOW)))
    )


def prefix_words(items: DataFrame, docs: DataFrame) -> DataFrame:
    """item, place, word: the corpus' rarest word of each window of each item."""
    vocabulary = staged(items.select(F.explode("words").alias("word")).distinct(), "benchmark-words")
    found = docs.select(F.explode(words(F.col("text"))).alias("word")).join(vocabulary, "word")
    counts = staged(found.groupBy("word").count(), "benchmark-word-counts")
    placed = items.select("item", "window", F.posexplode("words").alias("place", "word")).join(counts, "word", "left")
    ranked = placed.groupBy("item", "window").agg(
        F.sort_array(F.collect_list(F.struct("place", F.coalesce("count", F.lit(0)).alias("count"), "word"))).alias("w")
    )
    rarest = F.transform(
        F.sequence(F.lit(1), F.size("w") - F.col("window") + 1),
        lambda s: F.array_min(F.transform(F.slice("w", s, F.col("window")), lambda x: F.struct(x["count"], x["place"], x["word"]))),
    )
    chosen = ranked.select("item", F.explode(F.array_distinct(rarest)).alias("r"))
    # A word that the corpus lacks can't match: its windows occur nowhere.
    return chosen.where("r.count > 0").select("item", "r.place", "r.word")


def occurrences(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item, item_ids, length and starts: where windows of items occur in documents.

    ``starts`` are word numbers in the document; each covers ``length`` words.
    Rows with a null doc_id are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    items = staged(distinct_items(benchmark), "benchmark-items")
    prefix = staged(prefix_words(items, docs), "benchmark-prefix")
    sizes = items.select("item", F.size("words").alias("n"))
    matches = docs.select("doc_id", F.posexplode(words(F.col("text"))).alias("at", "word")).join(prefix, "word")
    placed = matches.select("doc_id", "item", (F.col("at") - F.col("place")).alias("start")).distinct().join(sizes, "item")
    placed = staged(placed.groupBy("doc_id").agg(F.collect_list(F.struct("item", "start", "n")).alias("places")), "placed-items")

    # The item-sized stretch below each placed item; ``skip`` item words lie before the document.
    stretches = bound(words(F.col("text")), lambda w: F.transform("places", lambda p: F.struct(
        p["item"].alias("item"),
        F.greatest(p["start"], F.lit(0)).alias("start"),
        F.greatest(-p["start"], F.lit(0)).alias("skip"),
        F.slice(w, F.greatest(p["start"], F.lit(0)) + 1, p["n"] + F.least(p["start"], F.lit(0))).alias("found"),
    )))
    stretched = docs.join(placed, "doc_id").select("doc_id", F.explode(stretches).alias("s")).select("doc_id", "s.*")
    wanted = F.slice("words", F.col("skip") + 1, F.size("words"))
    equal = F.zip_with("found", wanted, lambda a, b: F.when(a == b, "1").otherwise("0"))
    compared = stretched.join(items, "item").withColumn("equal", F.array_join(equal, ""))
    windows = F.filter(
        F.sequence(F.lit(0), F.length("equal") - F.col("window")),
        lambda s: F.substring(F.col("equal"), s + 1, F.col("window")) == F.repeat(F.lit("1"), F.col("window")),
    )
    return (
        compared.where(F.length("equal") >= F.col("window"))
        .select("doc_id", "item", "item_ids", F.col("window").alias("length"), F.transform(windows, lambda s: s + F.col("start")).alias("starts"))
        .where(F.size("starts") > 0)
    )


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, n_hit (words inside any occurring window) and item_ids, for documents with any."""
    found = staged(occurrences(docs, benchmark), "benchmark-occurrences")
    covered = F.flatten(F.transform("starts", lambda s: F.sequence(s, s + F.col("length") - 1)))
    hits = found.select("doc_id", F.explode(F.array_distinct(covered)).alias("at")).distinct()
    hits = hits.groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    ids = found.select("doc_id", F.explode("item_ids").alias("item_id")).distinct()
    ids = ids.groupBy("doc_id").agg(F.sort_array(F.collect_list("item_id")).alias("item_ids"))
    return hits.join(ids, "doc_id")


def with_contamination(docs: DataFrame, benchmark: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every row of ``docs``, n_words, n_hit, item_ids and ``contaminated``.

    A document is contaminated if at least a twentieth of its words lie in
    occurring windows.
    """
    found = contamination(docs, benchmark).withColumnRenamed("doc_id", "__id")
    counted = docs.select(*[docs[c] for c in keep], docs["doc_id"].alias("__doc"), F.coalesce(
        F.regexp_count(docs["text"], F.lit(WORD_ANY_CASE)), F.lit(0)).cast("long").alias("n_words"))
    hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (
        counted.join(found, F.col("__doc") == F.col("__id"), "left")
        .withColumns({
            "n_hit": hit,
            "item_ids": F.coalesce("item_ids", F.array().cast("array<string>")),
            "contaminated": (hit > 0) & (20 * hit >= F.col("n_words")),
        })
        .drop("__doc", "__id")
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, with all their columns; null ids stay."""
    bad = with_contamination(docs.select("doc_id", "text"), benchmark, ["doc_id"]).where("contaminated")
    return docs.join(staged(bad.select("doc_id").distinct(), "contaminated"), "doc_id", "left_anti").select(*docs.columns)
