"""Keep one of each group of similar lines.

Equal lines are one line from the start. Signatures of character shingles, cut into
many short bands, propose similar ones; exact Jaccard similarity confirms them, and
the connected lines form groups, of which the first line in document order stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.near_duplicates import char_shingles, linked_texts
from eventide.llm.storage import bucketed, staged

# Short, so that a changed letter or word leaves most shingles of an ordinary line as they are.
SHINGLE = 5
# A pair of lines at a similarity of 0.8 is missed once in 700 times, one at 0.9 once in 80 million.
# Unlike lines share some short shingles too; bands of seven values keep most of them apart.
BANDS = (28, 7)


def lines(docs: DataFrame) -> DataFrame:
    """doc_id, at, line and id (a hash of the line) of each line with a visible character."""
    parts = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return parts.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("id", F.xxhash64("line"))


def lines_at(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``places`` (id, place and others) with the ``text`` of their lines, read from ``docs``.

    Only the places are moved if ``docs`` is in buckets of ``doc_id``.
    """
    wanted = places.groupBy("place.doc_id").agg(F.collect_list(F.struct(*places.columns)).alias("wanted"))
    found = F.transform(F.array(F.split("text", "\n")), lambda parts: F.transform(
        "wanted", lambda w: F.struct(w.alias("w"), F.get(parts, w["place"]["at"]).alias("text"))
    ))[0]
    found = docs.join(wanted, "doc_id").select(F.explode(found).alias("f")).select("f.w.*", "f.text")
    # Documents of one id have different lines at a place.
    return found.where(F.xxhash64("text") == F.col("id"))


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id and the numbers of the lines that repeat a similar earlier one.

    Earlier means in a document of a smaller id, or before in the same one. Similar
    are lines that share at least ``percent`` / 100 of their shingles, A to Z in lower
    case, and lines that other lines connect.
    """
    place = F.struct("doc_id", "at")
    distinct = lines(docs).groupBy("id").agg(F.min(place).alias("place"), F.count("*").alias("n"))
    distinct = staged(distinct, "distinct-lines")
    texts = lines_at(docs, distinct.select("id", "place"))
    fetch = lambda near: lines_at(docs, near.join(distinct.select("id", "place"), "id"))
    similar = linked_texts(texts, char_shingles(SHINGLE), distinct.count(), percent=percent, bands=BANDS, fetch=fetch)
    # Most lines stand alone; from here on only the others are moved.
    groups = distinct.join(similar, "id", "left").where("component is not null or n > 1")
    groups = staged(groups.select("id", "place", F.coalesce("component", "id").alias("component")), "line-groups")
    first = groups.groupBy("component").agg(F.min("place").alias("first"))
    repeated = groups.join(first, "component").select("id", "first")
    found = lines(docs).select("doc_id", "at", "id").join(repeated, "id").where(place != F.col("first"))
    return found.groupBy("doc_id").agg(F.collect_set("at").alias("repeated"))


def with_lines_kept(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_lines, n_removed and ``kept``, the text left, for every row of ``docs`` (doc_id, text).

    Lines without a visible character stay. A null text is empty; rows with a null
    id are left as they are.
    """
    # In buckets of the document, so that whole texts are shuffled once.
    docs = bucketed(docs.select("doc_id", "text"), "doc_id", "documents")
    found = staged(repeated_lines(docs, percent), "repeated-lines")
    parts = F.split(F.coalesce("text", F.lit("")), "\n")
    kept = F.filter(parts, lambda line, i: ~F.array_contains("repeated", i))
    text = F.when(F.col("repeated").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n"))
    return docs.join(found, "doc_id", "left").select(
        "doc_id", F.size(parts).cast("long").alias("n_lines"),
        F.coalesce(F.size(F.col("repeated")), F.lit(0)).cast("long").alias("n_removed"), text.alias("kept"),
    )
