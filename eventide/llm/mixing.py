"""Mix sources to target weights without repeating any source too often.

Capped water-filling: every source gets words in proportion to its weight; a
source whose share exceeds ``max_epochs`` times its size is clamped there, and
the excess goes to the others by weight until no share is above its cap. A
source's documents are then taken whole as often as its share fits in its size,
and a seeded choice of them once more for the rest.

Everything is a DataFrame of one row per source, or per source and hash bucket;
documents are only read to measure them and joined once with their source's row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.storage import staged

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 1 << 16
FILLING_STEPS = 4


def n_words(text: str = "text") -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Distinct ``source`` values in code point order, null last, with the weights in turn."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*map(F.lit, weights))
    return sources.select("source").distinct().withColumn("weight", F.get(values, turn % len(weights)))


def share_out(sources: DataFrame, budget_share: float = 1.0, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size, weight).

    The targets add up to ``budget_share`` of all sizes, or to all caps where
    these are lower. A source without a positive weight or size gets 0.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    budget = float(sources.agg(F.sum("source_size")).first()[0] or 0) * budget_share
    level, clamped = 0.0, -1
    while True:
        # Clamped sources give back what is above their cap; the level for the others rises.
        over = (weight * level >= cap) | (weight == 0)
        row = sources.agg(
            F.sum(F.when(over & (weight > 0), cap)).alias("held"),
            F.sum(F.when(~over, weight)).alias("weight"),
            F.count(F.when(over, 1)).alias("n"),
        ).first()
        if not row["weight"] or row["n"] == clamped:
            break
        level, clamped = (budget - (row["held"] or 0.0)) / row["weight"], row["n"]
    return sources.withColumn("target", F.least(cap, weight * level))


def _bucket(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(BUCKETS))


def plan_mix(sized: DataFrame, weights: DataFrame, seed: int = 7, **limits: float) -> DataFrame:
    """One row per source: source_size, target, ``whole`` repetitions and the seeded choice.

    ``sized`` has doc_id, source and size. ``chosen`` lists steps (most, upto): a
    document is taken once more if, for any step, its size is at most ``most`` and
    its hash bucket at most ``upto``. The first step fills the share in bucket
    order up to the first bucket that is too large, the next ones fill what is
    left with smaller documents.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = totals.join(weights.withColumnRenamed("source", "__s"), F.col("source").eqNullSafe(F.col("__s")), "left")
    plan = staged(weighted.drop("__s"), "source-sizes")
    plan = share_out(plan, **limits)
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)) + 1e-9)
    plan = plan.drop("weight").withColumns({
        "whole": whole.cast("int"),
        "left": F.col("target") - whole * F.col("source_size"),
        "chosen": F.array().cast("array<struct<most: double, upto: long>>"),
    })
    for _ in range(FILLING_STEPS):
        plan = staged(plan, "mix-plan")
        open_ = _with_plan(sized, plan).where((F.col("size") > 0) & (F.col("size") <= F.col("left")) & ~_is_chosen(seed))
        filled = open_.groupBy("source", _bucket(seed).alias("upto")).agg(F.sum("size").alias("n"), F.first("left").alias("most"))
        running = F.sum("n").over(Window.partitionBy("source").orderBy("upto"))
        step = (
            filled.withColumn("n", running).where("n <= most")
            .groupBy("source").agg(F.max("n").alias("n"), F.max("upto").alias("upto"), F.first("most").alias("most"))
            .withColumnRenamed("source", "__s")
        )
        more = F.when(F.col("n").isNotNull(), F.array(F.struct("most", "upto"))).otherwise(F.array())
        plan = plan.join(step, F.col("source").eqNullSafe(F.col("__s")), "left").select(
            "source", "source_size", "target", "whole",
            (F.col("left") - F.coalesce("n", F.lit(0))).alias("left"), F.concat("chosen", more).alias("chosen"),
        )
    return staged(plan.drop("left"), "mix-plan")


def _is_chosen(seed: int) -> Column:
    return F.exists("chosen", lambda s: (F.col("size") <= s["most"]) & (_bucket(seed) <= s["upto"]))


def _with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Documents with the columns of their source's row; a null source is a source too."""
    own = plan.withColumnRenamed("source", "__s")
    return docs.join(own, docs["source"].eqNullSafe(own["__s"]), "left").drop("__s")


def repetitions(sized: DataFrame, plan: DataFrame, seed: int = 7) -> DataFrame:
    """``sized`` with source_size, target and ``copies``, the number of times a document is taken."""
    copies = F.col("whole") + F.when(_is_chosen(seed), 1).otherwise(0)
    return _with_plan(sized, plan).withColumn("copies", copies).drop("whole", "chosen")


def mixed(docs: DataFrame, weights: DataFrame, seed: int = 7, **limits: float) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with all their columns.

    Texts without words are never taken.
    """
    sized = docs.select("doc_id", "source", n_words().alias("size"))
    plan = plan_mix(staged(sized, "document-sizes"), weights, seed, **limits)
    whole = docs.select("doc_id", "source", n_words().alias("size"), F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    taken = repetitions(whole, plan, seed).where("size > 0 and copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
