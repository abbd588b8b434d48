"""Quality rules whose cutoffs keep the share of wrongly rejected documents in bounds.

Fixed base rules reject texts that are too short or repeat themselves. Further
rules compare one measure of a text with a cutoff. Cutoffs are chosen per
stratum (the language) on labelled documents. One part of them puts the cutoffs of
all rules in one order, from mild to strict. On the rest an exact binomial bound
must show that all cutoffs up to a place in that order together reject few enough
of the good documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventide.llm.storage import staged
from eventide.llm.text_arrays import (
    WHITE_SPACE, before, combine, owner, span_hashes, text_blocks, word_runs,
)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

MIN_WORDS = 50
MAX_REPEATED = 0.5

# Rules reject texts whose measure is high; a measure is a whole number of thousandths.
RULES = ["symbols", "long_words", "short_words", "dup_lines", "repeats"]
STEPS = 1000
# One in so many labelled documents helps to order the cutoffs; the others test them.
ORDERING = 4


def _count(column: pa.Array) -> np.ndarray:
    """The five counts of every text, one row per text."""
    out = np.zeros((len(column), len(COUNTS)), np.int64)
    for a, b, texts in text_blocks(column):
        data, starts, ends = texts.data, texts.starts, texts.ends
        first, last, bounds = texts.words()
        part = out[a:b]
        part[:, 0] = np.diff(bounds)
        solid = ~WHITE_SPACE[data]
        for k, flags in ((1, solid & ((data & 0xC0) != 0x80)), (2, SYMBOLS[data])):
            total = before(flags)
            part[:, k] = total[ends] - total[starts]

        breaks = np.flatnonzero(data == 10)
        line_starts = np.unique(np.concatenate([starts, breaks + 1]))
        line_starts = line_starts[line_starts < len(data)]
        line_ends = np.append(line_starts[1:], len(data))
        line_ends = line_ends - (data[line_ends - 1] == 10)
        has_word = np.searchsorted(first, line_ends) > np.searchsorted(first, line_starts)
        line_starts, line_ends = line_starts[has_word], line_ends[has_word]
        doc = np.searchsorted(ends, line_starts, "right")
        lines = combine(span_hashes(data, line_starts, line_ends), doc.astype(np.uint64))
        _, kept = np.unique(lines, return_index=True)
        n = len(starts)
        part[:, 3] = np.bincount(doc, minlength=n) - np.bincount(doc[kept], minlength=n)

        runs = word_runs(span_hashes(data, first, last), 3)
        doc = owner(bounds, len(first))
        inside = np.flatnonzero(doc[: len(runs)] == doc[2:]) if len(runs) else np.zeros(0, np.int64)
        keys = combine(runs[inside], doc[inside].astype(np.uint64))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(keys), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        covered = np.zeros(len(first) + 2, bool)
        for k in range(3):
            covered[inside[twice] + k] = True
        total = before(covered)
        part[:, 4] = total[bounds[1:]] - total[bounds[:-1]]
    return out


def text_counts(docs: DataFrame, keep: list[str], within: str | None = None, into: str = "counts") -> DataFrame:
    """Columns ``keep`` of ``docs`` and a struct ``into`` with the counts of each whole text.

    The text is the column ``text``, or the field of that name ``within`` a kept struct.

    Words are runs of characters other than space and tab to carriage return.
    A null or empty text has zero counts. Rows stay as they are, repeated ones too.
    """
    kind = StructType([StructField(c, LongType()) for c in COUNTS])
    columns = docs.select(*keep)
    schema = StructType([*columns.schema, StructField(into, kind)])
    if not within:
        columns = docs.select(*keep, docs["text"].alias("__counted_text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(within).field("text") if within else batch.column(len(keep))
            counts = pa.StructArray.from_arrays([pa.array(c) for c in _count(text).T], COUNTS)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], counts], [*keep, into])

    return columns.mapInArrow(count, schema)


def upper_bound(errors: int, n: int, delta: float) -> float:
    """Clopper-Pearson: the largest error rate under which ``errors`` or fewer of ``n`` has probability ``delta``."""
    if errors >= n:
        return 1.0
    k = np.arange(errors + 1)
    ways = math.lgamma(n + 1) - np.array([math.lgamma(i + 1) + math.lgamma(n - i + 1) for i in k])
    low, high = errors / n, 1.0
    for _ in range(50):
        p = (low + high) / 2
        logs = ways + k * math.log(p) + (n - k) * math.log1p(-p) if p < 1 else np.array([-np.inf])
        if np.exp(logs).sum() > delta:
            low = p
        else:
            high = p
    return high


def order_cutoffs(steps: pd.DataFrame) -> list[tuple[str, int]]:
    """Pairs of rule and cutoff; applied one after another, they reject more and more.

    ``steps`` has the good and bad labelled documents per rule and value of its measure.
    The next cutoff is always one of the rule that can still reject the most bad
    documents for each good one.
    """
    tails = {}
    for rule, group in steps.sort_values("step", ascending=False).groupby("rule"):
        useful = (group["bad"] > 0).to_numpy()
        tails[rule] = [group["step"].to_numpy()[useful], *(np.append(0, group[c].cumsum().to_numpy()[useful]) for c in ("good", "bad"))]

    def gain(rule: str, i: int) -> float:
        _, good, bad = tails[rule]
        return max((bad[i + 1 :] - bad[i]) / (good[i + 1 :] - good[i] + 1), default=0.0)

    at = dict.fromkeys(tails, 0)
    gains = {rule: gain(rule, 0) for rule in tails}
    ordered = []
    while any(gains.values()):
        rule = max(gains, key=gains.get)
        ordered.append((rule, int(tails[rule][0][at[rule]])))
        at[rule] += 1
        gains[rule] = gain(rule, at[rule])
    return ordered


def choose_cutoff(steps: pd.DataFrame, max_rate: float, delta: float) -> int | None:
    """The cutoff for one measure in one stratum, or None.

    ``steps`` has the good and bad labelled documents per value of the measure.
    Cutoffs are tested from the mildest on until one can't be shown to reject at
    most ``max_rate`` of the good documents, so that the sequence needs no further
    correction. Of those that pass, the mildest that rejects the most bad ones holds.
    """
    steps = steps.sort_values("step", ascending=False)
    n, good, bad, best, found = int(steps["good"].sum()), 0, 0, 0, None
    for row in steps.itertuples():
        good, bad = good + int(row.good), bad + int(row.bad)
        if n == 0 or good > max_rate * n or upper_bound(good, n, delta) > max_rate:
            break
        if bad > best:
            best, found = bad, int(row.step)
    return found


def base_failed(counts: Column) -> Column:
    """Fewer than 50 words, or over half of them in repeated three-word windows."""
    return (counts["n_words"] < MIN_WORDS) | (
        counts["n_repeat_words"] > MAX_REPEATED * counts["n_words"]
    )


def _steps(counts: Column) -> Column:
    """Map from rule to the measure's step."""
    n = F.greatest(counts["n_words"], F.lit(1))
    values = [
        counts["n_symbols"] / n,
        counts["word_chars"] / n / 20,
        1 - counts["word_chars"] / n / 20,
        counts["n_dup_lines"] / n * 10,
        counts["n_repeat_words"] / n,
    ]
    step = lambda v: F.floor(F.least(F.greatest(v, F.lit(0.0)), F.lit(1.0)) * STEPS).cast("int")
    return F.create_map(*[x for rule, v in zip(RULES, values) for x in (F.lit(rule), step(v))])


def fit_cutoffs(counts: DataFrame, labels: DataFrame, max_rate: float = 0.01, delta: float = 0.05) -> DataFrame:
    """One row per stratum with a map from rule to cutoff.

    ``counts``: doc_id, stratum, counts. ``labels``: doc_id, quality (1 good, 0 bad);
    null ids and qualities are left out. In each stratum all rules together reject at
    most ``max_rate`` of the good documents that pass the base rules; that holds for
    all strata at once with probability 1 - ``delta``.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    orders = F.pmod(F.xxhash64("doc_id"), F.lit(ORDERING)) == 0
    measured = counts.where(~base_failed(F.col("counts"))).join(known, "doc_id")
    measured = staged(measured.select("stratum", "quality", orders.alias("orders"), _steps(F.col("counts")).alias("steps")), "quality-steps")
    good_and_bad = F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")

    def order(group: pd.DataFrame) -> pd.DataFrame:
        found = order_cutoffs(group)
        rows = [(group["stratum"].iloc[0], len(found) - i, rule, cutoff) for i, (rule, cutoff) in enumerate(found)]
        return pd.DataFrame(rows, columns=["stratum", "step", "rule", "cutoff"])

    per_rule = measured.where("orders").select("stratum", "quality", F.explode("steps").alias("rule", "step"))
    per_rule = per_rule.groupBy("stratum", "rule", "step").agg(*good_and_bad)
    # The mildest cutoff has the highest step, the strictest has 1.
    ordered = staged(per_rule.groupBy("stratum").applyInPandas(order, "stratum string, step int, rule string, cutoff int"), "quality-cutoff-order")

    # A document's step is that of the mildest cutoff that rejects it; 0 if none does.
    sequences = ordered.groupBy("stratum").agg(F.collect_list(F.struct("step", "rule", "cutoff")).alias("ordered"))
    rejecting = F.filter("ordered", lambda c: F.element_at("steps", c["rule"]) >= c["cutoff"])
    step = F.coalesce(F.array_max(F.transform(rejecting, lambda c: c["step"])), F.lit(0))
    tested = measured.where("not orders").join(sequences, "stratum").select("stratum", "quality", step.alias("step"))
    tested = staged(tested.groupBy("stratum", "step").agg(*good_and_bad), "quality-tests")
    tests = max(1, tested.select("stratum").distinct().count())

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        last = choose_cutoff(group, max_rate, delta / tests)
        found = [] if last is None else [(group["stratum"].iloc[0], last)]
        return pd.DataFrame(found, columns=["stratum", "last"])

    chosen = tested.groupBy("stratum").applyInPandas(choose, "stratum string, last int")
    cutoffs = ordered.join(chosen, "stratum").where("step >= last").groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))
    return cutoffs.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")
    )


def judge(counted: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``counted`` (with ``stratum`` and ``counts``) and booleans ``base_failed`` and ``kept``."""
    over = F.exists(
        F.map_entries("cutoffs"), lambda c: F.element_at("steps", c["key"]) >= c["value"]
    )
    return (
        counted.withColumn("steps", _steps(F.col("counts")))
        .join(cutoffs, "stratum", "left")
        .withColumn("base_failed", base_failed(F.col("counts")))
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(over, F.lit(False)))
        .drop("steps", "cutoffs")
    )


def quality_verdicts(docs: DataFrame, labels: DataFrame, **bounds: float) -> DataFrame:
    """doc_id, stratum, counts, base_failed and kept for every row of ``docs``.

    ``docs`` has doc_id, text and lang; a null language is a stratum of its own.
    Without labels no cutoff can be shown to be safe, and only the base rules reject.
    """
    counted = staged(with_stratum(text_counts(docs, ["doc_id", "lang"])), "quality-counts")
    return judge(counted, fit_cutoffs(counted, labels, **bounds))


def with_stratum(df: DataFrame, language: str = "lang") -> DataFrame:
    return df.withColumn("stratum", F.concat(F.lit("lang:"), F.coalesce(F.col(language), F.lit("")))).drop(language)


def keep_good(docs: DataFrame, labels: DataFrame, **bounds: float) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    counted = staged(with_stratum(text_counts(docs, ["doc_id", "lang"])), "quality-counts")
    cutoffs = staged(fit_cutoffs(counted, labels, **bounds), "quality-cutoffs")
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    judged = judge(with_stratum(text_counts(whole, ["doc"], within="doc").withColumn("lang", F.col("doc.lang"))), cutoffs)
    return judged.where("kept").select("doc.*")
