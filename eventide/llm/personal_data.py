"""Find personal data by weak supervision.

Patterns propose spans. Labelers vote on each: its own form (a checksum, a valid
range), a gazetteer of words that name such data, and the signs around it. Expectation-
maximisation over the counts of vote combinations estimates how reliable each labeler
is, without labelled text. The estimates then train the final classifier, a naive
Bayes model over votes and the span's shape, which decides on the spans that the base
patterns leave open. Spans of the base patterns always count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import staged

# Repeated groups are possessive: nothing follows them, and long matches then need no deep stack.
# Kinds in the order in which spans with the same start are listed.
KINDS = ["email", "ip", "card", "phone"]
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Wider patterns; their spans count only if the classifier accepts them.
WIDER = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++ ?(?:\(at\)|\[at\]) ?[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "phone": r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?![0-9])",
}
# Words that name the data that follows.
NAMES = {
    "email": r"(?i)\b(e-?mail|mail|contact|write|reach)\b",
    "ip": r"(?i)\b(ip|host|address|server|login)\b",
    "card": r"(?i)\b(card|visa|mastercard|credit|payment|paid)\b",
    "phone": r"(?i)\b(phone|tel|telephone|call|mobile|fax|whatsapp)\b",
}
# Words that name other numbers and codes.
OTHER_NAMES = (
    r"(?i)\b(order|invoice|receipt|isbn|issn|version|release|build|serial|article|item|part|model|page|section|"
    r"chapter|figure|table|price|total|score|date)\b"
)
CONTEXT = 40
ROUNDS = 30


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _luhn(span: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    digits = F.reverse(_digits(span))
    value = lambda i: F.substring(digits, i, F.lit(1)).cast("int")
    doubled = lambda i: F.when(i % 2 == 0, value(i) * 2 - F.when(value(i) > 4, 9).otherwise(0)).otherwise(value(i))
    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(places, F.lit(0), lambda total, i: total + doubled(i)) % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    """The base check of each kind."""
    n = F.length(_digits(span))
    if kind == "ip":
        return F.forall(F.split(span, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3) & F.forall(
            F.split(span, r"\."), lambda part: F.coalesce(F.right(part, F.lit(9)).cast("int"), F.lit(0)) <= 255
        )
    if kind == "card":
        # Most runs of digits are too short; the checksum is only taken of the others.
        return F.when((n >= 12) & (n <= 19), _luhn(span)).otherwise(False)
    return (n >= 9) & (n <= 15) if kind == "phone" else F.lit(True)


def _spans(docs: DataFrame, kind: str, pattern: str, hint: str, base: bool) -> DataFrame:
    """doc_id, kind, start, end, span, left and right context of each match in texts that contain ``hint``.

    A match starts where the pieces and matches before it end; both are listed, and
    a running sum over each document's matches gives the places.
    """
    text = docs.where(F.col("text").rlike(hint)).select("doc_id", "text")
    both = F.arrays_zip(
        F.split("text", pattern, -1).alias("piece"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("span")
    )
    sized = F.transform(both, lambda m: F.struct(
        F.length(m["piece"]).alias("gap"), F.coalesce(F.length(m["span"]), F.lit(0)).alias("size"), m["span"].alias("span"),
        F.right(m["piece"], F.lit(CONTEXT)).alias("left"), F.left(m["piece"], F.lit(CONTEXT)).alias("right"),
    ))
    placed = F.aggregate(
        sized,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int, span: string, left: string>>").alias("found")),
        lambda a, m: F.struct(
            (a["at"] + m["gap"] + m["size"]).alias("at"),
            F.when(m["span"].isNull() | ~_valid(kind, m["span"]) if base else m["span"].isNull(), a["found"]).otherwise(
                F.concat(a["found"], F.array(F.struct(
                    (a["at"] + m["gap"]).alias("start"), (a["at"] + m["gap"] + m["size"]).alias("end"), m["span"].alias("span"), m["left"].alias("left"),
                )))
            ).alias("found"),
        ),
        lambda a: a["found"],
    )
    return text.select("doc_id", F.lit(kind).alias("kind"), F.lit(base).alias("base"), F.explode(placed).alias("m")).select("doc_id", "kind", "base", "m.*")


def candidates(docs: DataFrame) -> DataFrame:
    """Base and wider spans with three votes each: 1 for, 0 against, null abstains."""
    hints = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]{2}|[0-9][ -][0-9]", "phone": r"\+[0-9]"}
    found = [_spans(docs, kind, PATTERNS[kind], hints[kind], True) for kind in KINDS]
    found += [_spans(docs, kind, WIDER[kind], {"email": r"[(\[]at[)\]]", "phone": "[0-9]{3}[-. ][0-9]{4}"}[kind], False) for kind in WIDER]
    spans = found[0]
    for more in found[1:]:
        spans = spans.union(more)
    named, form = F.lit(False), F.lit(False)
    for kind in KINDS:
        named = F.when(F.col("kind") == kind, F.col("left").rlike(NAMES[kind])).otherwise(named)
    form = F.when(F.col("kind") == "email", F.col("span").rlike(r"\.[A-Za-z]{2,6}$")).otherwise(~F.col("span").rlike(r"(\d)\1{5}"))
    return spans.withColumns({
        "v_form": form.cast("int"),
        # The gazetteer votes against a span if the words before it name something else.
        "v_name": F.when(named, 1).when(F.col("left").rlike(OTHER_NAMES), 0),
        "v_context": F.when(F.col("left").rlike(r"[0-9A-Za-z#=/_-]$"), 0).when(F.col("left").rlike(r"(^|[\s(:,;<])$"), 1),
        "v_pattern": F.col("base").cast("int"),
    })


VOTES = ["v_form", "v_name", "v_context", "v_pattern"]


def reliabilities(counts: list[tuple[tuple[int | None, ...], int]]) -> tuple[float, list[tuple[float, float]]]:
    """Prior, and for each labeler its chance to vote 1 on true and on false spans, by expectation-maximisation.

    ``counts`` has each combination of votes once: at most 3 to the number of labelers.
    """
    prior, rates = 0.7, [(0.8, 0.3)] * len(VOTES)
    for _ in range(ROUNDS):
        shares = [(votes, n, posterior(prior, rates, votes)) for votes, n in counts]
        total = sum(n for _, n in counts)
        prior = min(0.99, max(0.01, (sum(n * p for _, n, p in shares) + 1) / (total + 2)))
        for k in range(len(VOTES)):
            cast = [(v[k], n * p, n * (1 - p)) for v, n, p in shares if v[k] is not None]
            rates[k] = tuple((sum(x[i] for x in cast if x[0]) + 1) / (sum(x[i] for x in cast) + 2) for i in (1, 2))
    return prior, rates


def posterior(prior: float, rates: list[tuple[float, float]], votes: tuple[int | None, ...]) -> float:
    """Chance that a span with these votes is true."""
    odds = math.log(prior / (1 - prior))
    for (hit, false), vote in zip(rates, votes):
        if vote is not None:
            odds += math.log(hit / false if vote else (1 - hit) / (1 - false))
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def classified(spans: DataFrame) -> DataFrame:
    """``spans`` with ``score``, the classifier's log-odds that a span is personal data.

    The classifier learns from the estimated chances: for each kind and feature value
    it adds the log-ratio of true to false spans that have it.
    """
    kinds = {}
    for row in spans.groupBy("kind", *VOTES).count().collect():  # at most 4 * 3 ** 4 rows
        kinds.setdefault(row["kind"], []).append((tuple(row[v] for v in VOTES), row["count"]))
    chances = []
    for kind, counts in kinds.items():
        prior, rates = reliabilities(counts)
        chances += [(kind, *votes, posterior(prior, rates, votes)) for votes, _ in counts]
    schema = "kind string, " + ", ".join(f"{v} int" for v in VOTES) + ", chance double"
    table = spans.sparkSession.createDataFrame(chances, schema)
    same = (spans["kind"] == table["kind"])
    for v in VOTES:
        same &= spans[v].eqNullSafe(table[v])
    judged = spans.join(F.broadcast(table), same).select(*[spans[c] for c in spans.columns], "chance")
    shape = F.substring(F.regexp_replace(F.regexp_replace(F.regexp_replace("span", "[0-9]+", "0"), r"[^\x00-\x7F]|[A-Za-z]+", "a"), "(a0|0a)+", "a"), 1, 12)
    features = F.array(
        F.concat(F.lit("shape:"), shape), F.concat(F.lit("digits:"), F.length(_digits(F.col("span")))),
        *[F.concat(F.lit(f"{v}:"), F.coalesce(F.col(v).cast("string"), F.lit("-"))) for v in VOTES],
    )
    judged = judged.withColumn("features", features)
    weights = judged.select("kind", "chance", F.explode("features").alias("feature")).groupBy("kind", "feature").agg(
        F.sum("chance").alias("true"), F.sum(1 - F.col("chance")).alias("false")
    )
    totals = judged.groupBy("kind").agg(F.sum("chance").alias("all_true"), F.sum(1 - F.col("chance")).alias("all_false"))
    weights = staged(weights.join(totals, "kind").select(
        "kind", "feature", F.log((F.col("true") + 1) / (F.col("all_true") + 2) / ((F.col("false") + 1) / (F.col("all_false") + 2))).alias("weight"),
        F.log((F.col("all_true") + 1) / (F.col("all_false") + 1)).alias("bias"),
    ), "span-weights")
    # Only spans that no base pattern has settled need a score.
    open_ = judged.where(~F.col("base")).withColumn("feature", F.explode("features")).join(weights, ["kind", "feature"])
    scored = open_.groupBy("doc_id", "kind", "start", "end", "base").agg((F.first("bias") + F.sum("weight")).alias("score"))
    return spans.where("base").select("doc_id", "kind", "start", "end", "base", F.lit(None).cast("double").alias("score")).union(
        scored.select("doc_id", "kind", "start", "end", "base", "score")
    )


def personal_spans(docs: DataFrame) -> DataFrame:
    """doc_id, kind, start, end (code points, end exclusive), base and score of each span found.

    Added spans lie apart from base spans of the same kind. Null texts have none; rows
    with a null doc_id are left out.
    """
    spans = staged(candidates(docs.where("doc_id is not null")), "span-candidates")
    own = spans.where("base").select("doc_id", "kind", F.col("start").alias("a"), F.col("end").alias("b"))
    free = spans.where("not base").join(own, ["doc_id", "kind"], "left").groupBy("doc_id", "kind", "start", "end").agg(
        F.coalesce(F.bool_or((F.col("start") < F.col("b")) & (F.col("a") < F.col("end"))), F.lit(False)).alias("taken")
    ).where("not taken").drop("taken")
    found = classified(spans)
    added = found.where("not base and score > 0").join(free, ["doc_id", "kind", "start", "end"], "left_semi")
    return found.where("base").union(added.select(*found.columns))


def per_document(docs: DataFrame) -> DataFrame:
    """doc_id and arrays ``base_spans`` and ``spans`` of kind:start:end, in order, for every row of ``docs``."""
    turn = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    entry = F.struct("start", turn.alias("turn"), F.concat_ws(":", "kind", "start", "end").alias("text"))
    texts = lambda spans: F.transform(F.sort_array(spans), lambda s: s["text"])
    found = personal_spans(docs.select("doc_id", "text")).distinct().groupBy("doc_id").agg(
        texts(F.collect_list(F.when(F.col("base"), entry))).alias("base_spans"), texts(F.collect_list(entry)).alias("spans"),
    )
    none = F.array().cast("array<string>")
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("base_spans", none).alias("base_spans"), F.coalesce("spans", none).alias("spans")
    )
