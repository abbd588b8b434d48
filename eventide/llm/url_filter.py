"""Decide on URLs by host rules, and by character language models where no rule fits.

URLs that rules accept train one variable-order Markov model, those they reject
another. The models never see the parts of a URL that rules look at, or they would
only learn the rules again, and count what a host repeats on all its pages once. A
URL's score is the mean log-likelihood ratio of its characters. The cutoff is
calibrated on accepted URLs, scored by models that have not seen their hosts.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import staged

ORDER = 5
PRIOR = 4.0
SIGNS = 128
FOLDS = 8
START, END = "\x02", "\x03"

Rule = tuple[str, str]  # verdict and host/path, such as ("block", "example.com/de/")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both are empty without a ``://``."""
    at = F.instr(F.coalesce(url, F.lit("")), "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def with_rule(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``rule`` and ``decided``: the longest rule that fits and its verdict, or null.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    rule, decided = F.lit(None).cast("string"), F.lit(None).cast("string")
    for verdict, text in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule, decided = F.when(fits, text).otherwise(rule), F.when(fits, verdict).otherwise(decided)
    return pages.withColumns({"rule": rule, "decided": decided})


def without_rule_parts(rules: list[Rule]) -> Column:
    """Host and path without what rules may decide by.

    That is the host's last name, with names before it that rules mention, and as
    many of the path's first folders as the deepest rule has.
    """
    parts = [text.partition("/") for _, text in rules]
    names = "|".join(sorted({re.escape(name) for host, _, _ in parts for name in host.split(".")}))
    depth = max((path.count("/") for _, _, path in parts), default=0)
    return F.concat(
        F.regexp_replace("host", rf"(?:(?:^|\.)(?:{names}))*(?:^|\.)[^.]*$", ""),
        F.regexp_replace("path", rf"^(?:/[^/]*(?=/)){{0,{depth}}}", ""),
    )


def _unsent(table: DataFrame) -> DataFrame:
    """For joins with a table that grows with the URLs: merged in tasks, never collected and sent by Spark's driver.

    Short texts take many times their stored size in memory, so Spark would take the table for a small one.
    """
    return table.hint("merge")


def _grams(texts: DataFrame, *columns: str) -> DataFrame:
    """Each place's character with the four before it."""
    padded = F.concat(F.lit(START * ORDER), "text", F.lit(END))
    places = F.sequence(F.lit(1), F.length("text") + 2)
    return texts.select(*columns, F.explode(F.transform(places, lambda i: F.substring(padded, i, F.lit(ORDER)))).alias("gram"))


def gram_scores(texts: DataFrame) -> DataFrame:
    """fold, gram and score: log-likelihood ratio of its last character, accepted over rejected.

    ``texts`` has text, host, fold and decided. The models of a fold are trained on
    the decided texts of all others. Each order's estimate leans on the next shorter
    context, the more the rarer the context is.
    """
    of = lambda verdict: F.count(F.when(F.col("decided") == verdict, 1)).alias(verdict)
    trained = texts.where("decided is not null")
    seen = staged(_grams(trained, "decided", "fold", "host").distinct().groupBy("gram", "fold").agg(of("allow"), of("block")), "url-grams")
    tails = F.transform(F.sequence(F.lit(0), F.lit(ORDER)), lambda k: F.substring(F.col("gram"), F.lit(ORDER + 1) - k, k))
    others = lambda verdict: F.array(*[F.sum(F.when(F.col("fold") != f, F.col(verdict)).otherwise(0)) for f in range(FOLDS + 1)]).alias(verdict)
    counts = seen.select(F.explode(tails).alias("part"), "fold", "allow", "block").groupBy("part").agg(others("allow"), others("block"))
    counts = staged(counts, "url-gram-parts")
    # For each length: the gram's tail, and the same without its last character.
    parts = F.array(*[F.substring("gram", ORDER + 1 - k, k - c) for k in range(1, ORDER + 1) for c in (0, 1)])
    wanted = _grams(texts, "fold").distinct().select("fold", "gram", F.posexplode(parts).alias("k", "part")).join(_unsent(counts), "part", "left")
    count = lambda verdict, k: F.coalesce(F.max(F.when(F.col("k") == k, F.get(verdict, "fold"))), F.lit(0))
    logs = {
        verdict: F.log(reduce(
            lambda p, k: (count(verdict, 2 * k) + PRIOR * p) / (count(verdict, 2 * k + 1) + PRIOR), range(ORDER), F.lit(1 / SIGNS)
        ))
        for verdict in ("allow", "block")
    }
    return wanted.groupBy("fold", "gram").agg((logs["allow"] - logs["block"]).alias("score"))


def judged_urls(pages: DataFrame, rules: list[Rule], max_blocked: float = 0.01) -> DataFrame:
    """page_id, host, path, rule, score and verdict of every row of ``pages`` (page_id, url).

    The score is null where a rule decides. Without a rule a URL is blocked if it looks
    more like rejected URLs (a score below 0) and its score is below that of all but
    ``max_blocked`` of the accepted URLs; with few of these, below that of all.
    If rules reject or accept none, all such URLs are allowed; so are null ones and
    those of which nothing is left without the parts that rules look at.
    """
    host, path = host_and_path(F.col("url"))
    parsed = with_rule(pages.select("page_id", host.alias("host"), path.alias("path")), rules)
    parsed = parsed.withColumn("text", without_rule_parts(rules))
    # Each distinct text counts once. Its number stands for it where its places are scored one by one.
    # Decided hosts are dealt to folds; all others are in one of their own, whose models see all decided hosts.
    fold = F.when(F.col("decided").isNull(), FOLDS).otherwise(F.pmod(F.xxhash64("host"), F.lit(FOLDS))).cast("int")
    texts = parsed.where("text != ''").withColumn("fold", fold).select("text", "host", "fold", "decided").distinct()
    texts = staged(texts.withColumn("id", F.monotonically_increasing_id()), "url-texts")
    scores = staged(gram_scores(texts), "url-gram-scores")
    judgeable = texts.where("decided is null or decided = 'allow'")
    means = _grams(judgeable, "id", "fold").join(_unsent(scores), ["fold", "gram"]).groupBy("id").agg(F.avg("score").alias("score"))
    scored = staged(judgeable.join(_unsent(means), "id").select("text", "host", "decided", "score"), "url-scores")
    rejects = bool(texts.where("decided = 'block'").limit(1).count())
    cutoff = scored.where("decided = 'allow'").agg(F.percentile_approx("score", max_blocked, 10000)).first()[0]
    open_ = scored.where("decided is null").select(F.col("text").alias("__text"), F.col("host").alias("__host"), "score")
    same = F.col("decided").isNull() & (F.col("text") == F.col("__text")) & (F.col("host") == F.col("__host"))
    judged = parsed.join(_unsent(open_), same, "left")
    low = F.col("score") < min(cutoff, 0.0) if rejects and cutoff is not None else F.lit(False)
    verdict = F.coalesce("decided", F.when(low, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", "score", verdict.alias("verdict"))
