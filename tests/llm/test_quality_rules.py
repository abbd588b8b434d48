import re
from collections import Counter

import pandas as pd

from eventide.llm import quality_rules as Q

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Texts made up for the tests, odd ones among them.
TEXTS = [
    None, "", " ", "\n\n", "one", "a b c a b c a b c", "x\nx\n x\nx\r\n\ny", "äö €uro x # $ %& |<>*",
    "tab\tand\x0bvertical\x0cfeed", "a b a b a b a", "line one\nline two\nline one", "#" * 3000 + " " + "w " * 4000,
    "no end\nno end", "  　x x x x",
]


def counts(text):
    words = WORD.findall(text or "")
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }


def test_counts_equal_a_direct_count(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    got = {r["doc_id"]: r["counts"].asDict() for r in Q.text_counts(docs, ["doc_id"]).collect()}
    assert got == {i: counts(t) for i, t in rows}


def test_upper_bound_is_exact():
    assert abs(Q.upper_bound(0, 100, 0.05) - (1 - 0.05 ** (1 / 100))) < 1e-9
    assert Q.upper_bound(5, 5, 0.05) == 1.0
    assert 0.0 < Q.upper_bound(3, 1000, 0.01) < 0.02


def test_cutoff_rejects_bad_and_spares_good():
    steps = pd.DataFrame({"step": range(10), "good": [500] * 8 + [0, 0], "bad": [0] * 7 + [5, 20, 20]})
    assert Q.choose_cutoff(steps, 0.01, 0.01) == 8
    assert Q.choose_cutoff(steps.assign(good=steps["good"] // 100), 0.01, 0.01) is None


def test_verdicts_on_labelled_junk(spark):
    good = "the quick brown fox %d jumps over lazy dogs and runs far away to hide " * 6
    junk = "# $ % & word %d | < > * symbols everywhere in this text for no reason " * 6
    rows = [(i, (junk if i % 4 == 0 else good).replace("%d", "{}").format(*[i * 7 + k for k in range(6)]), "en") for i in range(4000)]
    rows = [(i, t + " ".join(f"w{i}x{k}" for k in range(200)), c) for i, t, c in rows] + [(None, None, None), (9000, "short", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(4000)] + [(None, 1), (1, None)], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in Q.quality_verdicts(docs, labels).collect()}
    assert len(found) == 4002
    assert not found[9000]["kept"] and found[9000]["base_failed"]
    assert all(found[i]["kept"] == (i % 4 != 0) for i in range(4000))
    whole = docs.withColumn("counts", docs["doc_id"]).withColumn("stratum", docs["lang"])
    kept = Q.keep_good(whole, labels)
    assert kept.columns == whole.columns and kept.count() == 3000
    assert Q.keep_good(docs.limit(0), labels).count() == 0
    assert Q.quality_verdicts(docs, labels.limit(0)).where("kept").count() == 4000


def test_some_hundred_good_documents_per_language_suffice(spark):
    """Made-up counts: 900 good documents in two languages, 200 in a third; bad ones have many symbols or long words."""
    rows = []
    for stratum, n in (("a", 900), ("b", 900), ("c", 200)):
        for i in range(n):
            rows.append((len(rows), stratum, (100, 450 + i % 100, i % 3, 0, 0), 1))
            if i % 5 == 0:
                rows.append((len(rows), stratum, (100, 500, 90, 0, 0) if i % 2 else (100, 1500, 0, 0, 0), 0))
    kind = ", ".join(f"{c}: bigint" for c in Q.COUNTS)
    table = spark.createDataFrame(rows, f"doc_id long, stratum string, counts struct<{kind}>, quality int")
    cutoffs = Q.fit_cutoffs(table.drop("quality"), table.select("doc_id", "quality"))
    kept = {(r["stratum"], r["quality"]): r["n"] for r in Q.judge(table, cutoffs).where("kept").groupBy("stratum", "quality").agg(Q.F.count("*").alias("n")).collect()}
    assert kept == {("a", 1): 900, ("b", 1): 900, ("c", 1): 200, ("c", 0): 40}
