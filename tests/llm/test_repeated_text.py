import random
import re

import numpy as np

from eventide.llm import repeated_text as R

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def direct(rows):
    """Kept words of each text, by looking up every window in those before it."""
    seen, kept = set(), {}
    for i, text in sorted(rows):
        words = WORD.findall(text or "")
        gone = set()
        for s in range(len(words) - 19):
            window = tuple(words[s : s + 20])
            gone |= set(range(s, s + 20)) if window in seen else set()
            seen.add(window)
        kept[i] = " ".join(w for k, w in enumerate(words) if k not in gone)
    return kept


def test_least_in_window():
    values = np.random.default_rng(2).integers(0, 9, 200).astype(np.uint64)
    for width in (1, 2, 3, 7, 16):
        want = [i + int(np.argmin(values[i : i + width])) for i in range(200 - width + 1)]
        assert R.least_in_window(values, width).tolist() == want


def test_equals_a_direct_search(spark):
    rng = random.Random(4)
    pool = [[rng.choice("a b C é dd x9".split()) + str(rng.randint(0, 99)) for _ in range(rng.randint(15, 70))] for _ in range(12)]
    rows = [(0, None), (1, ""), (2, "a " * 19), (3, "a " * 20), (4, "b " * 21), (5, "b\t" * 90), (6, "A " * 20)]
    for i in range(7, 220):
        words = []
        for _ in range(rng.randint(0, 5)):
            p = rng.choice(pool)
            a = rng.randint(0, 10)
            words += p[a : a + rng.randint(5, 60)] if rng.random() < 0.6 else [str(rng.random()) for _ in range(9)]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(words)))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("at", R.F.lit("")).repartition(5)
    got = {r["doc_id"]: r["text"] for r in R.without_repeats(docs).collect()}
    assert got == direct(rows)
    assert R.without_repeats(docs.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, "a " * 30), (1, "b c " * 15), (1, "b c " * 15)], "doc_id long, text string")
    assert R.without_repeats(odd).count() == 2
