import random
import re
import time

from eventide.llm import decontamination as D

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def direct(text, items):
    """Hit words and items by comparing every window with every place."""
    w, hit, found = words(text), set(), set()
    for item_id, item in items:
        v = words(item)
        n = min(13, len(v))
        for s in range(len(v) - n + 1 if n else 0):
            for at in range(len(w) - n + 1):
                if w[at : at + n] == v[s : s + n]:
                    hit |= set(range(at, at + n))
                    found.add(str(item_id))
    return len(w), len(hit), sorted(found)


def test_equals_a_direct_comparison(spark):
    rng = random.Random(3)
    pick = lambda n: [rng.choice("a b c d e f g h É é ß x1 Y2".split()) + rng.choice(["", "", "z", "qq"]) for _ in range(n)]
    items = [(i, " ".join(pick(rng.choice([3, 12, 13, 14, 30])))) for i in range(12)]
    items += [(12, None), (13, ""), (14, "..."), (15, items[0][1]), (16, "one"), (17, "a a a a a a a a a a a a a a a")]
    docs = [(0, None), (1, ""), (2, "one"), (3, "?!"), (4, "a " * 40), (5, items[4][1].upper() + "!"), (None, items[3][1])]
    for i in range(6, 120):
        w = pick(rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            v = (rng.choice(items)[1] or "").split(" ")
            a = rng.randint(0, len(v) // 2)
            at = rng.randint(0, len(w))
            w[at:at] = v[a : a + rng.randint(1, 31)]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(w)))
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item", D.F.lit(1)).withColumn("n_hit", D.F.lit(2))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: r for r in D.with_contamination(table, benchmark, ["doc_id"]).collect()}
    assert len(got) == len(docs)
    for doc_id, text in docs:
        r = got[doc_id]
        if doc_id is None:
            assert r["n_hit"] == 0
            continue
        assert (r["n_words"], r["n_hit"], r["item_ids"]) == direct(text, items), text
        assert r["contaminated"] == (r["n_hit"] > 0 and 20 * r["n_hit"] >= r["n_words"])
    clean = D.clean_documents(table, benchmark)
    assert clean.columns == table.columns
    assert {r["doc_id"] for r in clean.collect()} == {d for d, r in got.items() if not r["contaminated"]}
    assert D.with_contamination(table, benchmark.limit(0), ["doc_id"]).where("n_hit > 0").count() == 0
    assert D.clean_documents(table.limit(0), benchmark).count() == 0


def test_counting_words_is_no_slower_than_splitting(spark):
    text = "Some words, 12 numbers; naïve café 日本 and a_b. " * 400
    docs = spark.range(1500, numPartitions=2).select(D.F.concat(D.F.col("id").cast("string"), D.F.lit(" " + text)).alias("text")).cache()
    ways = [D.F.regexp_count("text", D.F.lit(D.WORD_ANY_CASE)), D.F.size(D.words(D.F.col("text")))]
    assert docs.select(*map(D.F.sum, ways)).first()[:] == (1500 * (1 + len(words(text))),) * 2
    best = [float("inf")] * 2
    for _ in range(3):
        for k, way in enumerate(ways):
            start = time.perf_counter()
            docs.select(D.F.sum(way)).collect()
            best[k] = min(best[k], time.perf_counter() - start)
    docs.unpersist()
    assert best[0] < 1.5 * best[1]
