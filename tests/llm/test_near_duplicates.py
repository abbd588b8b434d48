import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from eventide.llm import near_duplicates as N
from eventide.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, n):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def components(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("links_per_task", [1 << 20, 40])
def test_components_of_chains_stars_and_rings(spark, links_per_task):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(0, 60)] + [(1000, i) for i in range(100, 140)] + [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(150)]
    links += [(7, 7), (300, 300), (500, 499)]
    rng.shuffle(links)
    graph = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    got = {r["id"]: r["component"] for r in connected_components(graph, links_per_task).collect()}
    links = [(a, b) for a, b in links if a != b]
    want = components({i for link in links for i in link}, links)
    assert got == want
    assert connected_components(graph.limit(0)).count() == 0


def corpus():
    """Made-up texts: chains of near copies around the limit, copies, odd ones."""
    rng = random.Random(11)
    rows = [None, "", " \n", "one", "ONE", "one two", "One  two\t", "a b c", "a b c d", "a b c d e"]
    for size, copies in ((60, 40), (200, 25), (30, 30), (400, 5)):
        for _ in range(3):
            base = [f"w{rng.randint(0, 5000)}" for _ in range(size)]
            for _ in range(copies):
                text = list(base)
                for _ in range(rng.randint(0, max(1, size // 45))):
                    text[rng.randrange(size)] = f"x{rng.randint(0, 9999)}"
                if rng.random() < 0.1:
                    base = text
                rows.append(" ".join(text).upper() if rng.random() < 0.3 else "\n".join(text))
    rows += [rows[40]] * 20
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("chunk", [1000, 12])
def test_equals_a_comparison_of_all_pairs(spark, chunk):
    rows = corpus()
    docs = spark.createDataFrame(rows, "id long, text string").withColumn("label", N.F.lit("own"))
    got = {r["id"]: r for r in N.near_duplicates(docs, N.word_shingles(4), chunk=chunk).collect()}
    sets = {i: shingles(t, 4) for i, t in rows}
    links = [
        (i, j) for i, a in sets.items() for j, b in sets.items()
        if i < j and a and b and 100 * len(a & b) >= 80 * len(a | b)
    ]
    want = components(sets, links)
    assert {i: len(s) for i, s in sets.items()} == {i: r["n_shingles"] for i, r in got.items()}
    assert {i: r["component"] for i, r in got.items()} == want


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (2, "a b"), (2, "a b"), (9, None)], "doc_id long, text string")
    docs = docs.withColumn("id", N.F.lit(0)).withColumn("component", N.F.lit(""))
    kept = N.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["2", "2", "9", "None"]
    assert N.keep_one_each(docs.limit(0)).count() == 0


def test_band_keys_travel_in_few_rows(spark):
    """Made-up texts: every second one is like the one before it."""
    rows = [(i, f"{i // 2} " * 9 + "a b c d e f") for i in range(400)]
    docs = spark.createDataFrame(rows, "id long, text string").coalesce(1)
    keys = N.band_keys(docs, N.word_shingles(4), True, (30, 6), 10).cache()
    assert keys.count() <= 11
    found = {r["id"]: r["component"] for r in N.neighbourhoods(keys).collect()}
    assert all(found[i] == found[i + 1] for i in range(0, 400, 2))


def test_more_signature_values_take_no_longer():
    """All values come from the same few passes over a set."""
    hashes, bounds = np.random.default_rng(1).integers(0, 2**64, 400_000, dtype=np.uint64), np.array([0, 150_000, 400_000])

    def seconds(n):
        start = time.process_time()
        N._signatures(hashes, bounds, n, 1)
        return time.process_time() - start

    assert min(seconds(192) for _ in range(5)) < 3 * min(seconds(8) for _ in range(5))


def test_signatures_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(2)
    for both, own, pairs in [(1, 0, 50), (8, 1, 2000), (40, 5, 1000), (4000, 500, 50), (90_000, 11_250, 2)]:
        shared = rng.integers(0, 2**64, (pairs, both), dtype=np.uint64)
        a, b = (np.hstack([shared, rng.integers(0, 2**64, (pairs, own), dtype=np.uint64)]).ravel() for _ in range(2))
        bounds = np.arange(pairs + 1) * (both + own)
        same = N._signatures(a, bounds, 196, 1) == N._signatures(b, bounds, 196, 1)
        assert same.shape == (pairs, 196)
        assert abs(same.mean() - both / (both + 2 * own)) < 0.1 / pairs**0.25


def test_runs_of_bytes_stay_within_their_text():
    texts = ["", "abcde", "abc", "abcdefg", None, "a", "xabc", "abcd", "abc", "cdefg", "é", "abc\0\0"]
    (_, _, block), = N.text_blocks(pa.array(texts))
    hashes, bounds = N.char_shingles(5)(block)
    data = [(text or "").encode() for text in texts]
    runs = [[d[i : i + 5] for i in range(max(len(d) - 4, len(d) > 0))] for d in data]
    assert list(np.diff(bounds)) == [len(r) for r in runs]
    known = dict(zip(sum(runs, []), hashes))
    assert [known[r] for r in sum(runs, [])] == list(hashes) and len(set(known.values())) == len(known)
