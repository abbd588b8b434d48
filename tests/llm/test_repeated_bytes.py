import random
from collections import Counter

import numpy as np
import pytest

from eventide.llm import repeated_bytes as B
from eventide.llm.suffix_order import suffix_array


def test_suffix_array_orders_all_suffixes():
    rng = random.Random(1)
    for _ in range(400):
        text = [rng.randint(0, rng.choice([1, 3, 9])) for _ in range(rng.randint(0, 40))]
        if rng.random() < 0.3:
            text = (text[: rng.randint(1, 5)] * 40)[: len(text)]
        assert suffix_array(np.array(text, np.int64)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def direct(rows):
    windows = Counter(d[s : s + 400] for _, d in rows for s in range(len(d) - 399))
    out = {}
    for i, data in rows:
        gone = np.zeros(len(data) + 1, bool)
        for s in range(len(data) - 399):
            if windows[data[s : s + 400]] > 1:
                gone[s : s + 400] = True
        out[i] = B.byte_digest(data, ~gone[:-1])
    return out


@pytest.mark.parametrize("per_task", [4000, 3])
def test_equals_a_count_of_all_windows(spark, monkeypatch, per_task):
    monkeypatch.setattr(B, "SEGMENTS_PER_TASK", per_task)
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdeé ñ") for _ in range(7))
    pool = ["".join(word() for _ in range(rng.randint(40, 130))) for _ in range(8)]
    rows = [(0, None), (1, ""), (2, "a" * 399), (3, "b" * 401), (4, "ab" * 500), (5, pool[0]), (6, pool[0]), (7, pool[1][:420])]
    for i in range(8, 90):
        text = ""
        for _ in range(rng.randint(0, 4)):
            p = rng.choice(pool)
            a = rng.randint(0, 60)
            text += p[a : a + rng.choice([330, 390, 400, 401, 600])] if rng.random() < 0.6 else "".join(word() for _ in range(20))
        rows.append((i, text))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("data", B.F.lit(1)).repartition(4)
    got = B.removed_bytes(docs, "n_bytes long, n_removed long, n_spans long, kept string", B.byte_digest).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == direct([(i, (t or "").encode()) for i, t in rows])


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a" * 500), (1, "b")], "doc_id long, text string")
    find = lambda d: B.removed_bytes(d, "n long, removed long, spans long, kept string", B.byte_digest)
    assert find(docs).count() == 1 and find(docs.limit(0)).count() == 0
