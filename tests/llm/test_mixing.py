import re

from eventide.llm import mixing as M


def filled(sizes, weights, epochs=3.0):
    """Targets by clamping one source after another."""
    caps, targets, open_ = [epochs * s for s in sizes], [0.0] * len(sizes), {i for i, w in enumerate(weights) if w > 0}
    while open_:
        left = sum(sizes) - sum(targets[i] for i in range(len(sizes)) if i not in open_)
        level = left / sum(weights[i] for i in open_)
        over = {i for i in open_ if weights[i] * level > caps[i]}
        for i in over or open_:
            targets[i] = caps[i] if over else weights[i] * level
        if not over:
            break
        open_ -= over
    return targets


def test_share_out_clamps_and_passes_on(spark):
    for sizes, weights in [([10, 100, 1000, 5], [5.0, 2.0, 1.0, 5.0]), ([7, 7, 7], [1.0, 1.0, 0.0]), ([1, 1000], [1000.0, 1.0]), ([0, 3], [5.0, 2.0])]:
        rows = list(zip(map(str, range(9)), sizes, weights))
        got = M.share_out(spark.createDataFrame(rows, "source string, source_size long, weight double")).orderBy("source").collect()
        assert all(abs(r["target"] - t) < 1e-6 for r, t in zip(got, filled(sizes, weights), strict=True))


def test_mix_comes_near_its_targets_and_repeats(spark):
    rows = [(i, None if i % 7 == 0 else f"s{i % 5}", "w " * (1 + i * i % 97) + "\t" * (i % 3)) for i in range(3000)]
    rows += [(None, "s1", None), (4000, "s1", ""), (4001, "é", "a"), (4001, "é", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", M.F.lit("own"))
    weights = M.cycled_weights(docs)
    assert [tuple(r) for r in weights.orderBy(M.F.col("source").asc_nulls_last()).collect()] == [
        ("s0", 5.0), ("s1", 2.0), ("s2", 1.0), ("s3", 5.0), ("s4", 2.0), ("é", 1.0), (None, 5.0)]
    sized = docs.select("doc_id", "source", M.n_words().alias("size"))
    plan = M.plan_mix(sized, weights)
    taken = M.repetitions(sized, plan)
    again = M.repetitions(sized.repartition(5), M.plan_mix(sized.repartition(3), weights))
    key = lambda r: str(r)
    assert sorted(taken.collect(), key=key) == sorted(again.select(taken.columns).collect(), key=key)
    by = {}
    for r in taken.collect():
        x = by.setdefault(r["source"], [0, r["target"]])
        x[0] += r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 3
    assert sum(r[1] for r in by.values()) - sum(len(re.findall(M.WORD, t or "")) for _, _, t in rows) < 1e-6
    assert all(abs(n - target) <= 0.002 * target + 1 for n, target in by.values()), by
    mix = M.mixed(docs, weights)
    assert mix.columns == docs.columns
    assert mix.agg(M.F.sum(M.n_words())).first()[0] == sum(n for n, _ in by.values())
    assert M.mixed(docs.limit(0), weights).count() == 0
