import numpy as np

from eventide.llm import symmetric_eigen, whitening as W


def test_leading_eigen_against_numpy():
    rng = np.random.default_rng(3)
    narrow = rng.standard_normal((30, 2))
    for m in (np.cov(rng.standard_normal((40, 90))), np.eye(5), np.diag([3.0, 3, 1, 0]), narrow @ narrow.T,
              np.kron(np.eye(3), [[2.0, 1], [1, 2]]), np.zeros((3, 3)), np.array([[2.0]])):
        values, vectors = symmetric_eigen.leading_eigen(m, 4)
        assert np.allclose(values, np.linalg.eigvalsh(m)[::-1][:4], atol=1e-12)
        assert np.allclose(m @ vectors, vectors * values, atol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitened_against_dense_numpy(spark):
    # Made-up vectors: correlated ones, one copied many times, and rows that can't be read.
    rng = np.random.default_rng(5)
    data = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(1000 + i, data[0].tolist(), "x") for i in range(200)]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    df = spark.createDataFrame(rows + [(None, v, None) for v in odd], "vec_id long, embedding array<float>, white string")
    got = W.whitened(df.repartition(7)).select("vec_id", "white.*").collect()
    assert {(r["vec_id"], r["component"]) for r in got} == {(i, c) for i, *_ in rows for c in range(1, 5)} and len(got) == 2000

    x = np.floor(data.astype(float) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    for c in range(1, 5):
        rows_c = {r["vec_id"]: r for r in got if r["component"] == c}
        want = (x - total / n) @ vectors[:, c - 1] / np.sqrt(values[c - 1])
        have = np.array([rows_c[i]["value"] for i in range(300)])
        assert np.allclose(have, want * np.sign(want[0] * have[0]), atol=1e-9)
        assert abs(rows_c[0]["explained"] - values[c - 1] / values.sum()) < 1e-12
        assert rows_c[0]["identity_error"] < 1e-10 and rows_c[0]["n"] == n
        assert [int(rows_c[i]["deviation"]) for i in range(300)] == [int(((n * v - total) ** 2).sum()) for v in x]


def test_no_variance_and_no_rows(spark):
    df = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<double>")
    assert W.whitened(df).count() == 0
    assert W.whitened(df.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 0.0]) for i in range(5)], "vec_id long, embedding array<double>")
    assert {r["white"]["component"] for r in W.whitened(line).collect()} == {1}
