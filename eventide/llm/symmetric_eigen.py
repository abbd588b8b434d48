"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections bring the matrix to three diagonals, Sturm counts and
bisection find its greatest eigenvalues alone, and inverse iteration their
vectors. The work besides the reduction grows with the number wanted.
"""

from __future__ import annotations

import numpy as np

# Eigenvalues closer than this share of the greatest one form a cluster.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit vectors of the reflections that lead there."""
    a = np.array(matrix, float)
    n, mirrors = len(a), []
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        target = -length if v[0] > 0 else length
        v[0] -= target
        size = np.linalg.norm(v)
        v = v / size if size else v
        rest = a[k + 1 :, k + 1 :]
        w = rest @ v
        w -= (v @ w) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1, k] = target
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: list[float], squares: list[float], x: float, tiny: float) -> int:
    """Eigenvalues less than ``x``: the negative signs of the Sturm sequence."""
    below, q = 0, 1.0
    for d, e in zip(diagonal, squares):
        q = d - x - e / q
        if abs(q) < tiny:
            q = -tiny
        below += q < 0
    return below


def greatest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> list[float]:
    """The ``k`` greatest eigenvalues of a tridiagonal matrix, falling, each to machine precision."""
    n = len(diagonal)
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low, high = float((diagonal - reach).min()), float((diagonal + reach).max())
    tiny = max(abs(low), abs(high), 1e-300) * 1e-30
    entries, squares = diagonal.tolist(), [0.0, *(off**2).tolist()]
    found = []
    for j in range(k):
        a, b = low, found[-1] if found else high + abs(high) * 1e-15
        while True:
            middle = (a + b) / 2
            if not a < middle < b:
                break
            if count_below(entries, squares, middle, tiny) >= n - j:
                b = middle
            else:
                a = middle
        found.append(b)
    return found


def leading_eigen(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest eigenvalues, falling, and their unit eigenvectors as columns.

    Vectors of equal or close eigenvalues are made orthogonal to each other in
    every step of the iteration. Each vector's largest entry is positive. A
    smaller matrix gives as many as it has.
    """
    n = len(matrix)
    k = min(k, n)
    scale = float(np.abs(matrix).max()) if n else 0.0
    if not scale:
        return np.zeros(k), np.eye(n)[:, :k]
    diagonal, off, mirrors = tridiagonal(matrix / scale)
    values = greatest_eigenvalues(diagonal, off, k)
    reduced = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    norm = max(map(abs, [*values, *diagonal]))
    vectors = np.zeros((n, k))
    rng = np.random.default_rng(7)
    for j, value in enumerate(values):
        cluster = [i for i in range(j) if values[i] - value < CLUSTER * norm]
        # A shift by a few rounding errors keeps the equations solvable.
        shifted = reduced - (value + (1 + len(cluster)) * 4e-16 * norm) * np.eye(n)
        y = rng.standard_normal(n)
        for _ in range(5):
            y = np.linalg.solve(shifted, y / np.linalg.norm(y))
            for _ in range(2):
                y -= vectors[:, cluster] @ (vectors[:, cluster].T @ y)
        vectors[:, j] = y / np.linalg.norm(y)
    for place, v in reversed(list(enumerate(mirrors, 1))):
        vectors[place:] -= 2 * np.outer(v, v @ vectors[place:])
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(k)])
    return np.array(values) * scale, vectors
