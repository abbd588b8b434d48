"""Whitening of embeddings: leading components, scaled to unit variance.

Vectors are rounded to whole steps, and each distinct one counts once, so that
copies don't bend the components. Tasks sum rows and centred products of their
part of the vectors; only these sums, whose size depends on the dimension
alone, reach the driver, which finds the leading components and sends them back
to project every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.array_sums import summed_rows
from eventide.llm.storage import staged
from eventide.llm.symmetric_eigen import leading_eigen

STEPS = 256  # whole steps to a unit
NO_VARIANCE = 1e-12  # components below this share of all variance can't be scaled


@dataclass
class Whitening:
    """Components of the ``n`` distinct vectors with sums ``total``; ``basis`` scales to unit variance."""

    n: int
    total: np.ndarray
    basis: np.ndarray
    explained: np.ndarray
    identity_error: float


def stepped(vector: Column) -> Column:
    """The vector in whole steps; null if it is null or empty or an entry is null, infinite or not a number."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))
    return F.when(usable & (F.size(vector) > 0), steps)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The only column of each batch as a matrix of one row per vector."""
    for batch in batches:
        if batch.num_rows:
            yield batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of the matrix ``part`` of all blocks; each task sends one, summed row by row."""
    arrow = {"long": pa.int64(), "double": pa.float64()}[kind]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for block in _blocks(batches):
            total = part(block) if total is None else total + part(block)
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(arrow))], ["row", "cells"]
            )

    return summed_rows(vectors.mapInArrow(partial, f"row int, cells array<{kind}>"), kind)


def fit_whitening(vectors: DataFrame, k: int = 4) -> Whitening:
    """Up to ``k`` components of the distinct rows of ``vectors`` (one column of equally long arrays of steps).

    Components without variance are left out: none is found for fewer than two
    distinct vectors.
    """
    distinct = staged(vectors.distinct(), "distinct-vectors")
    counted = _summed(distinct, lambda x: np.append(x.sum(axis=0), len(x))[None], "long")
    if not len(counted):
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    total, n = counted[0, :-1], int(counted[0, -1])
    mean = total / n

    def products(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = _summed(distinct, products, "double") / n
    values, components = leading_eigen(covariance, k)
    kept = values > NO_VARIANCE * np.trace(covariance)
    values, components = values[kept], components[:, kept]
    basis = components / np.sqrt(values)
    if not len(values):
        return Whitening(n, total, basis, values, 0.0)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ basis
        return y.T @ y

    error = np.abs(_summed(distinct, whitened_products, "double") / n - np.eye(len(values))).max()
    return Whitening(n, total, basis, values / np.trace(covariance), float(error))


def whitened(embeddings: DataFrame, vector: str = "embedding", k: int = 4) -> DataFrame:
    """One row for each vector and component: the columns of ``embeddings`` without ``vector``, and a struct ``white``.

    ``white`` has the ``component`` (from 1), the vector's ``value`` on it,
    scaled to unit variance, the share of variance ``explained``, the exact
    ``deviation`` (squared distance from the mean, times the squared number
    ``n`` of distinct vectors), and the ``identity_error`` of all values.

    Vectors that ``stepped`` can't read, or of another length than most have,
    are dropped. Repeated rows are all returned but fitted once; null ids stay.
    Entries beyond 2**40 lose precision. Without variance no row is returned.
    """
    steps = embeddings.withColumn("_steps", stepped(F.col(vector))).where("_steps is not null")
    lengths = steps.groupBy(F.size("_steps").alias("d")).count().orderBy(F.desc("count"), "d").first()
    length = lengths["d"] if lengths else 0
    steps = steps.where(F.size("_steps") == length)
    fit = fit_whitening(steps.select("_steps"), k)

    @F.pandas_udf("square long, product long, values array<double>")
    def project(vectors: pd.Series) -> pd.DataFrame:
        x = np.stack(vectors) if len(vectors) else np.zeros((0, length), np.int64)
        values = (x - fit.total / max(fit.n, 1)) @ fit.basis
        return pd.DataFrame({"square": (x * x).sum(axis=1), "product": x @ fit.total, "values": list(values)})

    whole = "decimal(38,0)"
    squares = sum(int(s) ** 2 for s in fit.total)
    deviation = (
        F.lit(str(fit.n**2)).cast(whole) * F.col("_p.square") - F.lit(str(2 * fit.n)).cast(whole) * F.col("_p.product")
        + F.lit(str(squares)).cast(whole)
    )
    parts = F.arrays_zip("_p.values", F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>").alias("explained"))
    rows = steps.withColumn("_p", project("_steps")).select("*", F.posexplode(parts).alias("_at", "_part"))
    white = F.struct(
        (F.col("_at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), deviation.cast(whole).alias("deviation"),
        F.col("_part.values").alias("value"), F.col("_part.explained").alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )
    others = [F.col(f"`{c}`") for c in embeddings.columns if c not in (vector, "white")]
    return rows.select(*others, white.alias("white"))
