"""Connected components of a graph of links between ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import staged

# Links that one task joins in memory, about 100 MB of arrays.
LINKS_PER_TASK = 1 << 20


def roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every id that links (a, b) connect, without the smallest of each component, and that smallest id."""
    ids, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = place[: len(a)], place[len(a) :]
    root = np.arange(len(ids))
    while True:
        x, y = root[left], root[right]
        if (x == y).all():
            break
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    others = root != np.arange(len(ids))
    return ids[others], ids[root[others]]


def _joined(edges: DataFrame, tasks: int) -> DataFrame:
    """Each task replaces its links by one from every id to the smallest that they connect it to."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), schema)
        a, b = roots(table.column("a").to_numpy(), table.column("b").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    return edges.coalesce(tasks).mapInArrow(join, "a long, b long")


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
    return row["n"], row["x"]


def connected_components(edges: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """id and component, the smallest id reachable, for every id that ``edges`` (a, b) links.

    Tasks first join the links they hold. Once these fit into one task the
    components are known; until then two steps alternate: every node hands its
    larger neighbours to its smallest one, then its smaller neighbours. Only
    minima are taken per node, so a node with very many links is combined before
    it is shuffled. Links to nulls and to the same id are left out.
    """
    # b is always smaller than a.
    edges = staged(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    state = _state(edges)
    while state[0]:
        tasks = -(-state[0] // links_per_task)
        edges = staged(_joined(edges, tasks), "joined-links")
        if tasks == 1:
            break
        both = edges.union(edges.select("b", "a"))
        least = staged(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least-neighbours")
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = staged(larger.distinct(), "links")

        least = staged(edges.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
        smaller = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = staged(smaller.union(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    stars = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(edges.select(F.col("b").alias("id"), F.col("b").alias("component"))).groupBy("id").agg(F.min("component").alias("component"))
