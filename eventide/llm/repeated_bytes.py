"""Remove every byte of passages of 400 bytes that occur more than once, by suffix arrays.

1. Each window of 400 bytes is represented by its run of 32 bytes with the least
   hash. Only windows whose run occurs more than once can repeat.
2. Windows with the same representative form a segment. Segments meet by their run's
   hash; equal segments are one from there on.
3. A task joins its segments to one string of 16-byte blocks, aligned on the runs,
   and orders its suffixes. Neighbours in that order show which suffixes share 24 or
   25 blocks; with the few bytes before and after, that decides which windows are equal.

A run with very many different segments is dealt to several tasks; the windows they
leave open are compared across tasks by a hash of all 400 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.near_duplicates import whole_groups
from eventide.llm.repeated_text import SETTLED, least_in_window, lists, settled
from eventide.llm.storage import bucketed, staged
from eventide.llm.suffix_order import suffix_array
from eventide.llm.text_arrays import Texts, combine, mix, span_hashes, text_blocks

WINDOW = 400
RUN = 32
BLOCK = 16
SEGMENTS_PER_TASK = 4000

SEGMENT = "key long, doc_id long, start int, skip int, data binary"
FOUND = "key long, skip int, segment long, runs array<struct<a: int, b: int>>, open array<struct<at: int, hash: long>>"
RUNS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))
OPEN = pa.list_(pa.struct([("at", pa.int32()), ("hash", pa.int64())]))


def _windows(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows within documents, the place of each one's run, and the hashes of all runs."""
    n = len(texts.data)
    if n < WINDOW:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0, np.uint64)
    at = np.arange(n - RUN + 1)
    runs = span_hashes(texts.data, at, at + RUN)
    inside = np.zeros(n + 1, np.int64)
    long = texts.ends - texts.starts >= WINDOW
    np.add.at(inside, texts.starts[long], 1)
    np.add.at(inside, texts.ends[long] - WINDOW + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside) > 0)
    return starts, least_in_window(runs, WINDOW - RUN + 1)[starts], runs


def _anchors(docs: DataFrame) -> DataFrame:
    """doc_id and the places of the representative runs that occur more than once."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for a, b, texts in text_blocks(batch.column(1)):
                _, places, runs = _windows(texts)
                places = np.unique(places)
                doc = np.searchsorted(texts.starts, places, "right") - 1
                yield settled(runs[places], ids[a:b][doc], places - texts.starts[doc], False)

    found = docs.mapInArrow(find, SETTLED)
    repeats = F.count("*").over(Window.partitionBy("key")) > 1
    return found.withColumn("repeats", repeats).where("known or repeats").groupBy("doc_id").agg(F.collect_list("at").alias("places"))


def _segments(docs: DataFrame) -> DataFrame:
    """For each repeated run the bytes of the windows it represents; ``skip`` leads from their start to the run."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for a, b, texts in text_blocks(batch.column(1)):
                starts, places, runs = _windows(texts)
                alive = np.zeros(len(texts.data) + 1, bool)
                for start, own in zip(texts.starts, lists(batch.column(2).slice(a, b - a))):
                    alive[start + own] = True
                starts, places = starts[alive[places]], places[alive[places]]
                if not len(starts):
                    continue
                first = np.flatnonzero(np.append(True, (places[1:] != places[:-1]) | (starts[1:] != starts[:-1] + 1)))
                last = np.append(first[1:], len(starts)) - 1
                doc = np.searchsorted(texts.starts, starts[first], "right") - 1
                data = texts.data.tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(runs[places[first]].view(np.int64)), pa.array(ids[a:b][doc]),
                    pa.array(starts[first] - texts.starts[doc], pa.int32()), pa.array(places[first] - starts[first], pa.int32()),
                    pa.array([data[x : y + WINDOW] for x, y in zip(starts[first], starts[last])], pa.binary()),
                ], ["key", "doc_id", "start", "skip", "data"])

    return docs.mapInArrow(cut, SEGMENT)


def equal_windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, skips: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment, place in ``data`` and class of every window of the segments [start, end).

    Windows are equal if their class is. Only segments of the same group are compared;
    they are aligned on their runs, ``skips`` after their starts.
    """
    lead = skips % BLOCK
    n_blocks = (ends - starts - lead) // BLOCK
    ends_at = np.cumsum(n_blocks + 1)  # one separator after each segment
    first = ends_at - n_blocks - 1
    blocks = np.zeros((int(ends_at[-1]), 2), np.uint64)
    inner = np.repeat(np.arange(len(starts)), n_blocks)
    number = np.arange(len(inner)) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks)
    at = starts[inner] + lead[inner] + BLOCK * number
    blocks[first[inner] + number] = data[at[:, None] + np.arange(BLOCK)].view(np.uint64)
    order = np.lexsort((blocks[:, 1], blocks[:, 0]))
    ranks = np.empty(len(blocks), np.int64)
    ranks[order] = np.cumsum(np.append(1, (blocks[order][1:] != blocks[order][:-1]).any(1)))
    ranks[ends_at - 1] = 0

    suffixes = suffix_array(ranks)
    padded = np.append(ranks, np.full(WINDOW // BLOCK, -1))
    same = np.ones(len(suffixes) - 1, bool)
    classes = {}
    for k in range(WINDOW // BLOCK):
        same &= padded[suffixes[1:] + k] == padded[suffixes[:-1] + k]
        if k + 2 >= WINDOW // BLOCK:
            of = np.empty(len(suffixes), np.uint64)
            of[suffixes] = np.cumsum(np.append(0, ~same)).astype(np.uint64)
            classes[k + 1] = of

    counts = ends - starts - WINDOW + 1
    segment = np.repeat(np.arange(len(starts)), counts)
    at = np.arange(len(segment)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[segment]
    before = (starts[segment] + lead[segment] - at) % BLOCK  # bytes up to the next block
    block = first[segment] + (at + before - starts[segment] - lead[segment]) // BLOCK
    full = before == 0
    inner = np.where(full, classes[WINDOW // BLOCK][block], classes[WINDOW // BLOCK - 1][block])
    middle = at + before + WINDOW - BLOCK
    edges = combine(span_hashes(data, at, at + before), span_hashes(data, np.where(full, at, middle), np.where(full, at, at + WINDOW)))
    return segment, at, combine(combine(inner * np.uint64(BLOCK) + before.astype(np.uint64), edges), mix(groups[segment].astype(np.uint64)))


def _compare(segments: DataFrame) -> DataFrame:
    """For each distinct segment the windows that repeat, and those to compare with other tasks.

    ``segments``: part, key, skip, segment, n (its occurrences), split (whether its run
    is dealt to several tasks) and data.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches):
            parts, keys, skips, names, times, split = (table.column(i).to_numpy() for i in range(6))
            pieces = table.column(6).to_pylist()
            data = np.frombuffer(b"".join(pieces), np.uint8)
            ends = np.cumsum([len(p) for p in pieces])
            starts = ends - [len(p) for p in pieces]
            segment, at, kind = equal_windows(data, starts, ends, skips.astype(np.int64), parts)
            _, kind, counts = np.unique(kind, return_inverse=True, return_counts=True)
            repeats = (counts[kind] > 1) | (times[segment] > 1)
            change = np.append(True, (segment[1:] != segment[:-1]) | (repeats[1:] != repeats[:-1]))
            first = np.flatnonzero(change)
            last = np.append(first[1:], len(segment))
            runs = [[] for _ in pieces]
            for a, b in zip(first[repeats[first]], last[repeats[first]]):
                s = segment[a]
                runs[s].append({"a": int(at[a] - starts[s]), "b": int(at[b - 1] - starts[s])})
            # One window of each class stands for this task among the others.
            open_ = [None] * len(pieces)
            if split.any():
                one = np.unique(kind, return_index=True)[1]
                one = one[split[segment[one]]]
                whole = span_hashes(data, at[one], at[one] + WINDOW).view(np.int64)
                for k, hash_ in zip(one, whole):
                    s = segment[k]
                    open_[s] = open_[s] or []
                    open_[s].append({"at": int(at[k] - starts[s]), "hash": int(hash_)})
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(skips), pa.array(names), pa.array(runs, RUNS), pa.array(open_, OPEN)],
                ["key", "skip", "segment", "runs", "open"],
            )

    columns = ["part", "key", "skip", "segment", "n", "split", "data"]
    return segments.select(*columns).repartition("part").sortWithinPartitions("part").mapInArrow(run, FOUND)


def repeated_windows(texts: DataFrame) -> DataFrame:
    """doc_id and ``places``, the first and last starts of stretches of repeated windows."""
    cut = staged(_segments(texts.join(_anchors(texts), "doc_id")).withColumn("segment", F.xxhash64("data")), "segments")
    name = ["key", "skip", "segment"]
    distinct = staged(cut.groupBy(*name).agg(F.count("*").alias("n"), F.first("data").alias("data")), "distinct-segments")
    large = distinct.groupBy("key").agg(F.count("*").alias("all")).where(F.col("all") > SEGMENTS_PER_TASK)
    parts = F.ceil(F.coalesce("all", F.lit(1)) / SEGMENTS_PER_TASK)
    dealt = distinct.join(staged(large, "large-runs"), "key", "left").withColumns({
        "split": F.col("all").isNotNull(), "part": F.xxhash64("key", F.pmod(F.col("segment"), parts)),
    })
    found = staged(_compare(dealt), "segment-repeats")
    open_ = found.select(*name, F.explode("open").alias("w"))
    across = F.count("*").over(Window.partitionBy("key", "w.hash")) > 1
    across = open_.withColumn("across", across).where("across").select(*name, F.col("w.at").alias("a"), F.col("w.at").alias("b"))
    runs = found.select(*name, F.explode("runs").alias("r")).select(*name, "r.*").union(across)
    return cut.select("doc_id", "start", *name).join(runs, name).groupBy("doc_id").agg(
        F.collect_list(F.struct((F.col("start") + F.col("a")).alias("a"), (F.col("start") + F.col("b")).alias("b"))).alias("places")
    )


def removed_bytes(docs: DataFrame, columns: str, use: Callable[[bytes, np.ndarray], tuple]) -> DataFrame:
    """doc_id and ``columns`` for every row of ``docs`` (doc_id, text), from ``use(data, kept)``.

    A byte of the UTF-8 text is not kept if 400 bytes that cover it also start anywhere
    else. Texts are judged as they are. A null text is empty. Rows with a null id are
    left out; of rows with the same id, all lose what any of them repeats.
    """
    texts = bucketed(docs.where("doc_id is not null").select("doc_id", "text"), "doc_id", "documents")
    names = [c.split()[0] for c in columns.split(", ")]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = (text or "").encode()
                change = np.zeros(len(data) + 1, np.int64)
                for p in places or ():
                    if p["b"] + WINDOW <= len(data):
                        change[p["a"]] += 1
                        change[p["b"] + WINDOW] -= 1
                rows.append(use(data, np.cumsum(change)[:-1] == 0))
            values = [pa.array(v) for v in zip(*rows)] if rows else [pa.array([]) for _ in names]
            yield pa.RecordBatch.from_arrays([batch.column(0), *values], ["doc_id", *names])

    return texts.join(repeated_windows(texts), "doc_id", "left").mapInArrow(remove, f"doc_id long, {columns}")


def kept_bytes(data: bytes, kept: np.ndarray) -> bytes:
    return data if kept.all() else np.frombuffer(data, np.uint8)[kept].tobytes()


def byte_digest(data: bytes, kept: np.ndarray) -> tuple[int, int, int, str]:
    """Bytes, removed bytes, stretches removed, and SHA-256 of the bytes left."""
    gone = np.append(False, ~kept)
    return len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept_bytes(data, kept)).hexdigest()
