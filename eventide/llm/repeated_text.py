"""Remove repeated passages of words by level-wise doubling.

Passages of at least 20 words are found from short runs up. At the first level
each 20-word window is represented by its run of 5 words with the least hash; only
windows whose run occurs more than once go on, represented by a run of 10 words,
then of 20. Each level sends one small row per distinct run and block of text, so
that a passage shared by very many documents is combined before the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.storage import bucketed
from eventide.llm.text_arrays import Texts, combine, mix, owner, span_hashes, text_blocks, word_runs

WINDOW = 20
FIRST_RUN = 5


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values, the place of its least one, the first if tied."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    # Halves of doubled length give the least of any window from two overlapping ones.
    at, span = np.arange(len(values)), 1
    while 2 * span <= width:
        left, right = at[:-span], at[span:]
        at = np.where(values[right] < values[left], right, left)
        span *= 2
    left, right = at[:n], at[width - span : width - span + n]
    return np.where(values[right] < values[left], right, left)


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of runs of ``length`` words, by doubling from the first level's."""
    if length == FIRST_RUN or length % 2:
        return word_runs(hashes, length)
    half = _runs(hashes, length // 2)
    return combine(half[: -(length // 2)], half[length // 2 :]) if len(half) > length // 2 else half[:0]


class Passages:
    """The words of a block of texts and its windows at each level."""

    def __init__(self, texts: Texts):
        self.texts = texts
        self.first, self.last, self.bounds = texts.words()
        self.hashes = span_hashes(texts.data, self.first, self.last)
        doc = owner(self.bounds, len(self.first))
        starts = np.arange(max(0, len(self.first) - WINDOW + 1))
        self.windows = starts[doc[: len(starts)] == doc[WINDOW - 1 :]] if len(starts) else starts

    def level(self, length: int, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each window the place of the run that represents it; and the hashes of all runs."""
        runs = _runs(self.hashes, length)
        return least_in_window(runs, WINDOW - length + 1)[windows], runs

    def surviving(self, length: int, places: list[np.ndarray | None]) -> np.ndarray:
        """Windows whose run at this level is among each text's surviving ``places``."""
        alive = np.zeros(len(self.first) + 1, bool)
        for start, own in zip(self.bounds, places):
            if own is not None:
                alive[start + own] = True
        return self.windows[alive[self.level(length, self.windows)[0]]]


SETTLED = "key long, doc_id long, at int, known boolean"


def settled(keys: np.ndarray, ids: np.ndarray, at: np.ndarray, final: bool) -> pa.RecordBatch:
    """Places of a block by the hash of their text; ``known`` are those that surely repeat.

    Of equal ones in the block the first stands for all. The others are settled and
    get keys of their own, which keep a frequent text from one task. If ``final``, a
    place repeats only if an equal one is earlier.
    """
    order = np.lexsort((at, ids, keys))
    keys = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    known = ~new
    if not final:
        known[:-1] |= ~new[1:]
    keys = np.where(new, keys, mix(keys + order.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    columns = [pa.array(keys.view(np.int64)), pa.array(ids[order]), pa.array(at[order], pa.int32()), pa.array(known)]
    return pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "at", "known"])


def _level(docs: DataFrame, length: int, before: int | None) -> DataFrame:
    """doc_id and ``places`` of the runs of ``length`` words that survive.

    Below the window's length a run survives if it occurs more than once; at that
    length, if it also starts earlier. ``docs`` has doc_id, text and the places that
    survived the level ``before``.
    """
    final = length == WINDOW

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for a, b, texts in text_blocks(batch.column(1)):
                words = Passages(texts)
                windows = words.windows
                if before:
                    windows = words.surviving(before, lists(batch.column(2).slice(a, b - a)))
                if not len(windows):
                    continue
                places, runs = words.level(length, windows)
                places = np.unique(places)
                doc = np.searchsorted(words.bounds, places, "right") - 1
                own = ids[a:b][doc]
                at = places - words.bounds[doc]
                yield settled(runs[places], own, at, final)

    found = docs.mapInArrow(find, SETTLED)
    same = Window.partitionBy("key")
    survives = F.row_number().over(same.orderBy("doc_id", "at")) > 1 if final else F.count("*").over(same) > 1
    return (
        found.withColumn("survives", survives).where("known or survives")
        .groupBy("doc_id").agg(F.collect_list("at").alias("places"))
    )


def lists(column: pa.Array) -> list[np.ndarray | None]:
    """The rows of a list column as arrays; None for null."""
    values, offsets = column.values.to_numpy(), column.offsets.to_numpy()
    return [values[a:b] if ok else None for a, b, ok in zip(offsets[:-1], offsets[1:], column.is_valid().to_pylist())]


def removed_words(docs: DataFrame, columns: str, use: Callable[[list[bytes], np.ndarray], tuple]) -> DataFrame:
    """doc_id and ``columns`` for every row of ``docs`` (doc_id, text), from ``use(words, kept)``.

    A word is not kept if a window of 20 words that covers it also starts earlier: in
    a document of a smaller id, or before in the same one. Texts are judged as they
    are, not by what is left. A null text has no words. Rows with a null id are left
    out; of rows with the same id, all lose what any of them repeats.
    """
    texts = bucketed(docs.where("doc_id is not null").select("doc_id", "text"), "doc_id", "documents")
    length, before, state = FIRST_RUN, None, texts
    while length <= WINDOW:
        places = _level(state, length, before)
        state = texts.join(places, "doc_id", "left" if length == WINDOW else "inner")
        length, before = 2 * length, length
    names = [c.split()[0] for c in columns.split(", ")]

    def remove(batches: Iterator) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts_, starts = batch.column(1).to_pylist(), lists(batch.column(2))
            for text, own in zip(texts_, starts):
                words = (text or "").encode().split()
                kept = np.ones(len(words), bool)
                if own is not None:
                    change = np.zeros(len(words) + WINDOW + 1, np.int64)
                    own = np.unique(own)
                    change[own] += 1
                    change[own + WINDOW] -= 1
                    kept = np.cumsum(change)[: len(words)] == 0
                rows.append(use(words, kept))
            values = [pa.array(v) for v in zip(*rows)] if rows else [pa.array([]) for _ in names]
            yield pa.RecordBatch.from_arrays([batch.column(0), *values], ["doc_id", *names])

    return state.mapInArrow(remove, f"doc_id long, {columns}")


def kept_text(words: list[bytes], kept: np.ndarray) -> bytes:
    return b" ".join(words if kept.all() else [w for w, k in zip(words, kept) if k])


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id and the text left of each document, its words joined by one space."""
    return removed_words(docs, "text string", lambda words, kept: (kept_text(words, kept).decode(),))


def repeat_digest(words: list[bytes], kept: np.ndarray) -> tuple[int, int, str]:
    """Number of words, of removed words, and SHA-256 of the text left."""
    return len(words), int((~kept).sum()), hashlib.sha256(kept_text(words, kept)).hexdigest()
