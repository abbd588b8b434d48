"""Token ids in directly addressable codes: any token can be read without decoding others.

An id is cut into 8-bit chunks, lowest first. Level 0 holds the first chunk of
every id, one byte each; a bitmap marks the ids that go on, and level 1 holds
the next chunk of only those, and so on. A rank directory counts the marks
before every 64th id, so the place of an id's next chunk is one lookup and one
popcount away.

The store is a Parquet table with one row per block of documents, in ascending
``doc_id`` order: ``part`` and ``start`` (ids before the block in its part), the
documents' ids and lengths, and the ``levels``.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.text_arrays import Texts, before, text_blocks

RANK_STEP = 64
BLOCK_BYTES = 2 << 20  # a worker holds all pieces and ids of a block at once
CACHED_WORDS = 500_000  # about 100 MB in each Python worker, kept between tasks

STORE = (
    "part int, start long, doc_ids array<long>, lengths array<int>, "
    "levels array<struct<chunks: binary, more: binary, ranks: binary>>"
)
LEVELS = pa.list_(pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())]))


# --- the codes ---------------------------------------------------------------

def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Split unsigned ids into chunk levels with continuation bitmaps and rank directories."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 0xFF
        marks = np.packbits(more, bitorder="little")
        ranks = before(more)[:-1:RANK_STEP].astype("<u4")
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": marks.tobytes(), "ranks": ranks.tobytes()})
        rest = rest[more] >> 8
    return levels


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a block."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little").astype(bool)
        chunks[more] |= ids << 8
        ids = chunks
    return ids


def token_at(levels: list[dict[str, bytes]], i: int) -> int:
    """The ``i``-th id of a block: one byte per level, nothing else is decoded."""
    token = 0
    for k, level in enumerate(levels):
        token |= level["chunks"][i] << (8 * k)
        if not level["more"][i >> 3] >> (i & 7) & 1:
            break
        step = i // RANK_STEP
        rank = int.from_bytes(level["ranks"][4 * step : 4 * step + 4], "little")
        word = int.from_bytes(level["more"][step * RANK_STEP // 8 : (step + 1) * RANK_STEP // 8], "little")
        i = rank + (word & ((1 << (i % RANK_STEP)) - 1)).bit_count()
    return token


# --- texts to ids ------------------------------------------------------------

# Signs beside which it is known where the tokenizer's pattern splits a text.
PLAIN = np.zeros(256, bool)
PLAIN[0x21:0x7F] = True
LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
STOP = np.isin(np.arange(256), list(b".,;:!?"))
_PLAIN_SIGN = re.compile(r" ?[\x21-\x7e\xc0-\xff](.*[\x21-\x7e\xc0-\xff])?", re.S)


def _cuts(texts: Texts) -> np.ndarray:
    """Places where the tokenizer splits any text: between texts, before a space and a plain
    sign, between a letter and a stop, and on both sides of a line break among plain signs."""
    data = texts.data
    follows = np.zeros(len(data), bool)  # a plain sign of the same text comes next
    follows[:-1] = PLAIN[data[1:]] | (data[1:] == 0xC3)
    follows[texts.ends[texts.ends > 0] - 1] = False
    cut = np.zeros(len(data) + 1, bool)
    cut[:-1] = (data == 0x20) & follows
    cut[1:-1] |= STOP[data[1:]] & LETTER[data[:-1]]
    breaks = np.flatnonzero((data[1:] == 10) & PLAIN[data[:-1]] & follows[1:]) + 1
    cut[breaks] = cut[breaks + 1] = True
    cut[texts.starts] = cut[0] = cut[-1] = True
    return np.flatnonzero(cut).astype(np.int32)


def _with(array: np.ndarray, at: int, new: np.ndarray) -> np.ndarray:
    """Put ``new`` into ``array`` from ``at`` on; doubles an array that is too short."""
    if at + len(new) > len(array):
        array = np.concatenate([array, np.zeros(len(array) + len(new), array.dtype)])
    array[at : at + len(new)] = new
    return array


class WordCache:
    """Encodes texts piece by piece and remembers the ids of each piece.

    Texts are cut only where a byte-level tokenizer splits them whatever stands
    around (see ``_cuts``), so the ids are those of the whole text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        # A byte-level token has one sign for each of its bytes.
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces: those of plain signs as lines of one text, the others alone."""
        lines, alone = [], []
        for piece in pieces:
            (lines if _PLAIN_SIGN.fullmatch(piece) else alone).append(piece)
        found = [self._ids("".join(["\n" + p for p in lines]))]
        read = np.cumsum(self.n_bytes[found[0]])
        ends = [np.searchsorted(read, np.cumsum([len(p.encode()) + 1 for p in lines])) + 1]
        used = len(found[0])
        for piece in alone:
            found += [self._ids("\n"), self._ids(piece)]
            used += len(found[-2]) + len(found[-1])
            ends.append([used])
        n, used = len(self.known), self.ends[len(self.known)]
        self.ids = _with(self.ids, used, np.concatenate(found))
        self.ends = _with(self.ends, n + 1, used + np.concatenate(ends).astype(np.int64))
        self.known.update(zip(lines + alone, range(n, n + len(pieces))))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text."""
        data = texts.data
        n_texts = len(texts.starts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(n_texts, np.int64)
        cuts = _cuts(texts)
        pieces = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_WORDS:
            self.clear()
        new = [p for p in distinct if p not in self.known]
        if new:
            self._learn(new)
        places = np.array([self.known[p] for p in distinct])[pieces.indices.to_numpy()]
        first = self.ends[places] + 1  # after the line break
        size = self.ends[places + 1] - first
        ends = np.cumsum(size)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(first - ends + size, size)]
        total = np.append(0, ends)
        place = np.searchsorted(cuts, np.append(texts.starts, len(data)))
        return ids, np.diff(total[place])


_caches: dict[str, WordCache] = {}


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the store to ``path``.

    Each document ends with ``end_id``; a null or empty text has that id alone.
    Rows are stored in ascending ``doc_id`` order, null ids first, repeated ones
    next to each other. ``tokenizer`` is a byte-level tokenizer file that every
    executor can open.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _caches.get(tokenizer) or _caches.setdefault(tokenizer, WordCache(tokenizer))
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            names, column = batch.column(0), batch.column(1)
            for a, b, texts in text_blocks(column, size=BLOCK_BYTES):
                ids, lengths = cache.encode(texts)
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                lengths = lengths + 1
                row = [part, start, names.slice(a, b - a).to_pylist(), lengths.tolist(), encode_levels(ids)]
                kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), LEVELS]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], k) for v, k in zip(row, kinds)], ["part", "start", "doc_ids", "lengths", "levels"]
                )
                start += len(ids)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, STORE).write.option("compression", "zstd").parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a store; ``start`` counts the ids of the whole store before the block."""
    blocks = spark.read.schema(STORE).parquet(path)
    sizes = blocks.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    # One row per written part: a few bytes for each file of the store.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(earlier, F.lit(0)).alias("offset"))
    return blocks.join(parts, "part").withColumn("start", F.col("start") + F.col("offset")).drop("offset")


def per_document(store: DataFrame, columns: str, digest: Callable[[np.ndarray], object]) -> DataFrame:
    """doc_id, start, n_tokens and ``digest`` of the ids of each document of a store.

    ``columns`` declares the digest's column, such as ``"crc long"``.
    """
    name = columns.split()[0]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for start, names, lengths, levels in zip(frame["start"], frame["doc_ids"], frame["lengths"], frame["levels"]):
                ids = decode_levels(levels)
                ends = np.cumsum(lengths, dtype=np.int64)
                starts = ends - lengths
                yield pd.DataFrame({
                    "doc_id": pd.array(list(names), "Int64"), "start": start + starts, "n_tokens": lengths,
                    name: [digest(ids[a:b]) for a, b in zip(starts, ends)],
                })

    blocks = store.select("start", "doc_ids", "lengths", "levels")
    return blocks.mapInPandas(decode, f"doc_id long, start long, n_tokens long, {columns}")


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))


def tokens_at(store: DataFrame, places: DataFrame) -> DataFrame:
    """``places`` (doc_id, index) with the token there, read without decoding the blocks.

    Places outside their document, and unknown documents, are left out.
    """
    blocks = store.withColumn("block", F.col("start"))
    directory = blocks.select("block", F.posexplode(F.arrays_zip("doc_ids", "lengths")).alias("k", "d"), "lengths")
    skipped = F.aggregate(F.slice("lengths", 1, F.col("k")), F.lit(0).cast("long"), lambda a, n: a + n)
    directory = directory.select("block", F.col("d.doc_ids").alias("doc_id"), F.col("d.lengths").alias("n"), skipped.alias("skip"))
    wanted = places.select("doc_id", "index").distinct().join(directory, "doc_id").where("index >= 0 and index < n")
    wanted = wanted.groupBy("block").agg(F.collect_list(F.struct("doc_id", "index", "skip")).alias("wanted"))

    @F.udf("array<int>")
    def look_up(levels, wanted):
        levels = [level.asDict() for level in levels]
        return [token_at(levels, w["skip"] + w["index"]) for w in wanted]

    found = blocks.join(wanted, "block").select(F.explode(F.arrays_zip("wanted", look_up("levels", "wanted").alias("token"))).alias("w"))
    return found.select("w.wanted.doc_id", "w.wanted.index", "w.token")
