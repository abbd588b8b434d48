"""Which tokens of two tokenizers stand for the same bytes of a text.

Both tokenizations of a text are laid over each other. Places where both end a
token cut the text into groups; inside a group, tokens that share bytes are
linked. How often two ids are linked over all texts tells which of them fit
best, for instance to carry embeddings over to another vocabulary.

Most groups hold one token of each side with the same bytes. For them a map
from ids to ids is built once; tasks count such groups in a vector as long as
the vocabulary, and only the links of other groups are shuffled as pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventide.llm.array_sums import summed_rows
from eventide.llm.storage import staged
from eventide.llm.text_arrays import before, text_blocks
from eventide.llm.token_store import WordCache

CELLS = 4096  # ids to a row of counts
BLOCK_BYTES = 1 << 19  # tokens and groups of a block take over 100 times its size in memory
BROADCAST_PAIRS = 2_000_000  # about 50 MB; a longer table of pairs is joined by a shuffle


class Vocabulary:
    """Bytes of every token id, as one array."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.array(list(map(len, tokens)), np.int64)
        self.starts = before(self.sizes)[:-1]
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        digits = np.array([str(i).rjust(len(str(len(tokens)))) for i in range(len(tokens))], "S")
        self.digits = digits.view(np.uint8).reshape(len(tokens), -1)

    def join(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of ``ids`` in a row."""
        sizes = self.sizes[ids]
        skipped = self.starts[ids] - before(sizes)[:-1]
        return self.data[np.arange(sizes.sum()) + np.repeat(skipped, sizes)]


def byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of each id; these files write printable bytes as they are and the others, in order, from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    signs = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for name, i in vocabulary.items():
        tokens[i] = bytes(map(signs.__getitem__, name))
    return tokens


class Tokenizers:
    """A byte-level tokenizer file (a) and a sentence-piece model (b), with the map from a's ids to b's of the same bytes."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor

        self.words = WordCache(byte_level)
        self.a = Vocabulary(byte_level_tokens(self.words.tokenizer.get_vocab(with_added_tokens=True)))
        model = self.model = SentencePieceProcessor(model_file=pieces)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.b = Vocabulary([
            bytes([int(name[3:-1], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ])
        ids = {token: i for i, token in enumerate(self.b.tokens) if not model.is_byte(i)}
        self.same = np.array([ids.get(token, -1) for token in self.a.tokens])

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of texts: first and end row, ids of a and b, and how many of each every text has.

        a sees a space and the text, as b puts one in front by itself. Texts that
        are empty, or whose tokens don't give back these bytes, have no ids.
        """
        texts = pc.fill_null(texts, "")
        for start, end, block in text_blocks(pc.binary_join_element_wise(pa.scalar(" ", texts.type), texts, pa.scalar("", texts.type)), size=BLOCK_BYTES):
            ids_a, n_a = self.words.encode(block)
            found = self.model.encode(texts.slice(start, end - start).to_pylist(), num_threads=1)
            n_b = np.array(list(map(len, found)))
            ids_b = np.fromiter((i for ids in found for i in ids), np.int64, n_b.sum())
            kept = block.ends - block.starts > 1
            for vocabulary, ids, n in ((self.a, ids_a, n_a), (self.b, ids_b, n_b)):
                data, places = vocabulary.join(ids), before(vocabulary.sizes[ids])[before(n)]
                kept &= np.diff(places) == block.ends - block.starts
                kept &= np.array([
                    k and np.array_equal(block.data[s:e], data[p : p + e - s])
                    for k, s, e, p in zip(kept, block.starts, block.ends, places)
                ])
            yield start, end, ids_a[np.repeat(kept, n_a)].astype(np.int64), ids_b[np.repeat(kept, n_b)], n_a * kept, n_b * kept


class Aligned:
    """The links and groups of a block of texts."""

    def __init__(self, t: Tokenizers, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray):
        ends_a, ends_b = before(t.a.sizes[a]), before(t.b.sizes[b])
        ends_text = ends_a[before(n_a)]
        marks = np.zeros((2, ends_a[-1] + 1), bool)
        marks[0, ends_a[1:]] = marks[1, ends_b[1:]] = True
        # Between two neighbouring ends lies just one token of each side: a link.
        ends = np.flatnonzero(marks[0] | marks[1])
        in_a, in_b = marks[:, ends]
        both = in_a & in_b
        self.a, self.b = a[before(in_a)[:-1]], b[before(in_b)[:-1]]
        alone = both & np.append(True, both[:-1])[: len(both)]
        self.same = alone & (t.same[self.a] == self.b)
        self.first = np.searchsorted(ends, ends_text, "right")  # each text's first link, and one more
        self.first_group = before(both)[self.first]
        self._groups = np.append(0, before(in_a)[1:][both]), np.append(0, before(in_b)[1:][both])
        self._t, self._ids = t, (a, b)

    def texts(self) -> list[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        (a, b), (to_a, to_b) = self._ids, self._groups
        places_a = np.arange(len(a)) + np.repeat(to_b[:-1], np.diff(to_a))
        places_b = np.arange(len(b)) + np.repeat(to_a[1:], np.diff(to_b))
        signs = np.full((len(a) + len(b), 12), 0x20, np.uint8)
        for places, ids, digits in ((places_a, a, self._t.a.digits), (places_b, b, self._t.b.digits)):
            signs[places, : digits.shape[1]] = digits[ids]
        signs[:, -1] = ord(",")
        signs[places_a[to_a[1:] - 1], -1] = ord("|")
        signs[places_b[to_b[1:] - 1], -1] = ord(";")
        used = signs != 0x20
        ends = before(used.sum(axis=1))[(to_a + to_b)[self.first_group]]
        text = signs[used].tobytes()
        return [text[s : max(s, e - 1)] for s, e in zip(ends[:-1], ends[1:])]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Links outside one-to-one groups, equal ones of a text together: offsets by text, pairs, numbers."""
        other = np.flatnonzero(~self.same)
        text = np.searchsorted(self.first, other, "right") - 1
        pair = pair_key(self.a[other], self.b[other])
        order = np.lexsort((pair, text))
        text, pair = text[order], pair[order]
        new = np.append(True, (text[1:] != text[:-1]) | (pair[1:] != pair[:-1]))[: len(pair)]
        starts = np.flatnonzero(new)
        return np.searchsorted(text[starts], np.arange(len(self.first))), pair[starts], np.diff(np.append(starts, len(pair)))


def pair_key(a, b):
    """One number for a link of ids ``a`` and ``b``; works on arrays and columns."""
    return a * 2**32 + b


_loaded: dict[tuple[str, str], Tokenizers] = {}


def _tokenizers(*paths: str) -> Tokenizers:
    return _loaded.get(paths) or _loaded.setdefault(paths, Tokenizers(*paths))


def _aligned_texts(docs: DataFrame, paths: tuple[str, str], column: str, digest: Callable[[bytes], object]) -> DataFrame:
    """Counts and links of every text; a task's last rows hold its counts of one-to-one groups by a's id."""
    name, kind = column.split()
    schema = (
        f"_row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, {column}, same array<int>, "
        "pairs array<struct<pair: long, n: int>>, row int, cells array<long>"
    )

    fields = to_arrow_schema(StructType.fromDDL(schema))

    def rows(n: int, **columns) -> pa.RecordBatch:
        """A batch with nulls in all other columns."""
        arrays = [columns.get(f.name, pa.nulls(n, f.type)) for f in fields]
        arrays = [a if isinstance(a, pa.Array) else pa.array(a, f.type) for a, f in zip(arrays, fields)]
        return pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, fields)], schema=fields)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = _tokenizers(*paths)
        counts = np.zeros(-(-len(t.same) // CELLS) * CELLS, np.int64)
        for batch in batches:
            for start, end, a, b, n_a, n_b in t.encode(batch.column(2)):
                found = Aligned(t, a, b, n_a, n_b)
                same = found.a[found.same]
                counts += np.bincount(same, minlength=len(counts))
                offsets, pair, n = found.pairs()
                pairs = pa.StructArray.from_arrays([pa.array(pair), pa.array(n, pa.int32())], ["pair", "n"])
                yield rows(
                    end - start, _row=batch.column(0).slice(start, end - start), doc_id=batch.column(1).slice(start, end - start),
                    n_a=n_a, n_b=n_b, n_groups=np.diff(found.first_group), n_links=np.diff(found.first),
                    same=pa.ListArray.from_arrays(before(found.same)[found.first].astype(np.int32), pa.array(same, pa.int32())),
                    pairs=pa.ListArray.from_arrays(offsets.astype(np.int32), pairs), **{name: list(map(digest, found.texts()))},
                )
        yield rows(len(counts) // CELLS, row=range(len(counts) // CELLS), cells=list(counts.reshape(-1, CELLS)))

    keyed = docs.select(F.monotonically_increasing_id().alias("_row"), F.col("doc_id").cast("long"), "text")
    return staged(keyed.mapInArrow(align, schema), "aligned-texts")


def _pair_counts(texts: DataFrame, same: np.ndarray) -> DataFrame:
    """How often each pair is linked in all texts, and whether no other pair of its b is more often."""
    alone = summed_rows(texts.where("row is not null").select("row", "cells"), "long").reshape(-1)
    known = [(pair_key(a, int(same[a])), int(alone[a])) for a in map(int, np.flatnonzero(alone))]
    counted = texts.select(F.explode("pairs").alias("p")).select("p.pair", F.col("p.n").cast("long").alias("n"))
    counted = counted.unionByName(texts.sparkSession.createDataFrame(known, "pair long, n long"))
    counted = staged(counted.groupBy("pair").agg(F.sum("n").alias("count")), "pair-counts")
    b = F.col("pair") % 2**32
    most = counted.groupBy(b.alias("b")).agg(F.max("count").alias("most"))  # at most one row per id of b
    return counted.join(F.broadcast(most), b == F.col("b")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def aligned_tokens(
    docs: DataFrame, byte_level: str, pieces: str, column: str = "groups string",
    digest: Callable[[bytes], object] = bytes.decode, broadcast_pairs: int = BROADCAST_PAIRS,
) -> DataFrame:
    """Align the tokens of a byte-level tokenizer file (a) and a sentence-piece model (b) in every text of ``docs``.

    Returns doc_id, the numbers ``n_a``, ``n_b`` of tokens, ``n_groups`` and
    ``n_links``, the groups as ``a1,a2|b1;a3|b2,b3`` or what ``digest`` makes of
    them (``column`` declares it), ``n_best`` (links whose ids are linked in all
    texts at least as often as b's id with any other) and ``count_sum`` (over
    the links, how often their ids are linked in all texts).

    Null and empty texts, and texts that the tokens of one side don't spell
    exactly, have no tokens and zeros. Long texts are aligned whole. Repeated
    rows all count; null ids stay.
    """
    texts = _aligned_texts(docs, (byte_level, pieces), column, digest)
    same = Tokenizers(byte_level, pieces).same
    counts = staged(_pair_counts(texts, same), "best-pairs")
    texts = texts.where("row is null")

    # One-to-one groups look up their pair by a's id, in vectors as long as the vocabulary.
    identities = texts.sparkSession.createDataFrame(
        [(pair_key(a, b), a) for a, b in enumerate(same.tolist()) if b >= 0], "pair long, a int"
    )
    known = counts.join(F.broadcast(identities), "pair").select("a", "count", "best").toPandas()
    count, best = np.zeros(len(same), np.int64), np.zeros(len(same), np.int64)
    count[known["a"]], best[known["a"]] = known["count"], known["best"]

    @F.pandas_udf("n_best long, count_sum long")
    def looked_up(ids: pd.Series) -> pd.DataFrame:
        places = before(np.array(list(map(len, ids)), np.int64))
        flat = np.concatenate([*ids, np.zeros(0, np.int64)]).astype(np.int64)
        return pd.DataFrame({"n_best": np.diff(before(best[flat])[places]), "count_sum": np.diff(before(count[flat])[places])})

    # The others meet the table of pairs, each pair of a text once.
    n = F.col("p.n")
    others = texts.select("_row", F.explode("pairs").alias("p"))
    table = F.broadcast(counts) if counts.count() <= broadcast_pairs else counts
    others = others.join(table, F.col("p.pair") == F.col("pair")).groupBy("_row").agg(
        F.sum(F.when(F.col("best"), n).otherwise(0)).alias("_best"), F.sum(n * F.col("count")).alias("_sum")
    )
    name = column.split()[0]
    out = texts.select("_row", "doc_id", "n_a", "n_b", "n_groups", "n_links", name, looked_up("same").alias("s"))
    return out.join(others, "_row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", name,
        (F.col("s.n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("s.count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"),
    )
