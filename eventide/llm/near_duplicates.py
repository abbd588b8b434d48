"""Near-duplicate texts: MinHash candidates, sequential Bayesian pruning, exact links.

1. Texts with the same set of shingles are one text from here on.
2. Texts whose MinHash signatures agree in a whole band share a bucket. Texts
   that buckets connect, directly or over others, form a *neighbourhood*; no link
   leaves it, up to the small chance that a similar pair shares no band.
3. Neighbourhoods are searched for links. A text is compared with all that are
   not linked to it yet, one batch of signature values after another; a pair is
   dropped as soon as the posterior probability of the wanted similarity falls
   below ``miss``. What is left is verified on the full sets.

A neighbourhood of more than ``chunk`` texts is dealt to several tasks, each with
the same few pivot texts, so that one pass connects most of a large group. Only
texts outside its largest part are then compared with the rest, again in chunks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components, roots
from eventide.llm.storage import staged
from eventide.llm.text_arrays import Texts, before, combine, mix, owner, span_hashes, text_blocks, word_runs

# Number of bands and signature values in each: a pair at 0.8 is missed once in 9,000 times.
BANDS = (30, 6)
BATCH = 32
COMPARED = 128
PIVOTS = 8
CHUNK = 1000
CACHED = 1 << 16
# Rounds that fill the bins of a signature, and the value of an empty bin.
ROUNDS = 10
EMPTY = np.uint32(2**32 - 1)
RUN_BASE = np.uint64(0x9E3779B97F4A7C15)
# Band keys that a task sorts at once, about 100 MB of arrays, and the fewest groups of keys for each shuffle partition.
KEYS_PER_GROUP = 1 << 22
LEAST_GROUPS = 8
KEY_GROUPS = pa.schema([("group", pa.int64()), ("keys", pa.binary()), ("ids", pa.binary()), ("linked", pa.binary())])

# A shingler gives the shingle hashes of a block of texts, and for each text (plus one) its first.
Shingler = Callable[[Texts], tuple[np.ndarray, np.ndarray]]
# Adds the column ``text`` to rows with the ``id`` of a text.
Fetch = Callable[[DataFrame], DataFrame]


def word_shingles(n: int) -> Shingler:
    """Runs of ``n`` words; a text with fewer words, but not none, is one shingle."""

    def shingle(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        first, last, bounds = texts.words()
        hashes = span_hashes(texts.data, first, last)
        counts = np.diff(bounds)
        runs = word_runs(np.append(hashes, np.zeros(n, np.uint64)), n)
        doc = owner(bounds, len(first))
        inside = np.arange(len(first)) + n <= bounds[1:][doc]
        for i in np.flatnonzero((counts > 0) & (counts < n)):
            whole = hashes[bounds[i]]
            for h in hashes[bounds[i] + 1 : bounds[i + 1]]:
                whole = combine(np.array([whole]), np.array([h]))[0]
            # Apart from runs of n words by the number of words.
            runs[bounds[i]] = combine(np.array([whole]), np.array([counts[i]], np.uint64))[0]
            inside[bounds[i]] = True
        sizes = np.where(counts >= n, counts - n + 1, counts > 0)
        return runs[: len(first)][inside], np.append(0, np.cumsum(sizes))

    return shingle


def _signatures(hashes: np.ndarray, bounds: np.ndarray, n: int, seed: int) -> np.ndarray:
    """``n`` MinHash values of each non-empty set, one row per set.

    Each round throws all hashes of a set into ``n`` bins; a bin keeps the least value
    of the first round that reaches it. A few rounds fill all bins, where one pass for
    each value would take ``n``. Bins that stay empty get the least value of the whole set.
    """
    factors = np.random.default_rng(seed).integers(1, 2**32, ROUNDS + n, dtype=np.uint32) | np.uint32(1)
    out = np.full((len(bounds) - 1, n), EMPTY)
    longest = max(CACHED, int(np.diff(bounds).max(initial=0)))
    places, values = np.empty(longest, np.uint64), np.empty(longest, np.uint32)
    # Whole sets of about ``CACHED`` hashes at a time, so that all passes over them stay in the processor's cache.
    a = 0
    while a < len(out):
        b = max(a + 1, int(np.searchsorted(bounds, bounds[a] + CACHED, "right")) - 1)
        mixed = mix(hashes[bounds[a] : bounds[b]] + np.uint64(seed))
        low, high = mixed.astype(np.uint32), (mixed >> np.uint64(32)).astype(np.uint32)
        sizes, starts, bins = np.diff(bounds[a : b + 1]), bounds[a:b] - bounds[a], out[a:b]
        rows = np.arange(b - a)
        own, other, first = low, high, np.repeat((rows * n).astype(np.uint64), sizes)
        for k in range(ROUNDS):
            place, value = places[: len(own)], values[: len(own)]
            np.multiply(own, factors[k], out=value)
            value += other
            # As a fraction of n, its whole part is the bin and the rest the value, led by the round.
            place[:] = value
            place *= np.uint64(n)
            value[:] = place
            value >>= np.uint32(8)
            value |= np.uint32(k << 24)
            place >>= np.uint64(32)
            place += first
            np.minimum.at(bins.reshape(-1), place.view(np.int64), value)
            unfilled = bins[rows].max(1) == EMPTY
            if np.count_nonzero(unfilled) < 0.6 * len(rows):
                stay = np.repeat(unfilled, sizes[rows])
                own, other, first, rows = own[stay], other[stay], first[stay], rows[unfilled]
            if not len(rows):
                break
        row, column = np.nonzero(bins[rows] == EMPTY)
        if len(row):
            row = rows[row]
            ends = np.cumsum(sizes[row])
            at = np.arange(ends[-1]) + np.repeat(starts[row] - ends + sizes[row], sizes[row])
            turned = low[at] * np.repeat(factors[ROUNDS + column], sizes[row]) + high[at]
            bins[row, column] = np.minimum.reduceat(turned, ends - sizes[row]) >> np.uint32(8) | np.uint32(ROUNDS << 24)
        a = b
    return out


def _distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each set sorted and without repeats."""
    hashes = hashes.copy()
    for a, b in zip(bounds[:-1], bounds[1:]):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    return hashes[new], before(new)[bounds]


def _run_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """A hash of each run of values, given the first value of all runs, the second and so on."""
    total = columns[0].copy()
    for column in columns[1:]:
        total *= RUN_BASE
        total += column
    return mix(total)


def char_shingles(n: int) -> Shingler:
    """Runs of ``n`` bytes; a shorter text, if not empty, is one shingle."""

    def shingle(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        sizes = texts.ends - texts.starts
        runs = np.zeros(len(texts.data), np.uint64)
        for a in range(0, len(runs) - n + 1, CACHED):
            data = texts.data[a : a + CACHED + n - 1].astype(np.uint64)
            m = len(data) - n + 1
            runs[a : a + m] = _run_hashes([data[k : k + m] for k in range(n)])
        # No run starts at the last n - 1 bytes of a text.
        inside = np.ones(len(runs), bool)
        for k in range(1, n):
            inside[texts.ends[sizes >= k] - k] = False
        short = np.flatnonzero((sizes > 0) & (sizes < n))
        if len(short):
            # Filled up with a value that no byte has.
            at = texts.starts[short] + np.arange(n)[:, None]
            filled = np.where(at < texts.ends[short], texts.data[np.minimum(at, len(runs) - 1)], np.uint64(256))
            runs[texts.starts[short]] = _run_hashes(list(filled))
            inside[texts.starts[short]] = True
        return runs[inside], np.append(0, np.cumsum(np.maximum(sizes - n + 1, sizes > 0)))

    return shingle


def shingled(docs: DataFrame, shingler: Shingler, lower: bool = True) -> DataFrame:
    """id, n_shingles and set_id (null for an empty set) of every text."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in text_blocks(batch.column(1), lower):
                hashes, bounds = _distinct(*shingler(texts))
                sizes = np.diff(bounds)
                full = sizes > 0
                starts = bounds[:-1][full]
                sets = np.full(len(sizes), None, object)
                if len(starts):
                    totals = np.stack([np.add.reduceat(mix(hashes), starts), np.bitwise_xor.reduceat(hashes, starts)], 1)
                    sets[full] = [t.tobytes() for t in totals]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary())], ["id", "n_shingles", "set_id"]
                )

    return docs.select("id", "text").mapInArrow(describe, "id long, n_shingles long, set_id binary")


def band_keys(docs: DataFrame, shingler: Shingler, lower: bool, bands: tuple[int, int], groups: int) -> DataFrame:
    """The band keys of every text that has shingles, dealt to ``groups`` by value and packed into arrays.

    A row has a group's keys from one block of texts, 6 bytes each, and the ids of their
    texts. Of texts that share a band in one block only the first is listed; links from
    the others to it are the ids ``linked`` to ``ids`` in a row without keys. So a bucket
    of very many texts sends few keys to its task.
    """
    n_bands, n_rows = bands
    factors = np.random.default_rng(n_rows).integers(1, 2**64, n_rows, dtype=np.uint64) | np.uint64(1)

    def packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
        width = values.nbytes // max(1, len(values))
        return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * width).astype(np.int32)), pa.py_buffer(values)])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in text_blocks(batch.column(1), lower):
                hashes, bounds = shingler(texts)
                full = np.flatnonzero(np.diff(bounds))
                if not len(full):
                    continue
                values = _signatures(hashes, np.append(bounds[:-1][full], len(hashes)), n_bands * n_rows, 1)
                values = values.reshape(-1, n_bands, n_rows)
                keys = np.repeat(np.arange(n_bands, dtype=np.uint64)[None], len(full), 0)
                for k in range(n_rows):
                    keys += values[:, :, k] * factors[k]
                keys = mix(keys.ravel())
                order = np.argsort(keys)
                keys, ids = keys[order], batch.column(0).to_numpy()[a:b][full][order // n_bands]
                new = np.append(True, keys[1:] != keys[:-1])
                again = np.flatnonzero(~new)
                linked, to = roots(ids[again], ids[again - 1])

                # The upper half of a key gives its group, the lower 6 bytes tell it from others there.
                keys, ids = keys[new], ids[new]
                group = ((keys >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
                starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
                cuts = np.append(starts, len(keys))
                short = np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6])
                columns = [pa.array(group[starts]), packed(short, cuts), packed(ids, cuts), pa.nulls(len(starts), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, KEY_GROUPS.names)
                if len(linked):
                    row = [[int(group[0])], [b""], [to.tobytes()], [linked.tobytes()]]
                    yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, KEY_GROUPS)], KEY_GROUPS.names)

    return docs.select("id", "text").mapInArrow(sign, "group long, keys binary, ids binary, linked binary")


def neighbourhoods(keys: DataFrame) -> DataFrame:
    """id and component of the texts that share a bucket with another one, over any number of steps.

    Each band key is shuffled once and never written: a task sorts the keys of one group after another.
    """

    def joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(column.drop_null().to_pylist()), dtype)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches):
            for start, end in zip(cuts[:-1], cuts[1:]):
                group = table.slice(start, end - start)
                links = group.filter(group.column("linked").is_valid())
                listed = group.filter(group.column("linked").is_null())
                ids, short = joined(listed.column("ids"), np.int64), joined(listed.column("keys"), np.uint8)
                wide = np.zeros((len(ids), 8), np.uint8)
                wide[:, :6] = short.reshape(-1, 6)
                own = wide.view("<u8").ravel()
                order = np.argsort(own)
                own, ids = own[order], ids[order]
                same = np.flatnonzero(own[1:] == own[:-1])
                a, b = roots(
                    np.concatenate([ids[same + 1], joined(links.column("linked"), np.int64)]),
                    np.concatenate([ids[same], joined(links.column("ids"), np.int64)]),
                )
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return connected_components(keys.repartition("group").sortWithinPartitions("group").mapInArrow(meet, "a long, b long"))


# --- search within a neighbourhood --------------------------------------------

@lru_cache
def least_matches(n: int, similarity: float, miss: float) -> int:
    """The fewest of ``n`` equal signature values that leave the similarity possible.

    With a uniform prior, the similarity given m matches has a beta posterior; its
    mass above ``similarity`` is the chance of at most m successes in n + 1 draws.
    """
    total = 0.0
    for m in range(n + 1):
        total += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        if total >= miss:
            return m
    return n + 1


def possible(signatures: np.ndarray, i: int, others: np.ndarray, similarity: float, miss: float) -> np.ndarray:
    """The ``others`` whose signatures leave it possible that they are similar to text ``i``."""
    matches = np.zeros(len(others), np.int64)
    for a in range(0, signatures.shape[1], BATCH):
        matches += (signatures[others, a : a + BATCH] == signatures[i, a : a + BATCH]).sum(1)
        stay = matches >= least_matches(a + BATCH, similarity, miss)
        others, matches = others[stay], matches[stay]
    return others


def similar(hashes: np.ndarray, bounds: np.ndarray, i: int, others: np.ndarray, percent: int) -> np.ndarray:
    """The ``others`` with an exact Jaccard similarity to set ``i`` of at least ``percent`` / 100."""
    own = hashes[bounds[i] : bounds[i + 1]]
    found = []
    for j in others:
        other = hashes[bounds[j] : bounds[j + 1]]
        if 100 * min(len(own), len(other)) < percent * max(len(own), len(other)):
            continue
        place = np.searchsorted(own, other)
        place[place == len(own)] = 0
        both = int((own[place] == other).sum())
        if 100 * both >= percent * (len(own) + len(other) - both):
            found.append(j)
    return np.array(found, np.int64)


def link(hashes: np.ndarray, bounds: np.ndarray, signatures: np.ndarray, labels: np.ndarray, loose: np.ndarray, percent: int, miss: float) -> list[tuple[int, int]]:
    """Links that connect everything that similarity connects.

    Texts of one label are connected already. Only pairs with a ``loose`` text are compared.
    """
    open_, links = np.ones(len(labels), bool), []
    for root in range(len(labels)):
        if not open_[root]:
            continue
        reached = list(np.flatnonzero(labels == labels[root]))
        open_[reached] = False
        while reached:
            i = reached.pop()
            others = np.flatnonzero(open_ if loose[i] else open_ & loose)
            if not len(others):
                continue
            others = possible(signatures, i, others, percent / 100, miss)
            for j in similar(hashes, bounds, i, others, percent):
                links.append((i, int(j)))
                if open_[j]:
                    more = np.flatnonzero(open_ & (labels == labels[j]))
                    open_[more] = False
                    reached += list(more)
    return links


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, and where each group starts, from batches sorted by their first column."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = table.column(0).to_numpy()
        cuts = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
        if len(cuts) > 1:
            yield table.slice(0, cuts[-1]), cuts
        rest = table.slice(cuts[-1])
    if rest is not None and len(rest):
        yield rest, np.array([0, len(rest)])


def search(groups: DataFrame, shingler: Shingler, lower: bool, percent: int, miss: float) -> DataFrame:
    """Links (a, b) within each group of ``groups`` (key, id, label, loose, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches):
            parts, sizes = [], []
            for chunk in table.column("text").chunks:
                for _, _, texts in text_blocks(chunk, lower):
                    hashes, bounds = _distinct(*shingler(texts))
                    parts.append(hashes)
                    sizes.append(np.diff(bounds))
            hashes, bounds = np.concatenate(parts), np.append(0, np.cumsum(np.concatenate(sizes)))
            signatures = _signatures(hashes, bounds, COMPARED, 2)
            ids, labels, loose = (table.column(c).to_numpy() for c in ("id", "label", "loose"))
            found = [
                (a + i, a + j)
                for a, b in zip(cuts[:-1], cuts[1:])
                for i, j in link(hashes, bounds[a : b + 1], signatures[a:b], labels[a:b], loose[a:b], percent, miss)
            ]
            found = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids[found[:, 0]]), pa.array(ids[found[:, 1]])], ["a", "b"])

    dealt = groups.select("key", "id", "label", "loose", "text").repartition("key").sortWithinPartitions("key", "id")
    return dealt.mapInArrow(run, "a long, b long")


def links(fetch: Fetch, near: DataFrame, shingler: Shingler, lower: bool = True, percent: int = 80, miss: float = 1e-6, chunk: int = CHUNK) -> DataFrame:
    """Links (a, b) that connect all similar texts of each neighbourhood ``near`` (id, component)."""
    sizes = near.groupBy("component").agg(F.count("*").alias("n")).where("n > 1")
    near = staged(near.join(sizes, "component"), "neighbourhoods")
    texts = staged(fetch(near).select("component", "n", "id", "text"), "neighbour-texts")
    n_chunks = F.ceil(F.col("n") / chunk)
    turn = F.xxhash64("id")

    # The texts with the least hashes of a large neighbourhood go to all of its chunks.
    large = near.where(F.col("n") > chunk)
    pivots = (
        large.groupBy("component", F.pmod(turn, F.lit(PIVOTS)).alias("p")).agg(F.min_by("id", turn).alias("id"))
        .select("id", F.lit(True).alias("pivot"))
    )
    own = F.array(F.pmod(turn, n_chunks))
    everywhere = F.sequence(F.lit(0).cast("long"), n_chunks - 1)
    dealt = texts.join(pivots, "id", "left").withColumn("part", F.explode(F.when(F.col("pivot"), everywhere).otherwise(own)))
    dealt = dealt.select(F.xxhash64("component", "part").alias("key"), "id", F.col("id").alias("label"), F.lit(True).alias("loose"), "text")
    found = staged(search(dealt, shingler, lower, percent, miss), "links")
    if not large.limit(1).count():
        return found

    # Texts of large neighbourhoods outside the largest part are compared with all others.
    parts = connected_components(found).withColumnRenamed("component", "label")
    labelled = staged(large.join(parts, "id", "left").withColumn("label", F.coalesce("label", "id")), "parts")
    main = labelled.groupBy("component", "label").count().groupBy("component").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    labelled = labelled.join(main, "component").withColumn("loose", F.col("label") != F.col("main"))
    loose = labelled.where("loose").groupBy("component").agg(F.count("*").alias("n_loose"))
    labelled = staged(labelled.join(loose, "component").select("id", "label", "loose", "n_loose"), "loose-texts")
    n_loose = F.ceil(F.col("n_loose") / chunk)
    rows = F.sequence(F.lit(0).cast("long"), n_loose - 1)
    columns = F.sequence(F.lit(0).cast("long"), n_chunks - 1)
    row, column = F.pmod(turn, n_loose), F.pmod(turn, n_chunks)
    cell = lambda r, c, kept: F.struct(r.alias("r"), c.alias("c"), kept.alias("loose"))
    # A loose text stands in its row as loose, and in its column among all others.
    cells = F.when(F.col("loose"), F.array_distinct(F.concat(
        F.transform(columns, lambda c: cell(row, c, F.lit(True))),
        F.filter(F.transform(rows, lambda r: cell(r, column, F.lit(False))), lambda x: x["r"] != row),
    ))).otherwise(F.transform(rows, lambda r: cell(r, column, F.lit(False))))
    again = texts.join(labelled, "id").withColumn("cell", F.explode(cells))
    again = again.select(F.xxhash64("component", "cell.r", "cell.c").alias("key"), "id", "label", "cell.loose", "text")
    return found.union(search(again, shingler, lower, percent, miss))


def linked_texts(docs: DataFrame, shingler: Shingler, n_texts: int, among: DataFrame | None = None, lower: bool = True, percent: int = 80, miss: float = 1e-6, chunk: int = CHUNK, bands: tuple[int, int] = BANDS, fetch: Fetch | None = None) -> DataFrame:
    """id and component (the smallest id reachable over links) of those of ``n_texts`` texts that have links.

    Only texts with an id in ``among`` are searched for links, if it is given. ``fetch``
    finds the texts of chosen ids again where that is cheaper than a join with ``docs``.
    Texts of ``docs`` (id, text) that are often the same should be merged before.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(LEAST_GROUPS * partitions, -(-n_texts * bands[0] // KEYS_PER_GROUP))
    near = neighbourhoods(band_keys(docs, shingler, lower, bands, groups))
    if among is not None:
        near = near.join(among, "id", "left_semi")
    return staged(connected_components(links(fetch or (lambda ids: docs.join(ids, "id")), near, shingler, lower, percent, miss, chunk)), "components")


def near_duplicates(docs: DataFrame, shingler: Shingler | None = None, lower: bool = True, percent: int = 80, miss: float = 1e-6, chunk: int = CHUNK, bands: tuple[int, int] = BANDS) -> DataFrame:
    """id, n_shingles and component (the smallest id reachable over links) of every row of ``docs`` (id, text).

    Two texts are linked if their shingle sets have a Jaccard similarity of at least
    ``percent`` / 100. Null and empty texts have no shingles and are linked with
    nothing. Rows with a null id are left out; rows with the same id get the same component.
    """
    shingler = shingler or word_shingles(5)
    docs = docs.where("id is not null")
    signed = staged(shingled(docs, shingler, lower), "shingle-sets")
    sets = staged(signed.where("set_id is not null").groupBy("set_id").agg(F.min("id").alias("id")), "distinct-sets")
    joined = linked_texts(docs, shingler, signed.count(), sets.select("id"), lower, percent, miss, chunk, bands).withColumnRenamed("id", "first")
    members = sets.select("set_id", F.col("id").alias("first"))
    return (
        signed.select("id", "n_shingles", "set_id").join(members, "set_id", "left").join(joined, "first", "left")
        .select("id", "n_shingles", F.coalesce("component", "first", "id").alias("component"))
    )


def keep_one_each(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without near-duplicates of a smaller ``doc_id``, with all their columns."""
    found = near_duplicates(docs.select(F.col("doc_id").alias("id"), "text"), **options)
    dropped = staged(found.where("id != component").select(F.col("id").alias("doc_id")).distinct(), "near-duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
