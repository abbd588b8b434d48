"""Time windows, windowed counts and per-window rankings.

Windows are ``[start, end)`` and start on multiples of the slide from the
epoch. A sliding window count expands each row into ``size / slide`` windows.
Instead of expanding rows, ``window_count`` first counts rows per (key, pane),
a pane being one slide of time, and then finds the spans of windows in which a
key's count stays the same. Only the result has a row for each window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.text import format_utc
from eventide.functions.time import duration_micros, micros
from eventide.plans.scans import floor_div


# Length of the stretches of time that sliding windows are dealt out by, in windows.
STRETCH_SIZES = 16
# Parts that the keys of one stretch are dealt to.
PARTS_PER_STRETCH = 64


def window_bounds(end_micros: Column, size_us: int) -> list[Column]:
    end = F.timestamp_micros(end_micros)
    return [F.timestamp_micros(end_micros - F.lit(size_us)).alias("window_start"), end.alias("window_end")]


def tumbling_start(ts: Column | str, size: str | int) -> Column:
    """Start, in microseconds, of the tumbling window holding ``ts``."""
    size_us = duration_micros(size)
    return floor_div(micros(ts), size_us) * F.lit(size_us)


def count_spans(counted: DataFrame, keys: Sequence[str], per_window: int, sums: Sequence[str] = ("_n",)) -> DataFrame:
    """Spans of successive windows in which a key's counts stay the same: keys, ``_from``, ``_to``, ``sums``.

    ``counted`` has counts ``sums`` and the numbers ``_first`` and ``_last`` of the windows
    they are in. Counts change only where rows enter or leave, so a running sum over these
    changes gives all windows without a row for each. Spans of one key don't overlap. Keys
    are split by stretches of time; each part of time is dealt to few tasks, so that
    rankings of its windows can mostly be settled where the spans are made.
    """
    stretch = STRETCH_SIZES * per_window
    first, last = F.col("_first"), F.col("_last")
    dealt = counted.select(
        "*", F.explode(F.sequence(floor_div(first, stretch), floor_div(last, stretch))).alias("_stretch"),
        F.pmod(F.xxhash64(*keys), F.lit(PARTS_PER_STRETCH)).alias("_part") if keys else F.lit(0).alias("_part"),
    )
    # A given number of partitions, as the few bytes before the expansion would else be put into one.
    n = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    start = F.col("_stretch") * F.lit(stretch)
    change = lambda at, sign: F.struct(at.alias("_from"), *[(F.col(c) * sign).alias(c) for c in sums])
    changes = dealt.repartition(n, "_stretch", "_part").select(*keys, "_stretch", "_part", F.inline(F.array(
        change(F.greatest(first, start), 1), change(F.least(last, start + F.lit(stretch - 1)) + 1, -1),
    )))
    by = Window.partitionBy(*keys, "_stretch", "_part").orderBy("_from")
    so_far = by.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = changes.select(*keys, "_from", (F.lead("_from").over(by) - 1).alias("_to"), *[F.sum(c).over(so_far).alias(c) for c in sums])
    return spans.filter((F.col("_from") <= F.col("_to")) & (F.col(sums[0]) > 0))


def windows_of(spans: DataFrame, keys: Sequence[str], size_us: int, slide_us: int, count_name: str = "cnt") -> DataFrame:
    """One row for each window of ``spans``: ``window_start, window_end, *keys, cnt``."""
    ends = spans.select(*keys, "_n", F.explode(F.sequence("_from", "_to")).alias("_end"))
    return ends.select(*window_bounds(F.col("_end") * F.lit(slide_us), size_us), *keys, F.col("_n").alias(count_name))


def top_n_of_spans(spans: DataFrame, keys: Sequence[str], n: int, slide_us: int, per_window: int) -> DataFrame:
    """The ``n`` largest counts per window, as ``top_n_per_window`` gives them for ``windows_of(spans)``.

    A span is cut into blocks of 1, 2, 4 and so on windows that start at multiples of their
    length. What is not among the first ``n`` of a block isn't in any of its windows either,
    so only the first of each block are spread to windows.
    """
    blocks = []
    for level in range((STRETCH_SIZES * per_window).bit_length()):
        low = F.shiftright(F.col("_from") + F.lit((1 << level) - 1), level)
        high = F.shiftright(F.col("_to") + 1, level)
        for block, odd in ((low, low), (high - 1, high)):
            found = F.struct(F.lit(1 << level).cast("long").alias("_length"), block.alias("_block"))
            blocks.append(F.when((low < high) & (odd.bitwiseAND(F.lit(1)) == 1), found))
    cut = spans.select(*keys, F.col("_n").alias("cnt"), F.inline(F.array_compact(F.array(*blocks))))
    order = [F.col("cnt").desc(), *[F.col(k).asc() for k in keys]]
    placed = F.row_number().over(Window.partitionBy("_length", "_block").orderBy(*order))
    best = cut.withColumn("_place", placed).filter(F.col("_place") <= n)
    start = F.col("_block") * F.col("_length")
    ends = F.sequence(start, start + F.col("_length") - 1)
    ends = best.select(*keys, "cnt", F.explode(ends).alias("_end"))
    return top_n_per_window(ends.withColumn("window_end", F.timestamp_micros(F.col("_end") * F.lit(slide_us))), keys, n)


def _pane_counts(df: DataFrame, keys: Sequence[str], slide_us: int, per_window: int, time_col: str) -> DataFrame:
    """Rows per key and slide, with the numbers of the windows they are in."""
    panes = df.select(*keys, (floor_div(micros(time_col), slide_us) + 1).alias("_first")).groupBy(*keys, "_first").agg(F.count(F.lit(1)).alias("_n"))
    return panes.withColumn("_last", F.col("_first") + F.lit(per_window - 1))


def window_count(
    df: DataFrame,
    keys: Sequence[str],
    size: str | int,
    slide: str | int | None = None,
    *,
    time_col: str = "ts",
    count_name: str = "cnt",
) -> DataFrame:
    """Rows per (window, keys): ``window_start, window_end, *keys, cnt``.

    Only windows holding at least one row appear. ``slide=None`` gives tumbling
    windows. A null key is a group of its own.
    """
    keys = list(keys)
    size_us = duration_micros(size)
    slide_us = duration_micros(slide) if slide is not None else size_us
    if size_us <= 0 or slide_us <= 0:
        raise ValueError("window size and slide must be positive")
    if size_us % slide_us:
        return _window_count_general(df, keys, size, slide, time_col, count_name)
    per_window = size_us // slide_us
    panes = _pane_counts(df, keys, slide_us, per_window, time_col)
    if per_window == 1:
        return panes.select(*window_bounds(F.col("_first") * F.lit(slide_us), size_us), *keys, F.col("_n").alias(count_name))
    return windows_of(count_spans(panes, keys, per_window), keys, size_us, slide_us, count_name)


def top_n_windows(df: DataFrame, keys: Sequence[str], n: int, size: str | int, slide: str | int, *, time_col: str = "ts") -> DataFrame:
    """The ``n`` keys with most rows per sliding window: ``window_end, rank, *keys, cnt``."""
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    if size_us % slide_us:
        return top_n_per_window(window_count(df, keys, size, slide, time_col=time_col), keys, n)
    per_window = size_us // slide_us
    spans = count_spans(_pane_counts(df, keys, slide_us, per_window, time_col), keys, per_window)
    return top_n_of_spans(spans, keys, n, slide_us, per_window)


def _window_count_general(df, keys, size, slide, time_col, count_name):
    win = F.window(time_col, size, slide) if slide is not None else F.window(time_col, size)
    return (
        df.groupBy(win.alias("_w"), *keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *keys, count_name)
    )


def top_n_per_window(
    counts: DataFrame,
    keys: Sequence[str],
    n: int,
    *,
    by: str = "cnt",
    window_col: str = "window_end",
) -> DataFrame:
    """The ``n`` largest ``by`` per window, ties broken by the keys ascending.

    Ranks start at 1 and are never shared. The filter on ``row_number`` lets
    Spark keep only ``n`` rows per window in each task before the shuffle.
    """
    keys = list(keys)
    order = Window.partitionBy(window_col).orderBy(F.col(by).desc(), *[F.col(k).asc() for k in keys])
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= n)
        .select(window_col, "rank", *keys, by)
    )


def ranking_report(ranked: DataFrame, key: str, *, by: str = "cnt", window_col: str = "window_end") -> DataFrame:
    """One printable text block per window: a header line, then one line per rank.

    ``window end: 2026-03-02 01:00:00`` followed by lines such as
    ``No1: item_id=4417 count=35``, joined by newlines.
    """
    line = F.concat(
        F.lit("No"), F.col("rank").cast("string"),
        F.lit(f": {key}="), F.col(key).cast("string"),
        F.lit(" count="), F.col(by).cast("string"),
    )
    grouped = ranked.groupBy(window_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank").alias("r"), line.alias("line")))).alias("_lines")
    )
    header = F.concat(F.lit("window end: "), format_utc(window_col))
    report = F.array_join(
        F.concat(F.array(header), F.transform("_lines", lambda x: x["line"])), "\n"
    )
    return grouped.select(window_col, report.alias("report"))
