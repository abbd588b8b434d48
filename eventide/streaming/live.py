"""Live stages over stamped rows: windowed counts, rankings, distinct counts.

A row counts in a window only if ``window_end + lateness`` is later than the
watermark stamped on it. ``WindowCounts`` counts rows once, by slide and key,
and spreads these counts to windows when the windows close.

Other stages expand each row to the windows it may still enter, keyed by ``t = window_end - 1 µs``, the event time Spark's own
watermark runs on. That watermark is held back by the window size plus the
delay and lateness, so Spark never drops a row the stamped rule keeps; it
only decides when a window has closed and can be emitted in append mode.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.functions.time import duration_micros, micros
from eventide.operators.windows import count_spans, top_n_of_spans, windows_of
from eventide.plans.scans import floor_div
from eventide.streaming.arrival import END_OF_INPUT_US, child_names, write_once
from eventide.streaming.revised import TimeLog


def open_windows(
    stamped: DataFrame,
    size: str,
    slide: str | None = None,
    *,
    delay: str = "0 seconds",
    lateness: str = "0 seconds",
    where: Column | None = None,
    columns: Sequence[str | Column] = (),
) -> DataFrame:
    """Rows expanded to the windows they still count in, with ``t`` watermarked.

    ``where`` selects the rows that count; the end-of-input row always passes.
    """
    size_us = duration_micros(size)
    slide_us = duration_micros(slide) if slide else size_us
    if size_us % slide_us:
        raise ValueError("live windows need a size that is a whole number of slides")
    late_us = duration_micros(lateness)
    hold_us = size_us + duration_micros(delay) + late_us + 1_000_000
    rows = stamped if where is None else stamped.filter(F.col("end_of_input") | where)
    pane = floor_div(F.col("event_us"), slide_us)
    per_window = size_us // slide_us
    ends = rows.select(
        "end_of_input", "wm_us", *columns,
        F.explode(F.sequence((pane + 1) * F.lit(slide_us), (pane + F.lit(per_window)) * F.lit(slide_us),
                             F.lit(slide_us))).alias("end_us"),
    )
    counted = ends.filter(
        F.col("end_of_input") | F.col("wm_us").isNull() | (F.col("end_us") + F.lit(late_us) > F.col("wm_us"))
    )
    return counted.withColumn("t", F.timestamp_micros(F.col("end_us") - 1)).withWatermark(
        "t", f"{hold_us // 1_000_000} seconds"
    )


class WindowCounts:
    """Counts per sliding window and key, each given out once, when its window has closed.

    A row is counted under its slide and the first window it may still enter.
    These counts are stored by stretch of event time; a micro-batch reads only
    the stretches whose windows close with it. ``keys`` declares the key columns,
    such as ``"item_id long"``.
    """

    def __init__(self, spark: SparkSession, path: str, keys: str, size: str, slide: str | None = None, *,
                 delay: str = "0 seconds", lateness: str = "0 seconds", where: Column | None = None):
        self.keys = StructType.fromDDL(keys).names if keys else []
        self.size_us = duration_micros(size)
        self.slide_us = duration_micros(slide) if slide else self.size_us
        if self.size_us % self.slide_us:
            raise ValueError("live windows need a size that is a whole number of slides")
        self.per_window = self.size_us // self.slide_us
        self.delay_us, self.late_us, self.where = duration_micros(delay), duration_micros(lateness), where
        columns = ", ".join(filter(None, [keys, "ts timestamp, _first long, _n long"]))
        self.log = TimeLog(spark, f"{path}/slides", columns, max(self.size_us, 3_600_000_000))
        self.spark, self.marks = spark, f"{path}/marks"

    def _counted(self, rows: DataFrame) -> DataFrame:
        """The rows that count, with their slide ``_s`` and the first window they may still enter."""
        slide = floor_div(F.col("event_us"), self.slide_us)
        open_from = floor_div(F.col("wm_us") - F.lit(self.late_us), self.slide_us)
        counted = rows.filter(~F.col("end_of_input")) if self.where is None else rows.filter(~F.col("end_of_input") & self.where)
        counted = counted.select(*self.keys, "wm_us", slide.alias("_s"), (F.greatest(slide, open_from) + 1).alias("_first"))
        return counted.filter(F.col("_first") <= F.col("_s") + self.per_window)

    def _add(self, counted: DataFrame, batch_id: int) -> None:
        slides = counted.groupBy(*self.keys, "_s", "_first").agg(F.count(F.lit(1)).alias("_n"))
        self.log.add(slides.withColumn("ts", F.timestamp_micros(F.col("_s") * F.lit(self.slide_us))), batch_id)

    def _stored(self, batch_id: int, after: int | None) -> DataFrame:
        """Counts of all micro-batches up to this one, without those that lie before the windows from ``after`` on."""
        parts = self.log.parts()
        if after is not None:
            parts = {p for p in parts if (p + 1) * self.log.unit_us + self.size_us > after * self.slide_us}
        stored = self.log.read(parts).filter(F.col("batch") <= batch_id)
        return stored.withColumn("_last", floor_div(micros("ts"), self.slide_us) + self.per_window)

    def closed(self, rows: DataFrame, batch_id: int, top: int | None = None) -> DataFrame:
        """``window_start, window_end``, the keys and ``cnt`` of windows that close with this micro-batch.

        With ``top``, only the keys of the ``top`` largest counts: ``window_end, rank``, the keys and ``cnt``.
        """
        self._add(self._counted(rows), batch_id)
        # Windows up to the watermark after this micro-batch are closed; those up to the one before it were given out.
        before, now = (
            None if top_us is None else (top_us - self.delay_us - self.late_us) // self.slide_us
            for top_us in event_times(rows, batch_id, self.marks)
        )
        first = F.col("_first") if before is None else F.greatest("_first", F.lit(before + 1))
        closing = self._stored(batch_id, before).withColumn("_first", first)
        closing = closing.withColumn("_last", F.least("_last", F.lit(now).cast("long"))).filter("_first <= _last")
        spans = count_spans(closing.select(*self.keys, "_first", "_last", "_n"), self.keys, self.per_window)
        if top is not None:
            return top_n_of_spans(spans, self.keys, top, self.slide_us, self.per_window)
        return windows_of(spans, self.keys, self.size_us, self.slide_us)

    def reopened(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """New counts of windows that had closed on time and that late rows of this micro-batch still entered."""
        counted = self._counted(rows)
        self._add(counted, batch_id)
        late = counted.withColumn("_last", F.least(F.col("_s") + self.per_window, floor_div(F.col("wm_us"), self.slide_us)))
        late = late.filter(F.col("wm_us").isNotNull() & (F.col("_first") <= F.col("_last")))
        late = late.groupBy(*self.keys, "_first", "_last").agg(F.count(F.lit(1)).alias("_late")).withColumn("_n", F.lit(0).cast("long")).persist()
        stored = self._stored(batch_id, late.agg(F.min("_first")).first()[0]).withColumn("_late", F.lit(0).cast("long"))
        columns = [*self.keys, "_first", "_last", "_n", "_late"]
        spans = count_spans(stored.select(*columns).union(late.select(*columns)), self.keys, self.per_window, ["_n", "_late"])
        return windows_of(spans.filter("_late > 0"), self.keys, self.size_us, self.slide_us)


def event_times(rows: DataFrame, batch_id: int, path: str) -> tuple[int | None, int | None]:
    """The greatest event time before and after a micro-batch, in microseconds; ``path`` keeps that of each one."""
    write_once(rows.agg(F.max("event_us").alias("top_us")), f"{path}/batch={batch_id}")
    top = lambda known: F.max(F.when(known, F.col("top_us")))
    return tuple(rows.sparkSession.read.parquet(path).agg(top(F.col("batch") < batch_id), top(F.col("batch") <= batch_id)).first())


class WaitingRows:
    """Rows that wait for later ones: each micro-batch writes all that still wait after it."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def before(self, batch_id: int) -> DataFrame:
        """The rows left by the micro-batch before this one."""
        done = [int(name.split("=")[1]) for name in child_names(self.spark, self.path) if name.startswith("batch=")]
        last = max((b for b in done if b < batch_id), default=None)
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/batch={last}")

    def keep(self, rows: DataFrame, batch_id: int) -> None:
        write_once(rows, f"{self.path}/batch={batch_id}")


def closed_distinct_counts(windows: DataFrame, of: str, count_name: str) -> DataFrame:
    """Distinct values of ``of`` per window, emitted once each window has closed."""
    return windows.dropDuplicates(["t", of]).groupBy("t").agg(F.count(F.lit(1)).alias(count_name))


def with_bounds(df: DataFrame, size: str) -> DataFrame:
    """``t`` back to ``window_start, window_end``; the end-of-input window is dropped."""
    size_us = duration_micros(size)
    end_us = F.unix_micros("t") + 1
    return (
        df.filter(end_us < F.lit(END_OF_INPUT_US))
        .withColumn("window_end", F.timestamp_micros(end_us))
        .withColumn("window_start", F.timestamp_micros(end_us - F.lit(size_us)))
        .drop("t")
    )


def batch_writer(path: str, shape: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function writing ``shape(batch)`` once per batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(shape(batch), f"{path}/batch={batch_id}")

    return write
