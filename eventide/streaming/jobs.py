"""Ready-to-run live jobs over a folder of log tables.

Each job reads its log as a stream, runs to the end of what is there
(``availableNow``), marks the end of input and returns its final output
table. Pass ``root`` to resume an earlier run from its checkpoints and
``max_files_per_trigger`` to take the log a few files per micro-batch. A log
under a given ``root`` stays open for rows to come; ``seal=True`` closes it,
which reports the last windows and timers. Without a ``root`` nothing can be
resumed, so the log is closed at its end.
"""

from __future__ import annotations

from collections.abc import Callable
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide import tables as T
from eventide.functions.bitmap import visitor_offset
from eventide.functions.time import duration_micros, micros
from eventide.plans.scans import floor_div, prefix_aggregate
from eventide.session import ensure_utc, new_run_dir
from eventide.streaming.arrival import ArrivalStage, path_exists, stream_path, write_once
from eventide.streaming.live import (
    WaitingRows,
    WindowCounts,
    batch_writer,
    closed_distinct_counts,
    event_times,
    open_windows,
    with_bounds,
)
from eventide.streaming.revised import PartTable, TimeLog


def _ship_by_value(module) -> None:
    """Send a module's functions to Python workers by value, so workers need not import the package."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


class LiveRun:
    """Folders of one run of a live job: checkpoints and tables, under the shared state root."""

    def __init__(self, spark: SparkSession, name: str, root: str | None = None,
                 max_files_per_trigger: int | None = None, seal: bool | None = None):
        ensure_utc(spark)
        self.spark = spark
        self.seal = root is None if seal is None else seal
        self.root = root or new_run_dir(spark, name)
        self.max_files = max_files_per_trigger

    def checkpoint(self, stage: str) -> str:
        return f"{self.root}/checkpoints/{stage}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def source(self, path: str) -> DataFrame:
        schema = self.spark.read.parquet(path).schema
        reader = self.spark.readStream.schema(schema)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.parquet(stream_path(self.spark, path))

    def sink(self, df: DataFrame, stage: str, write, mode: str = "append"):
        query = (
            df.writeStream.outputMode(mode)
            .foreachBatch(write)
            .option("checkpointLocation", self.checkpoint(stage))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return query

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        return self.read_batches(self.table(name), schema).drop("batch")

    def read_batches(self, path: str, schema: StructType | str) -> DataFrame:
        """A table with one folder per micro-batch, and the ``batch`` of each row; ``schema`` is that of an empty one."""
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("long"))
        return self.spark.read.parquet(path)

    def arrivals(self, path: str, *, millis: bool = False, delay: str = "0 seconds", prepare=None,
                 typed: bool = True) -> ArrivalStage:
        """Run the arrival stage over the log at ``path`` and seal it."""
        def with_time(batch: DataFrame, batch_id: int) -> DataFrame:
            rows = T.with_event_time(batch, millis=millis) if typed else batch
            return prepare(rows, batch_id) if prepare else rows

        stage = ArrivalStage(self.spark, self.root, micros("ts"), duration_micros(delay), with_time)
        stage.run(self.source(path), self.checkpoint("arrival")).awaitTermination()
        if self.seal and path_exists(self.spark, stage.stamped):
            stage.seal(stage.table())
        return stage


def _windowed_counts_job(run: LiveRun, stage: ArrivalStage, keys: str, size: str, slide: str | None, shape=lambda c: c,
                         top: int | None = None, **options) -> None:
    """Write ``shape`` of each micro-batch's closed window counts, or of the ``top`` ones, to the output table."""
    counts = WindowCounts(run.spark, run.table("window_counts"), keys, size, slide, **options)

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{run.table('output')}/batch={batch_id}"
        if not path_exists(run.spark, f"{target}/_SUCCESS"):
            write_once(shape(counts.closed(batch, batch_id, top)), target)

    run.sink(stage.stream(), "windows", write)


def _views():
    return F.col("behavior") == F.lit("pv")


def _not_uninstall():
    return F.col("behavior") != F.lit("Unistall")

_RANKED_ITEMS = "window_end timestamp, rank int, item_id long, cnt long"
_RANKED_URLS = "window_end timestamp, rank int, url string, cnt long"


def hot_items_job(spark: SparkSession, base: str, root: str | None = None, max_files_per_trigger=None,
        seal: bool | None = None) -> DataFrame:
    """Top 3 viewed items of the last hour, every 5 minutes, appended as each window closes."""
    run = LiveRun(spark, "hot_items_job", root, max_files_per_trigger, seal)
    stage = run.arrivals(T.table_path(base, T.USER_BEHAVIOR))
    if path_exists(spark, stage.stamped):
        _windowed_counts_job(run, stage, "item_id long", "1 hour", "5 minutes", top=3, where=_views())
    return run.read("output", _RANKED_ITEMS)


def page_views_job(spark: SparkSession, base: str, root: str | None = None, max_files_per_trigger=None,
        seal: bool | None = None) -> DataFrame:
    """Page views per hour, appended as each hour closes."""
    run = LiveRun(spark, "page_views_job", root, max_files_per_trigger, seal)
    stage = run.arrivals(T.table_path(base, T.USER_BEHAVIOR))
    if path_exists(spark, stage.stamped):
        _windowed_counts_job(run, stage, "", "1 hour", None, lambda c: c.withColumnRenamed("cnt", "pv"), where=_views())
    return run.read("output", "window_start timestamp, window_end timestamp, pv long")


def unique_visitors_job(spark: SparkSession, base: str, root: str | None = None, max_files_per_trigger=None,
        seal: bool | None = None) -> DataFrame:
    """Exact distinct visitors per hour, appended as each hour closes."""
    run = LiveRun(spark, "unique_visitors_job", root, max_files_per_trigger, seal)
    stage = run.arrivals(T.table_path(base, T.USER_BEHAVIOR))
    if path_exists(spark, stage.stamped):
        windows = open_windows(stage.stream(), "1 hour", where=_views(), columns=["user_id"])

        def shape(batch: DataFrame) -> DataFrame:
            return with_bounds(batch, "1 hour").select("window_start", "window_end", "uv")

        run.sink(closed_distinct_counts(windows, "user_id", "uv"), "windows",
                 batch_writer(run.table("output"), shape))
    return run.read("output", "window_start timestamp, window_end timestamp, uv long")


def marketing_channel_job(spark: SparkSession, base: str, root: str | None = None, max_files_per_trigger=None,
        seal: bool | None = None) -> DataFrame:
    """App promotion events per channel and behaviour over the last hour, every 10 seconds."""
    run = LiveRun(spark, "marketing_channel_job", root, max_files_per_trigger, seal)
    stage = run.arrivals(T.table_path(base, T.APP_MARKETING), millis=True)
    if path_exists(spark, stage.stamped):
        _windowed_counts_job(run, stage, "channel string, behavior string", "1 hour", "10 seconds", lambda c: c,
                             where=_not_uninstall())
    return run.read("output", "window_start timestamp, window_end timestamp, channel string, behavior string, cnt long")


def marketing_total_job(spark: SparkSession, base: str, root: str | None = None, max_files_per_trigger=None,
        seal: bool | None = None) -> DataFrame:
    """Total app promotion events over the last hour, every 10 seconds."""
    run = LiveRun(spark, "marketing_total_job", root, max_files_per_trigger, seal)
    stage = run.arrivals(T.table_path(base, T.APP_MARKETING), millis=True)
    if path_exists(spark, stage.stamped):
        named = ["window_start", "window_end", F.lit("app marketing").alias("channel"), F.lit("total").alias("behavior"), "cnt"]
        _windowed_counts_job(run, stage, "", "1 hour", "10 seconds", lambda c: c.select(*named), where=_not_uninstall())
    return run.read("output", "window_start timestamp, window_end timestamp, channel string, behavior string, cnt long")


# --- access log --------------------------------------------------------------

def _parse_and_quarantine(run: LiveRun):
    from eventide.sources import access_log

    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        parsed = access_log.parse_access_log(batch)
        write_once(access_log.rejects(parsed), f"{run.table('quarantine')}/batch={batch_id}")
        return access_log.requests(parsed)

    return prepare


def hot_urls_job(spark: SparkSession, base: str, root: str | None = None, max_files_per_trigger=None,
        seal: bool | None = None) -> DataFrame:
    """Top 5 URLs of the last 10 minutes every 5 s; 60 s delay, windows accept rows 60 s after closing."""
    run = LiveRun(spark, "hot_urls_job", root, max_files_per_trigger, seal)
    stage = run.arrivals(T.table_path(base, T.ACCESS_LOG_LINES), delay="60 seconds", typed=False,
                         prepare=_parse_and_quarantine(run))
    if path_exists(spark, stage.stamped):
        _windowed_counts_job(run, stage, "url string", "10 minutes", "5 seconds", top=5,
                             delay="60 seconds", lateness="60 seconds")
    return run.read("output", _RANKED_URLS)


def hot_urls_revisions(spark: SparkSession, base: str, root: str | None = None, max_files_per_trigger=None,
        seal: bool | None = None) -> DataFrame:
    """Every revised URL count of windows already closed on time, reopened by late rows.

    A window had closed on time if it ended at or before the watermark that a
    later row met. Each micro-batch gives the new count of every URL and closed
    window that its late rows, at most 60 s behind, still entered. ``window_start,
    window_end, url, cnt, revision`` with ``revision`` the micro-batch number.
    """
    run = LiveRun(spark, "hot_urls_revisions", root, max_files_per_trigger, seal)
    stage = run.arrivals(T.table_path(base, T.ACCESS_LOG_LINES), delay="60 seconds", typed=False,
                         prepare=_parse_and_quarantine(run))
    if path_exists(spark, stage.stamped):
        counts = WindowCounts(spark, run.table("window_counts"), "url string", "10 minutes", "5 seconds",
                              delay="60 seconds", lateness="60 seconds")

        def write(batch: DataFrame, batch_id: int) -> None:
            target = f"{run.table('output')}/batch={batch_id}"
            if not path_exists(spark, f"{target}/_SUCCESS"):
                revision = F.lit(batch_id).cast("long").alias("revision")
                write_once(counts.reopened(batch, batch_id).select("*", revision), target)

        run.sink(stage.stream(), "revisions", write)
    return run.read("output", "window_start timestamp, window_end timestamp, url string, cnt long, revision long")


def access_log_ingest_job(spark: SparkSession, base: str, root: str | None = None, max_files_per_trigger=None,
        seal: bool | None = None) -> DataFrame:
    """Typed requests from raw lines as they arrive; bad lines go to a quarantine table."""
    from eventide.sources import access_log

    run = LiveRun(spark, "access_log_ingest_job", root, max_files_per_trigger, seal)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = access_log.parse_access_log(batch).persist()
        write_once(access_log.rejects(parsed), f"{run.table('quarantine')}/batch={batch_id}")
        write_once(access_log.requests(parsed), f"{run.table('output')}/batch={batch_id}")
        parsed.unpersist()

    run.sink(run.source(T.table_path(base, T.ACCESS_LOG_LINES)), "ingest", write)
    return run.read("output", "seq long, ip string, user_id string, ts timestamp, method string, url string")


def behavior_ingest_job(spark: SparkSession, lines_path: str, root: str | None = None, max_files_per_trigger=None,
        seal: bool | None = None) -> DataFrame:
    """Typed behaviour rows from a table of ``seq, line`` text lines read as a stream."""
    from eventide.sources import delimited

    run = LiveRun(spark, "behavior_ingest_job", root, max_files_per_trigger, seal)
    layout = delimited.USER_BEHAVIOR

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = delimited.parse_delimited(batch, layout).persist()
        write_once(delimited.bad_lines(parsed), f"{run.table('quarantine')}/batch={batch_id}")
        write_once(delimited.good_rows(parsed, layout), f"{run.table('output')}/batch={batch_id}")
        parsed.unpersist()

    run.sink(run.source(lines_path), "ingest", write)
    return run.read(
        "output", "user_id long, item_id long, category_id int, behavior string, ts timestamp, seq long"
    )


def text_log_follow_job(spark: SparkSession, folder: str, root: str | None = None,
                        max_files_per_trigger: int = 10_000) -> DataFrame:
    """Number every line of a growing folder of text files in arrival order: ``arrival, line``.

    The numbers of each file's lines are stored with every micro-batch, so they
    go on after a restart and don't depend on how many files arrive at once. A
    file must be complete when it appears in the folder.
    """
    from eventide.sources.lines import number_lines, read_lines

    run = LiveRun(spark, "text_log_follow_job", root, max_files_per_trigger)
    numbered_to = run.table("numbered_files")

    def write(batch: DataFrame, batch_id: int) -> None:
        before = run.read_batches(numbered_to, "last long").filter(F.col("batch") < batch_id).agg(F.max("last")).first()[0]
        lines, pieces = number_lines(batch, before or 0)
        write_once(pieces, f"{numbered_to}/batch={batch_id}")
        write_once(lines, f"{run.table('output')}/batch={batch_id}")

    run.sink(read_lines(spark, folder, streaming=True, maxFilesPerTrigger=str(run.max_files)), "lines", write)
    return run.read("output", "arrival long, line string")


# --- bitmap visitors ----------------------------------------------------------

_HOUR = 3_600_000_000
_VISITORS = "window_start timestamp, window_end timestamp, uv long"


def _bitmap_visitors(run: LiveRun, base: str) -> None:
    """Keep each hour's set bits, its latest count, and every count on the way there.

    A bit is set by the first view that reaches it in arrival order. Bits are
    stored by hour, so a micro-batch reads and replaces only the hours it touches.
    """
    spark = run.spark
    stage = run.arrivals(T.table_path(base, T.USER_BEHAVIOR))
    if not path_exists(spark, stage.stamped):
        return
    bits = TimeLog(spark, run.table("bits"), "ts timestamp, offset long, seq long", _HOUR)
    hour_end = F.timestamp_micros((F.col("part") + 1) * F.lit(_HOUR))
    hour = [F.timestamp_micros(F.col("part") * F.lit(_HOUR)).alias("window_start"), hour_end.alias("window_end")]

    def write(batch: DataFrame, batch_id: int) -> None:
        if PartTable(spark, run.table("hours"), _VISITORS).version >= batch_id:
            return
        hours = PartTable(spark, run.table("hours"), _VISITORS, before=batch_id)
        start = F.date_trunc("hour", F.timestamp_micros("event_us"))
        in_time = F.col("wm_us").isNull() | (micros(start) + F.lit(_HOUR) > F.col("wm_us"))
        views = batch.filter(_views() & in_time).groupBy(start.alias("ts"), visitor_offset("user_id").alias("offset"))
        views = views.agg(F.min("seq").alias("seq")).persist()
        touched = [r[0] for r in views.select(F.floor(micros("ts") / F.lit(_HOUR))).distinct().collect()]
        earlier = bits.read(touched).filter(F.col("batch") < batch_id)
        bits.add(views.join(earlier, ["ts", "offset"], "left_anti"), batch_id)
        views.unpersist()

        new = bits.read(touched).filter(F.col("batch") == batch_id)
        known = earlier.groupBy("part").agg(F.count(F.lit(1)).alias("_known"))  # one row per hour
        ranked = prefix_aggregate(new, ["part"], ["seq", "offset"], {"_n": ("sum", F.lit(1))}, inclusive=True)
        uv = (F.coalesce("_known", F.lit(0)) + F.col("_n")).cast("long")
        write_once(ranked.join(known, "part", "left").select(*hour, uv.alias("uv"), F.col("seq").alias("revision")),
                   f"{run.table('revisions')}/batch={batch_id}")
        counts = bits.read(touched).filter(F.col("batch") <= batch_id).groupBy("part").agg(F.count(F.lit(1)).alias("uv"))
        hours.put(counts.select(*hour, "uv", "part"), touched, str(batch_id))
        hours.commit(batch_id)

    run.sink(stage.stream().filter(~F.col("end_of_input")), "bitmap", write)


def bloom_visitors_job(spark: SparkSession, base: str, root: str | None = None, max_files_per_trigger=None,
        seal: bool | None = None) -> DataFrame:
    """Per-hour bitmap visitor count in a keyed table of one row per hour, replaced as views arrive."""
    run = LiveRun(spark, "bloom_visitors_job", root, max_files_per_trigger, seal)
    _bitmap_visitors(run, base)
    return PartTable(spark, run.table("hours"), _VISITORS).read().drop("part")


def visitor_count_revisions(spark: SparkSession, base: str, root: str | None = None, max_files_per_trigger=None,
        seal: bool | None = None) -> DataFrame:
    """Every change of the per-hour bitmap visitor count: ``window_start, window_end, uv, revision``.

    ``revision`` is the arrival number of the view that raised the count to
    ``uv``, so the changes don't depend on how the log is cut into micro-batches.
    """
    run = LiveRun(spark, "visitor_count_revisions", root, max_files_per_trigger, seal)
    _bitmap_visitors(run, base)
    return run.read("revisions", _VISITORS + ", revision long")


# Oracle SQL (DuckDB) for the final outputs. The watermark at a row is the
# greatest event time among rows of smaller seq, minus the delay.
def arrival_windows_sql(source: str, ts_us: str, size_us: int, slide_us: int, *, delay_us: int = 0,
                         late_us: int = 0, where: str = "TRUE", cols: str = "") -> str:
    n = size_us // slide_us
    sel = f"{cols}, " if cols else ""
    return f"""
WITH s AS (
  SELECT *, {ts_us} AS t_us,
         max({ts_us}) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay_us} AS wm
  FROM {source}
), w AS (
  SELECT {sel}(floor(t_us / {slide_us})::BIGINT + 1 + k) * {slide_us} AS e, wm
  FROM s, range({n}) AS r(k) WHERE {where}
)
SELECT make_timestamp(e - {size_us}) AS window_start, make_timestamp(e) AS window_end, {sel}1 AS one
FROM w WHERE wm IS NULL OR e + {late_us} > wm
"""


_UB_WINDOWS = arrival_windows_sql("user_behavior", "ts * 1000000", _HOUR, _HOUR, where="behavior = 'pv'",
                                   cols="user_id")

PAGE_VIEWS_JOB_SQL = f"SELECT window_start, window_end, count(*) AS pv FROM ({_UB_WINDOWS}) GROUP BY ALL"

UNIQUE_VISITORS_JOB_SQL = (
    f"SELECT window_start, window_end, count(DISTINCT user_id) AS uv FROM ({_UB_WINDOWS}) GROUP BY ALL"
)

HOT_ITEMS_JOB_SQL = f"""
SELECT window_end, rank::INTEGER AS rank, item_id, cnt FROM (
  SELECT window_end, item_id, cnt, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank
  FROM (SELECT window_end, item_id, count(*) AS cnt
        FROM ({arrival_windows_sql("user_behavior", "ts * 1000000", _HOUR, 300_000_000,
                                    where="behavior = 'pv'", cols="item_id")}) GROUP BY ALL)
) WHERE rank <= 3
"""

_MK_WINDOWS = arrival_windows_sql("app_marketing", "ts * 1000", _HOUR, 10_000_000,
                                   where="behavior <> 'Unistall'", cols="channel, behavior")

MARKETING_CHANNEL_JOB_SQL = f"""
SELECT window_start, window_end, channel, behavior, count(*) AS cnt FROM ({_MK_WINDOWS}) GROUP BY ALL
"""

MARKETING_TOTAL_JOB_SQL = f"""
SELECT window_start, window_end, 'app marketing' AS channel, 'total' AS behavior, count(*) AS cnt
FROM ({_MK_WINDOWS}) GROUP BY window_start, window_end
"""


def _hot_url_counts_job_sql() -> str:
    from eventide.sources.access_log import INGEST_ACCESS_LOG_SQL

    windows = arrival_windows_sql(f"({INGEST_ACCESS_LOG_SQL})", "epoch_us(ts)", 600_000_000, 5_000_000,
                                   delay_us=60_000_000, late_us=60_000_000, cols="url")
    return f"SELECT window_start, window_end, url, count(*) AS cnt FROM ({windows}) GROUP BY ALL"


# Final requests per URL and 10-minute window of the live URL job, late rows included.
HOT_URL_COUNTS_JOB_SQL = _hot_url_counts_job_sql()


def _hot_urls_job_sql() -> str:
    return f"""
SELECT window_end, rank::INTEGER AS rank, url, cnt FROM (
  SELECT window_end, url, cnt, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rank
  FROM ({HOT_URL_COUNTS_JOB_SQL})
) WHERE rank <= 5
"""


HOT_URLS_JOB_SQL = _hot_urls_job_sql()

BLOOM_VISITORS_JOB_SQL = f"""
SELECT window_start, window_end,
       count(DISTINCT list_reduce(list_prepend(0::BIGINT, list_transform(string_split(user_id::VARCHAR, ''),
                                                                          lambda c: ascii(c)::BIGINT)),
                                  lambda h, c: (h * 61 + c) % 536870912)) AS uv
FROM ({_UB_WINDOWS}) GROUP BY ALL
"""


# --- logins, orders and payments ----------------------------------------------

def _alerts(df: DataFrame, msg: str) -> DataFrame:
    return df.select(
        "user_id",
        F.timestamp_micros("first_us").alias("first_fail_ts"),
        F.timestamp_micros("last_us").alias("last_fail_ts"),
        F.lit(msg).alias("msg"),
    )


_ALERTS = "user_id long, first_fail_ts timestamp, last_fail_ts timestamp, msg string"


def login_fail_job(spark: SparkSession, base: str, root: str | None = None, max_files_per_trigger=None,
        seal: bool | None = None) -> DataFrame:
    """Alert on a login failure right after another within 2 s, in arrival order; late rows count."""
    from eventide.streaming import keyed

    _ship_by_value(keyed)

    run = LiveRun(spark, "login_fail_job", root, max_files_per_trigger, seal)
    rows = T.with_event_time(run.source(T.table_path(base, T.LOGIN_LOG))).select(
        "user_id", "event_type", micros("ts").alias("event_us"), "seq"
    )
    alerts = rows.groupBy("user_id").applyInPandasWithState(
        keyed.previous_failure_alerts(duration_micros("2 seconds")),
        keyed.ALERT_SCHEMA, "last_type string, last_us long", "append", "NoTimeout",
    )
    run.sink(alerts, "alerts", batch_writer(run.table("output"), lambda b: _alerts(b, "login fail in 2 seconds")))
    return run.read("output", _ALERTS)


def login_fail_pattern_job(spark: SparkSession, base: str, root: str | None = None, max_files_per_trigger=None,
        seal: bool | None = None) -> DataFrame:
    """Two adjacent login failures under 2 s apart in event-time order, 5 s of disorder allowed.

    A row is compared with the one before it once the watermark has passed it. Rows
    that it hasn't passed, or by less than 2 s, wait for the next micro-batch.
    """
    from eventide.operators.logins import login_fail_pattern

    run = LiveRun(spark, "login_fail_pattern_job", root, max_files_per_trigger, seal)
    stage = run.arrivals(T.table_path(base, T.LOGIN_LOG), delay="5 seconds")
    delay_us, within_us = duration_micros("5 seconds"), duration_micros("2 seconds")
    columns = "user_id long, event_type string, ts timestamp, seq long"
    waiting = WaitingRows(spark, run.table("waiting"), columns)

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{run.table('output')}/batch={batch_id}"
        if path_exists(spark, f"{target}/_SUCCESS"):
            return
        before, now = event_times(batch, batch_id, run.table("event_times"))
        if now is None:
            return
        in_time = ~F.col("end_of_input") & (F.col("wm_us").isNull() | (F.col("event_us") > F.col("wm_us")))
        names = StructType.fromDDL(columns).names
        rows = waiting.before(batch_id).select(names).union(batch.filter(in_time).select(names)).persist()
        waiting.keep(rows.filter(micros("ts") > F.lit(now - delay_us - within_us)), batch_id)
        passed = micros("last_fail_ts") <= F.lit(now - delay_us)
        if before is not None:
            passed &= micros("last_fail_ts") > F.lit(before - delay_us)
        write_once(login_fail_pattern(rows.filter(micros("ts") <= F.lit(now - delay_us))).filter(passed), target)
        rows.unpersist()

    if path_exists(spark, stage.stamped):
        run.sink(stage.stream(), "alerts", write)
    return run.read("output", _ALERTS)


def order_timeout_job(spark: SparkSession, base: str, root: str | None = None, max_files_per_trigger=None,
        seal: bool | None = None) -> DataFrame:
    """Each created order paid within 15 minutes or timed out; rows behind the watermark are dropped.

    Paid orders go to the main output, timeouts to a side output
    (``output/status=paid`` and ``output/status=timeout``). Creates without a pay
    whose deadline is still to come wait for the next micro-batch.
    """
    from eventide.operators.orders import CREATE, PAY, followed_by

    run = LiveRun(spark, "order_timeout_job", root, max_files_per_trigger, seal)
    stage = run.arrivals(T.table_path(base, T.ORDER_LOG))
    columns = "order_id long, event_type string, ts timestamp, seq long"
    waiting = WaitingRows(spark, run.table("waiting"), columns)

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{run.table('output')}/batch={batch_id}"
        if path_exists(spark, f"{target}/_SUCCESS"):
            return
        _, now = event_times(batch, batch_id, run.table("event_times"))
        if now is None:
            return
        in_time = ~F.col("end_of_input") & (F.col("wm_us").isNull() | (F.col("event_us") >= F.col("wm_us")))
        names = StructType.fromDDL(columns).names
        rows = waiting.before(batch_id).select(names).union(batch.filter(in_time & F.col("order_id").isNotNull()).select(names)).persist()
        creates = followed_by(rows, "order_id", CREATE, PAY, "15 minutes").persist()
        settled = F.col("next_ts").isNotNull() | (micros("ts") + F.lit(duration_micros("15 minutes")) <= F.lit(now))
        waiting.keep(creates.filter(~settled).select("order_id", F.lit(CREATE).alias("event_type"), "ts", "seq"), batch_id)
        status = F.when(F.col("matched"), "paid").otherwise("timeout").alias("status")
        creates.filter(settled).select("order_id", status).write.mode("overwrite").partitionBy("status").parquet(target)
        creates.unpersist()
        rows.unpersist()

    if path_exists(spark, stage.stamped):
        run.sink(stage.stream(), "orders", write)
    return run.read("output", "order_id long, status string").select("order_id", "status")


def tx_join_job(spark: SparkSession, base: str, root: str | None = None, max_files_per_trigger=None,
        seal: bool | None = None) -> DataFrame:
    """Join payments and receipts of one transaction within 5 s either side, as two streams.

    Neither side sets a watermark: late rows still find their partners, and
    the join keeps every row of both sides in its state.
    """
    from eventide.operators.payments import match_payments

    run = LiveRun(spark, "tx_join_job", root, max_files_per_trigger, seal)
    orders = T.with_event_time(run.source(T.table_path(base, T.ORDER_LOG)))
    receipts = T.with_event_time(run.source(T.table_path(base, T.RECEIPT_LOG)))
    pairs = match_payments(orders, receipts)
    run.sink(pairs, "join", batch_writer(run.table("output"), lambda b: b))
    return run.read("output", "tx_id string, order_id long, pay_ts timestamp, pay_channel string, receipt_ts timestamp")


LOGIN_FAIL_PATTERN_JOB_SQL = """
WITH kept AS (
  SELECT * FROM (
    SELECT *, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5 AS wm FROM login_log
  ) WHERE wm IS NULL OR ts > wm
)
SELECT user_id, make_timestamp(prev_t * 1000000) AS first_fail_ts, make_timestamp(t * 1000000) AS last_fail_ts,
       'login fail' AS msg FROM (
  SELECT user_id, event_type, ts AS t, lag(event_type) OVER w AS prev_type, lag(ts) OVER w AS prev_t
  FROM kept WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
) WHERE event_type = 'fail' AND prev_type = 'fail' AND t - prev_t < 2
"""

ORDER_TIMEOUT_JOB_SQL = """
WITH kept AS (
  SELECT * FROM (
    SELECT *, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM order_log
  ) WHERE wm IS NULL OR ts >= wm
)
SELECT order_id, CASE WHEN nxt IS NOT NULL AND nxt - ts < 900 THEN 'paid' ELSE 'timeout' END AS status FROM (
  SELECT order_id, event_type, ts,
         min(CASE WHEN event_type = 'pay' THEN ts END)
           OVER (PARTITION BY order_id ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nxt
  FROM kept
) WHERE event_type = 'create'
"""


ORDERS_PER_PART = 1 << 20
_ORDER_STATUS = "order_id long, create_ts timestamp, pay_ts timestamp, status string"


def _latest_orders(run: LiveRun, base: str) -> DataFrame:
    """Each order's status after the newest micro-batch that touched it, from a keyed table.

    The earliest create and pay of an order are kept as two minima in the state,
    without a watermark, so a row counts however late it comes. The table is cut
    by order number: orders of one time have close numbers, so a micro-batch
    replaces few parts of it.
    """
    from eventide.operators.orders import order_payment_status

    spark = run.spark
    rows = T.with_event_time(run.source(T.table_path(base, T.ORDER_LOG)))

    def table(before: int | None = None) -> PartTable:
        return PartTable(spark, run.table("orders"), _ORDER_STATUS, before=before)

    def write(batch: DataFrame, batch_id: int) -> None:
        if table().version >= batch_id:
            return
        latest, part = table(before=batch_id), F.coalesce(floor_div(F.col("order_id"), ORDERS_PER_PART), F.lit(-1))
        changes = batch.withColumn("part", part).persist()
        changes.drop("part").write.mode("overwrite").partitionBy("status").parquet(f"{run.table('output')}/batch={batch_id}")
        touched = [r[0] for r in changes.select("part").distinct().collect()]
        kept, changed = latest.read(touched), changes.select(F.col("order_id").alias("_id"))
        kept = kept.join(changed, F.col("order_id").eqNullSafe(F.col("_id")), "left_anti")
        latest.put(kept.unionByName(changes), touched, str(batch_id))
        latest.commit(batch_id)
        changes.unpersist()

    run.sink(order_payment_status(rows), "status", write, mode="update")
    return table().read().drop("part")


def order_status_job(spark: SparkSession, base: str, root: str | None = None,
                     max_files_per_trigger=None) -> DataFrame:
    """Four-way payment status per order; ``paid`` to the main output, the rest to side outputs.

    An order is ``unpaid`` from its create until a pay arrives. Every reported row
    is kept under ``output/batch=<n>/status=<status>``; the returned keyed table holds
    the latest row per order.
    """
    return _latest_orders(LiveRun(spark, "order_status_job", root, max_files_per_trigger), base)


def order_deadline_job(spark: SparkSession, base: str, root: str | None = None, max_files_per_trigger=None,
                       seal: bool | None = None) -> DataFrame:
    """Paid or timeout for each created order whose deadline, 15 minutes after its create, has passed.

    Event time is that of the newest create or pay; closing the log passes every
    deadline. A late row that changes a verdict replaces it.
    """
    from eventide.operators.orders import deadline_verdicts

    run = LiveRun(spark, "order_deadline_job", root, max_files_per_trigger, seal)
    latest = _latest_orders(run, base)
    verdicts = deadline_verdicts(latest)
    if run.seal:
        return verdicts
    # An order keeps its earliest times only, so event time comes from all reported rows.
    reported = run.read("output", "create_ts timestamp, pay_ts timestamp")
    now = reported.agg(F.max(F.greatest("create_ts", "pay_ts"))).first()[0]
    return verdicts.filter(F.col("deadline") < F.lit(now).cast("timestamp"))


# --- running until stopped -------------------------------------------------------

def keep_running(job: Callable[..., DataFrame], spark: SparkSession, base: str, root: str, stopped: Event,
                 every: str = "10 seconds", **options) -> None:
    """Run a live job until ``stopped`` is set, taking up new rows ``every`` so often.

    Each turn goes on from the checkpoints below ``root``, and so does the next
    call with the same ``root``. Readers find the job's tables there meanwhile.
    """
    while True:
        job(spark, base, root=root, **options)
        if stopped.wait(duration_micros(every) / 1_000_000):
            return
