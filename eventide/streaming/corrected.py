"""Live jobs whose published tables late rows correct, however late they come.

Each job stores its log by part of event time and computes the parts that a
micro-batch touches again, with the same operators as the batch analyses (see
``revised``). The final tables depend on the rows alone: not on their order
across micro-batches, the size of these, or restarts. While a log is open,
results that rows still on time could change are held back; closing it
(``seal``) reports them too, and later rows still correct them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import tables as T
from eventide.functions.time import duration_micros, micros
from eventide.operators.logins import ALERT_MSG, FAIL, login_fail_bursts
from eventide.operators.marketing import CAP_AD_CLICKS_SQL, blacklist_warnings, cap_ad_clicks
from eventide.operators.payments import payments, reconcile_payments
from eventide.plans.scans import floor_div, prefix_aggregate
from eventide.streaming.jobs import LiveRun, arrival_windows_sql
from eventide.streaming.revised import PartTable, TimeLog, part_of

HOUR_US = 3_600_000_000
DAY_HOURS = 24


def _among(column: Column, parts: Iterable[int]) -> Column:
    return column.isin(list(parts))


# --- login bursts ---------------------------------------------------------------

def login_burst_job(spark: SparkSession, base: str, root: str | None = None, max_files_per_trigger=None,
                    seal: bool | None = None) -> DataFrame:
    """Bursts of at least two login failures within 2 s that no other event cancels.

    A burst belongs to the hour of its first failure. An hour is computed with
    the first seconds of the next one, and without failures that a burst of the
    hour before has taken. If an hour's last bursts change, the next hour is
    computed again, and so on until nothing changes.
    """
    span = duration_micros("2 seconds")
    run = LiveRun(spark, "login_burst_job", root, max_files_per_trigger, seal)
    log = TimeLog(spark, run.table("logins"), "user_id long, event_type string, ts timestamp, seq long", HOUR_US)

    def table(before: int | None = None) -> PartTable:
        columns = "user_id long, first_fail_ts timestamp, last_fail_ts timestamp, fails long"
        return PartTable(spark, run.table("bursts"), columns, before=before)

    def open_at_end(bursts: DataFrame) -> DataFrame:
        """Bursts that could still take failures of the next hour."""
        return bursts.filter(micros("first_fail_ts") + F.lit(span) >= (F.col("part") + 1) * F.lit(HOUR_US))

    def ends(bursts: DataFrame) -> dict[int, int]:
        """A digest of each hour's open bursts."""
        digest = F.sum(F.pmod(F.xxhash64("user_id", "first_fail_ts"), F.lit(1 << 31)))
        return dict(map(tuple, open_at_end(bursts).groupBy("part").agg(digest).collect()))

    def bursts_of(hours: list[int], found: PartTable) -> DataFrame:
        rows = log.read({*hours, *(h + 1 for h in hours)})
        rows = rows.filter(_among(F.col("part"), hours) | (micros("ts") - F.col("part") * F.lit(HOUR_US) <= F.lit(span)))
        taken = open_at_end(found.read({h - 1 for h in hours} - set(hours))).groupBy(
            "user_id", (F.col("part") + 1).alias("part")
        ).agg((F.max(micros("first_fail_ts")) + F.lit(span)).alias("_taken_to"))
        own = rows.join(taken, ["user_id", "part"], "left").filter(
            F.col("_taken_to").isNull() | (F.col("event_type") != FAIL) | (micros("ts") > F.col("_taken_to"))
        )
        bursts = login_fail_bursts(own.select("user_id", "event_type", "ts", "seq"), min_fails=1)
        return bursts.withColumn("part", part_of("first_fail_ts", HOUR_US)).filter(_among(F.col("part"), hours))

    def revise(batch: DataFrame, batch_id: int) -> None:
        if table().version >= batch_id:
            return
        bursts = table(before=batch_id)
        hours, step = log.add(batch, batch_id, reach_us=(0, -span)), 0
        while hours:
            last = [h for h in hours if h + 1 not in hours]
            before = ends(bursts.read(last))
            bursts.put(bursts_of(hours, bursts), hours, f"{batch_id}-{step}")
            after = ends(bursts.read(last))
            hours, step = sorted({h + 1 for h in last if before.get(h) != after.get(h)} & log.parts()), step + 1
        bursts.commit(batch_id)

    run.sink(T.with_event_time(run.source(T.table_path(base, T.LOGIN_LOG))), "bursts", revise)
    out = table().read().filter("fails >= 2")
    if not run.seal:
        out = out.filter(micros("first_fail_ts") + F.lit(span) < F.lit(log.newest()))
    return out.select("user_id", "first_fail_ts", "last_fail_ts", "fails", F.lit(ALERT_MSG).alias("msg"))


# --- payments and receipts --------------------------------------------------------

def tx_reconcile_job(spark: SparkSession, base: str, root: str | None = None, max_files_per_trigger=None,
                     seal: bool | None = None) -> DataFrame:
    """Pair payments with receipts within 5 s; what has no partner is reported as unmatched until one comes.

    Matched pairs are the main output, payments and receipts without a partner
    two side outputs: each status has its own folders in the table. A result
    belongs to the hour of its payment, or of its receipt if it has none.
    """
    near = duration_micros("5 seconds")
    run = LiveRun(spark, "tx_reconcile_job", root, max_files_per_trigger, seal)
    log = TimeLog(spark, run.table("payments_and_receipts"),
                  "tx_id string, order_id long, pay_channel string, ts timestamp, seq long, paid boolean", HOUR_US)

    def table(before: int | None = None) -> PartTable:
        columns = ("tx_id string, order_id long, pay_ts timestamp, pay_channel string, receipt_ts timestamp, status string")
        return PartTable(spark, run.table("reconciled"), columns, by=["status"], before=before)

    def revise(batch: DataFrame, batch_id: int) -> None:
        if table().version >= batch_id:
            return
        found = table(before=batch_id)
        hours = log.add(batch, batch_id, reach_us=(0, -near, near))
        rows = log.read({h + k for h in hours for k in (-1, 0, 1)})
        rows = rows.filter(_among(F.col("part"), hours) | _among(part_of("ts", HOUR_US, near), hours)
                           | _among(part_of("ts", HOUR_US, -near), hours))
        results = reconcile_payments(rows.filter("paid"), rows.filter("not paid"))
        results = results.withColumn("part", part_of(F.coalesce("pay_ts", "receipt_ts"), HOUR_US))
        found.put(results.filter(_among(F.col("part"), hours)), hours, str(batch_id))
        found.commit(batch_id)

    pays = payments(T.with_event_time(run.source(T.table_path(base, T.ORDER_LOG)))).select(
        "tx_id", "order_id", F.lit(None).cast("string").alias("pay_channel"), "ts", "seq", F.lit(True).alias("paid"))
    receipts = T.with_event_time(run.source(T.table_path(base, T.RECEIPT_LOG))).select(
        "tx_id", F.lit(None).cast("long").alias("order_id"), "pay_channel", "ts", "seq", F.lit(False).alias("paid"))
    run.sink(pays.unionByName(receipts), "reconcile", revise)
    out = table().read().drop("part")
    if not run.seal:
        waiting = micros(F.coalesce("pay_ts", "receipt_ts")) + F.lit(near) >= F.lit(log.newest())
        out = out.filter((F.col("status") == "matched") | ~F.coalesce(waiting, F.lit(False)))
    return out


# --- ad clicks ----------------------------------------------------------------------

PASSED = "user_id long, ad_id long, province string, city string, ts timestamp, seq long"


def _earliest_after(firsts: dict[int, int | None]) -> dict[int, int | None]:
    """For each hour, and the one before each, the least arrival number of all later hours."""
    later, least = {}, None
    for hour in sorted({h + k for h in firsts for k in (-1, 0, 1)}, reverse=True):
        later[hour] = least
        known = [n for n in (least, firsts.get(hour)) if n is not None]
        least = min(known, default=None)
    return later


def _province_windows(clicks: DataFrame, later: DataFrame, slide_us: int) -> DataFrame:
    """Clicks per province in each sliding hour that ends later than any click that arrived before.

    ``later`` gives for each hour the least arrival number in later hours and
    in those after the next: such clicks are not read, but have passed the end
    of the hour. Clicks are counted by slide first and then spread to windows.
    """
    rows = prefix_aggregate(clicks.join(F.broadcast(later), "part"), [], ["seq"], {"_before": ("max", micros("ts"))})
    next_hour = (F.col("part") + 1) * F.lit(HOUR_US)
    passed_by = F.greatest(
        "_before", F.when(F.col("seq") > F.col("next"), next_hour),
        F.when(F.col("seq") > F.col("after_next"), next_hour + F.lit(HOUR_US)),
    )
    slide = floor_div(micros("ts"), slide_us)
    first = F.greatest(slide, floor_div(passed_by, slide_us)) + 1
    last = slide + F.lit(HOUR_US // slide_us)
    counts = rows.select("province", first.alias("a"), last.alias("b")).filter("a <= b").groupBy("province", "a", "b").count()
    ends = counts.select("province", "count", F.explode(F.sequence("a", "b")).alias("e"))
    return ends.groupBy("e", "province").agg(F.sum("count").alias("cnt")).select(
        F.timestamp_micros(F.col("e") * F.lit(slide_us)).alias("window_end"), "province", "cnt"
    )


def ad_geo_job(spark: SparkSession, base: str, root: str | None = None, max_files_per_trigger=None,
               seal: bool | None = None, max_clicks: int = 100) -> DataFrame:
    """Daily click cap, warnings to a side table, and passed clicks per province every 5 s over the last hour.

    A day's clicks are ranked again when some of them arrive, so a late click
    takes another one out of the ``passed`` table. Only hours of that table
    that changed, and those whose windows look back on them, are counted again.
    """
    slide = duration_micros("5 seconds")
    run = LiveRun(spark, "ad_geo_job", root, max_files_per_trigger, seal)
    clicks = TimeLog(spark, run.table("clicks"), PASSED, DAY_HOURS * HOUR_US)

    def windows(before: int | None = None) -> PartTable:
        return PartTable(spark, run.table("province_windows"), "window_end timestamp, province string, cnt long", before=before)

    def passed_clicks(before: int | None = None) -> PartTable:
        return PartTable(spark, run.table("passed"), PASSED, note=F.min("seq"), before=before)

    def revise(batch: DataFrame, batch_id: int) -> None:
        if windows().version >= batch_id:
            return
        counted, passed = windows(before=batch_id), passed_clicks(before=batch_id)
        warnings = PartTable(spark, run.table("warnings"), "user_id long, ad_id long, day date, ts timestamp, msg string",
                             before=batch_id)
        days, tag = clicks.add(batch, batch_id), str(batch_id)
        rows = clicks.read(days)
        warned = blacklist_warnings(rows, max_clicks)
        warnings.put(warned.withColumn("part", part_of("ts", clicks.unit_us)), days, tag)

        old = _earliest_after({hour: note for hour, (_, _, note) in passed.parts.items()})
        hours = [d * DAY_HOURS + k for d in days for k in range(DAY_HOURS)]
        kept = cap_ad_clicks(rows.filter("ts is not null"), max_clicks)
        changed = passed.put(kept.withColumn("part", part_of("ts", HOUR_US)), hours, tag)
        new = _earliest_after({hour: note for hour, (_, _, note) in passed.parts.items()})
        again = {h + k for h in changed for k in (0, 1)} | {h for h in {*old, *new} if old.get(h) != new.get(h)}

        near = [(h, new.get(h), new.get(h + 1)) for h in {h - k for h in again for k in (0, 1)}]
        later = spark.createDataFrame(near, "part long, next long, after_next long")
        ends = _province_windows(passed.read({h for h, _, _ in near}), later, slide)
        ends = ends.withColumn("part", part_of("window_end", HOUR_US, -1)).filter(_among(F.col("part"), again))
        counted.put(ends, sorted(again), tag)
        for table in (warnings, passed, counted):
            table.commit(batch_id)

    run.sink(T.with_event_time(run.source(T.table_path(base, T.AD_CLICK_LOG))), "clicks", revise)
    out = windows().read()
    if not run.seal:
        passed = passed_clicks()
        newest = passed.read([max(passed.parts, default=0)]).agg(F.max("ts")).first()[0]
        out = out.filter(F.col("window_end") <= F.lit(newest).cast("timestamp"))
    start = F.timestamp_micros(micros("window_end") - F.lit(HOUR_US))
    return out.select(start.alias("window_start"), "window_end", "province", "cnt")


# Passed clicks per province and window; the watermark runs over passed clicks only.
AD_GEO_JOB_SQL = f"""
SELECT window_start, window_end, province, count(*) AS cnt
FROM ({arrival_windows_sql(f"({CAP_AD_CLICKS_SQL})", "ts * 1000000", HOUR_US, 5_000_000, cols="province")}) GROUP BY ALL
"""
