"""Shop traffic: item and URL rankings, page views and visitor counts.

Inputs carry ``ts`` as an event-time timestamp. Page views are rows whose
``behavior`` is exactly ``pv``; stray spellings such as ``PV`` or `` pv`` are
other behaviours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.bitmap import DEFAULT_BITS, DEFAULT_SEED, visitor_offset
from eventide.functions.time import duration_micros
from eventide.operators.windows import ranking_report, top_n_windows, tumbling_start, window_count
from eventide.plans.scans import bucket_of, prefix_aggregate


def keep_behavior(df: DataFrame, behavior: str = "pv") -> DataFrame:
    """Rows of one behaviour, compared exactly (case and spaces matter)."""
    return df.filter(F.col("behavior") == F.lit(behavior))


def item_view_counts(df: DataFrame, size: str = "1 hour", slide: str = "5 minutes") -> DataFrame:
    """Page views per item in sliding windows: ``window_start, window_end, item_id, cnt``."""
    return window_count(keep_behavior(df), ["item_id"], size, slide)


def hot_items(df: DataFrame, n: int = 3, size: str = "1 hour", slide: str = "5 minutes") -> DataFrame:
    """Top ``n`` viewed items per window: ``window_end, rank, item_id, cnt``."""
    return top_n_windows(keep_behavior(df), ["item_id"], n, size, slide)


def hot_items_report(df: DataFrame, n: int = 3, size: str = "1 hour", slide: str = "5 minutes") -> DataFrame:
    """The top items of each window as one printable text block."""
    return ranking_report(hot_items(df, n, size, slide), "item_id")


def url_view_counts(requests: DataFrame, size: str = "10 minutes", slide: str = "5 seconds") -> DataFrame:
    """Requests per URL in sliding windows, every method alike: ``..., url, cnt``."""
    return window_count(requests, ["url"], size, slide)


def hot_urls(requests: DataFrame, n: int = 5, size: str = "10 minutes", slide: str = "5 seconds") -> DataFrame:
    """Top ``n`` requested URLs per window, ties by the smaller URL."""
    return top_n_windows(requests, ["url"], n, size, slide)


def hot_urls_report(requests: DataFrame, n: int = 5, size: str = "10 minutes", slide: str = "5 seconds") -> DataFrame:
    return ranking_report(hot_urls(requests, n, size, slide), "url")


def _hourly(df: DataFrame, size: str) -> DataFrame:
    return keep_behavior(df).withColumn("_start", tumbling_start("ts", size))


def _bounds(size: str):
    size_us = duration_micros(size)
    return [
        F.timestamp_micros(F.col("_start")).alias("window_start"),
        F.timestamp_micros(F.col("_start") + F.lit(size_us)).alias("window_end"),
    ]


def page_views(df: DataFrame, size: str = "1 hour") -> DataFrame:
    """Page views per tumbling window: ``window_start, window_end, pv``."""
    return window_count(keep_behavior(df), [], size, count_name="pv")


def unique_visitors(df: DataFrame, size: str = "1 hour") -> DataFrame:
    """Exact distinct visitors among page views per tumbling window: ``..., uv``."""
    return (
        _hourly(df, size)
        .groupBy("_start")
        .agg(F.count_distinct("user_id").alias("uv"))
        .select(*_bounds(size), "uv")
    )


def unique_visitors_sketch(df: DataFrame, size: str = "1 hour", rsd: float = 0.01) -> DataFrame:
    """Approximate distinct visitors per window from a fixed-size HyperLogLog++ sketch."""
    return (
        _hourly(df, size)
        .groupBy("_start")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("uv_estimate"))
        .select(*_bounds(size), "uv_estimate")
    )


def visitor_bitmap_offsets(df: DataFrame, bits: int = DEFAULT_BITS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Bitmap position of every distinct visitor: ``user_id, offset``."""
    users = df.select("user_id").distinct()
    return users.select("user_id", visitor_offset("user_id", bits, seed).alias("offset"))


def unique_visitors_bloom(
    df: DataFrame, size: str = "1 hour", bits: int = DEFAULT_BITS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Visitors per window as the number of set bits of a one-hash bitmap: ``..., uv``.

    The number of set bits is the number of distinct bit positions among the
    window's visitors, counted with Spark's two-level distinct aggregation
    (distinct (window, position) pairs first, then a count per window). Two
    visitors on one bit count once, so the count never exceeds the exact one.
    """
    offsets = _hourly(df, size).select("_start", visitor_offset("user_id", bits, seed).alias("_off"))
    return offsets.groupBy("_start").agg(F.count_distinct("_off").alias("uv")).select(*_bounds(size), "uv")


def running_unique_visitors(
    df: DataFrame, size: str = "1 hour", bits: int = DEFAULT_BITS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """For every page view in arrival order, its window's bitmap count so far.

    ``window_start, window_end, seq, uv``: ``uv`` counts the distinct bitmap
    positions among views of the window with ``seq`` at most this one. A
    position is new at the smallest ``seq`` that sets it; ``uv`` is the running
    sum of new positions, scanned per window in ``seq`` buckets.
    """
    views = _hourly(df, size).select("_start", "seq", visitor_offset("user_id", bits, seed).alias("_off"))
    firsts = (
        views.groupBy("_start", "_off").agg(F.min("seq").alias("seq"))
        .groupBy("_start", "seq").agg(F.count(F.lit(1)).alias("_new"))
    )
    arrivals = views.select("_start", "seq").distinct()
    marked = arrivals.join(firsts, ["_start", "seq"], "left").fillna(0, ["_new"])
    # Buckets are sized on the source's own column, not on the joined rows.
    scanned = prefix_aggregate(marked, ["_start"], ["seq"], {"uv": ("sum", F.col("_new"))}, inclusive=True,
                               bucket=bucket_of(df, "seq"))
    return scanned.select(*_bounds(size), "seq", F.col("uv").cast("long").alias("uv"))


def traffic_hourly(
    df: DataFrame, size: str = "1 hour", bits: int = DEFAULT_BITS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Per window: page views, exact visitors, bitmap visitors and the bitmap's undercount."""
    return (
        _hourly(df, size)
        .groupBy("_start")
        .agg(
            F.count(F.lit(1)).alias("pv"),
            F.count_distinct("user_id").alias("uv"),
            F.count_distinct(visitor_offset("user_id", bits, seed)).alias("uv_bloom"),
        )
        .select(*_bounds(size), "pv", "uv", "uv_bloom", (F.col("uv") - F.col("uv_bloom")).alias("undercount"))
    )


# Oracle SQL (DuckDB) over the raw tables, ts in epoch seconds.
ITEM_VIEW_COUNTS_SQL = """
SELECT make_timestamp((floor(ts / 300)::BIGINT + k + 1 - 12) * 300 * 1000000) AS window_start,
       make_timestamp((floor(ts / 300)::BIGINT + k + 1) * 300 * 1000000) AS window_end,
       item_id, count(*) AS cnt
FROM user_behavior, range(12) AS r(k)
WHERE behavior = 'pv'
GROUP BY ALL
"""

HOT_ITEMS_SQL = f"""
SELECT window_end, rank::INTEGER AS rank, item_id, cnt FROM (
  SELECT window_end, item_id, cnt,
         row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank
  FROM ({ITEM_VIEW_COUNTS_SQL})
) WHERE rank <= 3
"""

HOT_ITEMS_REPORT_SQL = f"""
SELECT window_end,
       'window end: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('No' || rank || ': item_id=' || item_id || ' count=' || cnt, chr(10) ORDER BY rank) AS report
FROM ({HOT_ITEMS_SQL})
GROUP BY window_end
"""

PAGE_VIEWS_SQL = """
SELECT make_timestamp(floor(ts / 3600)::BIGINT * 3600 * 1000000) AS window_start,
       make_timestamp((floor(ts / 3600)::BIGINT + 1) * 3600 * 1000000) AS window_end,
       count(*) AS pv
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
"""

UNIQUE_VISITORS_SQL = """
SELECT make_timestamp(floor(ts / 3600)::BIGINT * 3600 * 1000000) AS window_start,
       make_timestamp((floor(ts / 3600)::BIGINT + 1) * 3600 * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
"""

# The bitmap position, written as a fold over the id's characters.
VISITOR_OFFSET_SQL = """
list_reduce(list_prepend(0::BIGINT, list_transform(string_split(user_id::VARCHAR, ''), lambda c: ascii(c)::BIGINT)),
            lambda h, c: (h * 61 + c) % 536870912)
"""

UNIQUE_VISITORS_BLOOM_SQL = f"""
SELECT make_timestamp(floor(ts / 3600)::BIGINT * 3600 * 1000000) AS window_start,
       make_timestamp((floor(ts / 3600)::BIGINT + 1) * 3600 * 1000000) AS window_end,
       count(DISTINCT {VISITOR_OFFSET_SQL}) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
"""

VISITOR_BITMAP_OFFSETS_SQL = f"""
SELECT user_id, {VISITOR_OFFSET_SQL} AS offset FROM (SELECT DISTINCT user_id FROM user_behavior)
"""

RUNNING_UNIQUE_VISITORS_SQL = f"""
WITH v AS (
  SELECT DISTINCT floor(ts / 3600)::BIGINT AS h, seq, {VISITOR_OFFSET_SQL} AS off
  FROM user_behavior WHERE behavior = 'pv'
), firsts AS (SELECT h, off, min(seq) AS seq FROM v GROUP BY ALL),
arrivals AS (SELECT DISTINCT h, seq FROM v)
SELECT make_timestamp(h * 3600 * 1000000) AS window_start,
       make_timestamp((h + 1) * 3600 * 1000000) AS window_end,
       seq,
       (SELECT count(*) FROM firsts f WHERE f.h = a.h AND f.seq <= a.seq) AS uv
FROM arrivals a
"""

TRAFFIC_HOURLY_SQL = f"""
SELECT make_timestamp(floor(ts / 3600)::BIGINT * 3600 * 1000000) AS window_start,
       make_timestamp((floor(ts / 3600)::BIGINT + 1) * 3600 * 1000000) AS window_end,
       count(*) AS pv, count(DISTINCT user_id) AS uv,
       count(DISTINCT {VISITOR_OFFSET_SQL}) AS uv_bloom,
       count(DISTINCT user_id) - count(DISTINCT {VISITOR_OFFSET_SQL}) AS undercount
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
"""

