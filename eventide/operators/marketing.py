"""App promotion counts and the ad click-fraud cap.

Inputs carry ``ts`` as an event-time timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import utc_day
from eventide.operators.windows import window_count

UNINSTALL = "Unistall"  # the source's own spelling
WARNING = "Click over 100 times today."


def drop_behavior(df: DataFrame, behavior: str = UNINSTALL) -> DataFrame:
    """Leave out one behaviour, compared exactly."""
    return df.filter(F.col("behavior") != F.lit(behavior))


def marketing_by_channel(df: DataFrame, size: str = "1 hour", slide: str = "10 seconds") -> DataFrame:
    """Events per (window, channel, behavior), uninstalls left out."""
    return window_count(drop_behavior(df), ["channel", "behavior"], size, slide)


def marketing_total(df: DataFrame, size: str = "1 hour", slide: str = "10 seconds") -> DataFrame:
    """Events per window, uninstalls left out, labelled ``app marketing`` / ``total``."""
    counts = window_count(drop_behavior(df), [], size, slide)
    return counts.select(
        "window_start", "window_end",
        F.lit("app marketing").alias("channel"), F.lit("total").alias("behavior"), "cnt",
    )


def _click_rank(df: DataFrame, time_col: str) -> DataFrame:
    order = Window.partitionBy("user_id", "ad_id", "_day").orderBy(F.col(time_col), F.col("seq"))
    return df.withColumn("_day", utc_day(time_col)).withColumn("_n", F.row_number().over(order))


def cap_ad_clicks(df: DataFrame, max_clicks: int = 100, time_col: str = "ts") -> DataFrame:
    """The first ``max_clicks`` clicks of each (user, ad, UTC day) in ``ts, seq`` order.

    Only rows ranked up to the cap are kept, so Spark limits each group to
    ``max_clicks`` rows per task before the shuffle: a click farm's burst never
    travels whole to one task.
    """
    return _click_rank(df, time_col).filter(F.col("_n") <= max_clicks).drop("_day", "_n")


def blacklist_warnings(df: DataFrame, max_clicks: int = 100, time_col: str = "ts") -> DataFrame:
    """One warning per (user, ad, UTC day) at the click after the cap: ``user_id, ad_id, day, ts, msg``."""
    ranked = _click_rank(df, time_col).filter(F.col("_n") <= max_clicks + 1)
    return ranked.filter(F.col("_n") == max_clicks + 1).select(
        "user_id", "ad_id", F.col("_day").alias("day"), F.col(time_col).alias("ts"),
        F.lit(WARNING.replace("100", str(max_clicks))).alias("msg"),
    )


def ad_clicks_by_province(
    df: DataFrame, max_clicks: int = 100, size: str = "1 hour", slide: str = "5 seconds"
) -> DataFrame:
    """Passed clicks per (window, province)."""
    return window_count(cap_ad_clicks(df, max_clicks), ["province"], size, slide)


def ad_cap_by_province_day(df: DataFrame, max_clicks: int = 100, time_col: str = "ts") -> DataFrame:
    """Per (province, UTC day): all clicks, clicks the cap passes, clicks it drops."""
    clicks = df.groupBy("province", utc_day(time_col).alias("day")).agg(F.count(F.lit(1)).alias("clicks"))
    passed = (
        cap_ad_clicks(df, max_clicks, time_col)
        .groupBy("province", utc_day(time_col).alias("day"))
        .agg(F.count(F.lit(1)).alias("passed"))
    )
    return (
        clicks.join(passed, ["province", "day"], "left")
        .select("province", "day", "clicks", F.coalesce("passed", F.lit(0)).cast("long").alias("passed"))
        .withColumn("dropped", F.col("clicks") - F.col("passed"))
    )


_MARKETING_WINDOWS = """
SELECT make_timestamp((floor(ts / 10000)::BIGINT + k + 1 - 360) * 10000000) AS window_start,
       make_timestamp((floor(ts / 10000)::BIGINT + k + 1) * 10000000) AS window_end, channel, behavior
FROM app_marketing, range(360) AS r(k)
WHERE behavior <> 'Unistall'
"""

MARKETING_BY_CHANNEL_SQL = f"""
SELECT window_start, window_end, channel, behavior, count(*) AS cnt FROM ({_MARKETING_WINDOWS}) GROUP BY ALL
"""

MARKETING_TOTAL_SQL = f"""
SELECT window_start, window_end, 'app marketing' AS channel, 'total' AS behavior, count(*) AS cnt
FROM ({_MARKETING_WINDOWS}) GROUP BY window_start, window_end
"""

_RANKED_CLICKS = """
SELECT *, (ts // 86400) AS d,
       row_number() OVER (PARTITION BY user_id, ad_id, ts // 86400 ORDER BY ts, seq) AS n
FROM ad_click_log
"""

CAP_AD_CLICKS_SQL = f"""
SELECT user_id, ad_id, province, city, ts, seq FROM ({_RANKED_CLICKS}) WHERE n <= 100
"""

BLACKLIST_WARNINGS_SQL = f"""
SELECT user_id, ad_id, (DATE '1970-01-01' + d::INTEGER) AS day, make_timestamp(ts * 1000000) AS ts,
       'Click over 100 times today.' AS msg
FROM ({_RANKED_CLICKS}) WHERE n = 101
"""

AD_CLICKS_BY_PROVINCE_SQL = f"""
SELECT make_timestamp((floor(ts / 5)::BIGINT + k + 1 - 720) * 5000000) AS window_start,
       make_timestamp((floor(ts / 5)::BIGINT + k + 1) * 5000000) AS window_end, province, count(*) AS cnt
FROM ({CAP_AD_CLICKS_SQL}), range(720) AS r(k) GROUP BY ALL
"""

AD_CAP_BY_PROVINCE_DAY_SQL = f"""
SELECT province, (DATE '1970-01-01' + d::INTEGER) AS day, count(*) AS clicks,
       count(*) FILTER (WHERE n <= 100) AS passed, count(*) FILTER (WHERE n > 100) AS dropped
FROM ({_RANKED_CLICKS}) GROUP BY province, d
"""
