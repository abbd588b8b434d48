"""Daily reports on shoppers, promotions and orders paid twice.

Logs are delivered at least once; repeated rows and row order change none of
these results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import duration_micros, micros, utc_day
from eventide.operators.payments import payments
from eventide.plans.scans import bucket_of, prefix_aggregate


def shopper_visits(behavior: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Each shopper's visits: events no more than ``gap`` apart, with what they led to.

    Rows that differ in ``seq`` alone are one event. A very busy shopper's events
    are scanned in stretches of time by several tasks.
    """
    kinds = {"views": "pv", "carts": "cart", "favs": "fav", "buys": "buy"}
    count = lambda kind: F.count(F.when(F.col("behavior") == kind, 1))
    events = behavior.select("user_id", "item_id", "category_id", "behavior", "ts").distinct()
    moments = events.groupBy("user_id", "ts").agg(F.count("*").alias("events"), *[count(kind).alias(name) for name, kind in kinds.items()])
    bucket = bucket_of(behavior, "ts")
    moments = prefix_aggregate(moments, ["user_id"], ["ts"], {"last": ("max", F.col("ts"))}, bucket=bucket)
    opens = F.col("last").isNull() | (micros("ts") - micros("last") > duration_micros(gap))
    started = {"visit_start": ("max", F.when(opens, F.col("ts")))}
    visits = prefix_aggregate(moments, ["user_id"], ["ts"], started, inclusive=True, bucket=bucket).groupBy("user_id", "visit_start")
    return visits.agg(F.max("ts").alias("visit_end"), *[F.sum(name).alias(name) for name in ("events", *kinds)])


def item_conversion(behavior: DataFrame) -> DataFrame:
    """For every viewed item its viewers, and how many of them put it in the cart or bought it at or after their first view."""
    at = lambda kind: F.when(F.col("behavior") == kind, F.col("ts"))
    shoppers = behavior.where(F.col("behavior").isin("pv", "cart", "buy")).groupBy("item_id", "user_id").agg(
        F.min(at("pv")).alias("seen"), F.max(at("cart")).alias("carted"), F.max(at("buy")).alias("bought")
    )
    later = lambda column: F.count(F.when(F.col(column) >= F.col("seen"), 1))
    items = shoppers.where("seen is not null").groupBy("item_id").agg(
        F.count("*").alias("viewers"), later("carted").alias("carted"), later("bought").alias("buyers")
    )
    return items.withColumn("conversion", F.col("buyers") / F.col("viewers"))


def repeat_buyers(behavior: DataFrame) -> DataFrame:
    """Of the shoppers who first bought on each day, how many bought again a number of days later."""
    days = behavior.where("behavior = 'buy'").select("user_id", utc_day("ts").alias("day")).distinct()
    first = days.groupBy("user_id").agg(F.min("day").alias("first_day"))
    later = F.datediff("day", "first_day").alias("days_later")
    returned = days.join(first, "user_id").groupBy("first_day", later).agg(F.count("*").alias("returned"))
    buyers = first.groupBy("first_day").agg(F.count("*").alias("buyers"))
    return returned.join(buyers, "first_day").select(
        "first_day", "days_later", "buyers", "returned", (F.col("returned") / F.col("buyers")).alias("share")
    )


FUNNEL = {"clicked": "Click", "downloaded": "Download", "installed": "Install", "uninstalled": "Unistall"}


def promotion_funnel(marketing: DataFrame) -> DataFrame:
    """Per channel and day of first click, how many devices got to each step of ``FUNNEL``.

    A step counts from the earliest event at or after the step before. A null channel is one of its own.
    """

    def step(devices: DataFrame, name: str, before: str) -> DataFrame:
        events = marketing.where(F.col("behavior") == FUNNEL[name]).select(
            F.col("channel").alias("_channel"), F.col("user_id").alias("_user"), F.col("ts").alias("_at")
        )
        same = F.col("channel").eqNullSafe(F.col("_channel")) & (F.col("user_id") == F.col("_user")) & (F.col("_at") >= F.col(before))
        reached = [c for c in devices.columns if c not in ("channel", "user_id")]
        return devices.join(events, same, "left").groupBy("channel", "user_id", *reached).agg(F.min("_at").alias(name))

    names = list(FUNNEL)
    clicked = marketing.where("behavior = 'Click'").groupBy("channel", "user_id").agg(F.min("ts").alias("clicked"))
    devices = reduce(lambda df, k: step(df, names[k], names[k - 1]), range(1, len(names)), clicked)
    return devices.groupBy("channel", utc_day("clicked").alias("day")).agg(*[F.count(name).alias(name) for name in names])


def double_payments(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Transactions that paid an order again, each with its first receipt, if any, for refunds."""
    paid = payments(orders).groupBy("order_id", "tx_id").agg(F.min(F.struct("ts", "seq", "tx_id")).alias("pay"))
    first = paid.groupBy("order_id").agg(F.min("pay").alias("first"))
    again = paid.join(first, "order_id").where(F.col("tx_id") != F.col("first.tx_id"))
    received = receipts.groupBy("tx_id").agg(F.min(F.struct("ts", "seq", "pay_channel")).alias("receipt"))
    return again.join(received, "tx_id", "left").select(
        "order_id", "tx_id", F.col("pay.ts").alias("pay_ts"), F.col("first.tx_id").alias("first_tx_id"),
        F.col("receipt.ts").alias("receipt_ts"), "receipt.pay_channel",
    )


# --- the same results in DuckDB's SQL -------------------------------------------

SHOPPER_VISITS_SQL = """
WITH e AS (SELECT DISTINCT user_id, item_id, category_id, behavior, ts FROM user_behavior),
g AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800, true) AS opens FROM e),
v AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS visit_start, make_timestamp(max(ts) * 1000000) AS visit_end,
       count(*) AS events, count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'cart') AS carts,
       count(*) FILTER (behavior = 'fav') AS favs, count(*) FILTER (behavior = 'buy') AS buys
FROM v GROUP BY user_id, visit
"""

ITEM_CONVERSION_SQL = """
WITH s AS (SELECT item_id, user_id, min(ts) AS seen FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL),
r AS (
  SELECT s.*, EXISTS (SELECT 1 FROM user_behavior b WHERE b.item_id = s.item_id AND b.user_id = s.user_id AND behavior = 'cart' AND ts >= seen) AS c,
         EXISTS (SELECT 1 FROM user_behavior b WHERE b.item_id = s.item_id AND b.user_id = s.user_id AND behavior = 'buy' AND ts >= seen) AS b
  FROM s
)
SELECT item_id, count(*) AS viewers, count(*) FILTER (c) AS carted, count(*) FILTER (b) AS buyers, count(*) FILTER (b) / count(*) AS conversion
FROM r GROUP BY item_id
"""

REPEAT_BUYERS_SQL = """
WITH d AS (SELECT DISTINCT user_id, make_timestamp(ts * 1000000)::DATE AS day FROM user_behavior WHERE behavior = 'buy'),
f AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM d),
n AS (SELECT first_day, (day - first_day)::INT AS days_later, count(*) AS returned FROM f GROUP BY ALL)
SELECT first_day, days_later, b.returned AS buyers, n.returned, n.returned / b.returned AS share
FROM n JOIN (SELECT first_day, returned FROM n WHERE days_later = 0) b USING (first_day)
"""

PROMOTION_FUNNEL_SQL = """
WITH c AS (SELECT channel, user_id, min(ts) AS c FROM app_marketing WHERE behavior = 'Click' GROUP BY ALL),
d AS (SELECT c.*, (SELECT min(ts) FROM app_marketing m WHERE m.user_id = c.user_id AND m.channel IS NOT DISTINCT FROM c.channel AND behavior = 'Download' AND ts >= c) AS d FROM c),
i AS (SELECT d.*, (SELECT min(ts) FROM app_marketing m WHERE m.user_id = d.user_id AND m.channel IS NOT DISTINCT FROM d.channel AND behavior = 'Install' AND ts >= d) AS i FROM d),
u AS (SELECT i.*, (SELECT min(ts) FROM app_marketing m WHERE m.user_id = i.user_id AND m.channel IS NOT DISTINCT FROM i.channel AND behavior = 'Unistall' AND ts >= i) AS u FROM i)
SELECT channel, make_timestamp(c * 1000)::DATE AS day, count(c) AS clicked, count(d) AS downloaded, count(i) AS installed, count(u) AS uninstalled
FROM u GROUP BY ALL
"""

DOUBLE_PAYMENTS_SQL = r"""
WITH p AS (SELECT order_id, tx_id, min(ts) AS t, min((ts, seq)) AS place FROM order_log WHERE regexp_matches(tx_id, '[^\s\x0B]') GROUP BY order_id, tx_id),
f AS (SELECT *, first_value(tx_id) OVER (PARTITION BY order_id ORDER BY place, tx_id) AS first_tx_id FROM p),
r AS (SELECT tx_id, min(ts) AS t, arg_min(pay_channel, (ts, seq)) AS pay_channel FROM receipt_log GROUP BY tx_id)
SELECT order_id, f.tx_id, make_timestamp(f.t * 1000000) AS pay_ts, first_tx_id, make_timestamp(r.t * 1000000) AS receipt_ts, pay_channel
FROM f LEFT JOIN r ON f.tx_id = r.tx_id WHERE f.tx_id != first_tx_id
"""
