"""Order payment status: timeouts, four-way status and deadline verdicts.

Inputs carry ``ts`` as an event-time timestamp and ``seq``. A create is a row
whose ``event_type`` is exactly ``create``, a pay one with exactly ``pay``,
whatever its transaction id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import duration_micros, micros, shift
from eventide.plans.scans import prefix_aggregate

CREATE = "create"
PAY = "pay"


def followed_by(
    df: DataFrame, key: str, first: str, second: str, within: str, *, order=("ts", "seq")
) -> DataFrame:
    """Each ``first`` row with the time of the next ``second`` row of its key.

    ``next_ts`` is the event time of the first ``second`` row after it in
    ``ts, seq`` order, other rows between allowed; ``matched`` is true when
    that gap is strictly under ``within``. The scan runs backwards over the
    key's rows as a running minimum, bucketed so a hot key is split.
    """
    gap = duration_micros(within)
    rows = df.select(key, "event_type", "ts", "seq").withColumn("_neg_t", -micros("ts")).withColumn(
        "_neg_s", -F.col("seq")
    )
    scanned = prefix_aggregate(
        rows,
        [key],
        ["_neg_t", "_neg_s"],
        {"_next": ("min", F.when(F.col("event_type") == F.lit(second), micros("ts")))},
    )
    firsts = scanned.filter(F.col("event_type") == F.lit(first))
    return firsts.select(
        key, "ts", "seq",
        F.timestamp_micros("_next").alias("next_ts"),
        F.coalesce(F.col("_next") - micros("ts") < F.lit(gap), F.lit(False)).alias("matched"),
    )


def order_timeouts(df: DataFrame, timeout: str = "15 minutes") -> DataFrame:
    """One row per create row: ``order_id, status`` with ``paid`` or ``timeout``."""
    return followed_by(df, "order_id", CREATE, PAY, timeout).select(
        "order_id", F.when(F.col("matched"), "paid").otherwise("timeout").alias("status")
    )


def first_events(df: DataFrame) -> DataFrame:
    """Per order the earliest create and earliest pay: ``order_id, create_ts, pay_ts``.

    Only creates and pays can give an order a row, so other events are left
    at the scan.
    """
    return df.filter(F.col("event_type").isin(CREATE, PAY)).groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == F.lit(CREATE), F.col("ts"))).alias("create_ts"),
        F.min(F.when(F.col("event_type") == F.lit(PAY), F.col("ts"))).alias("pay_ts"),
    ).filter(F.col("create_ts").isNotNull() | F.col("pay_ts").isNotNull())


def order_payment_status(df: DataFrame, timeout: str = "15 minutes") -> DataFrame:
    """``order_id, create_ts, pay_ts, status``: paid, paid_late, pay_without_create or unpaid."""
    gap = duration_micros(timeout)
    firsts = first_events(df)
    both = F.col("create_ts").isNotNull() & F.col("pay_ts").isNotNull()
    status = (
        F.when(both & (micros("pay_ts") < micros("create_ts") + F.lit(gap)), "paid")
        .when(both, "paid_late")
        .when(F.col("pay_ts").isNotNull(), "pay_without_create")
        .otherwise("unpaid")
    )
    return firsts.select("order_id", "create_ts", "pay_ts", status.alias("status"))


def order_deadline_verdicts(df: DataFrame, timeout: str = "15 minutes") -> DataFrame:
    """Per created order: ``order_id, deadline, status``, paid when the first pay is at or before the deadline."""
    return deadline_verdicts(first_events(df), timeout)


def deadline_verdicts(firsts: DataFrame, timeout: str = "15 minutes") -> DataFrame:
    """``order_deadline_verdicts`` from each order's first ``create_ts`` and ``pay_ts``."""
    gap = duration_micros(timeout)
    firsts = firsts.filter(F.col("create_ts").isNotNull())
    deadline = shift("create_ts", gap)
    status = F.when(F.col("pay_ts").isNotNull() & (F.col("pay_ts") <= deadline), "paid").otherwise("timeout")
    return firsts.select("order_id", deadline.alias("deadline"), status.alias("status"))


ORDER_TIMEOUTS_SQL = """
SELECT order_id, CASE WHEN nxt IS NOT NULL AND nxt - ts < 900 THEN 'paid' ELSE 'timeout' END AS status FROM (
  SELECT order_id, event_type, ts,
         min(CASE WHEN event_type = 'pay' THEN ts END)
           OVER (PARTITION BY order_id ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nxt
  FROM order_log
) WHERE event_type = 'create'
"""

_FIRSTS = """
SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS c, min(ts) FILTER (WHERE event_type = 'pay') AS p
FROM order_log GROUP BY order_id
HAVING count(*) FILTER (WHERE event_type IN ('create', 'pay')) > 0
"""

ORDER_PAYMENT_STATUS_SQL = f"""
SELECT order_id, make_timestamp(c * 1000000) AS create_ts, make_timestamp(p * 1000000) AS pay_ts,
       CASE WHEN c IS NOT NULL AND p IS NOT NULL AND p < c + 900 THEN 'paid'
            WHEN c IS NOT NULL AND p IS NOT NULL THEN 'paid_late'
            WHEN p IS NOT NULL THEN 'pay_without_create' ELSE 'unpaid' END AS status
FROM ({_FIRSTS})
"""

ORDER_DEADLINE_VERDICTS_SQL = f"""
SELECT order_id, make_timestamp((c + 900) * 1000000) AS deadline,
       CASE WHEN p IS NOT NULL AND p <= c + 900 THEN 'paid' ELSE 'timeout' END AS status
FROM ({_FIRSTS}) WHERE c IS NOT NULL
"""
