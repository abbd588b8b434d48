"""Reconciling payments in the order log with payment provider receipts.

A payment is an order row whose ``tx_id`` is neither null nor blank. A
payment and a receipt match when their ids are equal and the receipt time
lies within the tolerance either side of the payment time, both ends
included. Every qualifying pair is a match, so repeated rows repeat results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import is_blank
from eventide.functions.time import duration_micros, micros
from eventide.operators.orders import order_payment_status


def payments(orders: DataFrame) -> DataFrame:
    """Order rows that carry a transaction id."""
    return orders.filter(~is_blank("tx_id"))


def _sides(orders: DataFrame, receipts: DataFrame):
    pay = payments(orders).select(
        F.col("tx_id").alias("p_tx"), "order_id", F.col("ts").alias("pay_ts"), F.col("seq").alias("p_seq")
    )
    rec = receipts.select(
        F.col("tx_id").alias("r_tx"), "pay_channel", F.col("ts").alias("receipt_ts"), F.col("seq").alias("r_seq")
    )
    return pay, rec


def _match(before: str, after: str):
    lo, hi = duration_micros(before), duration_micros(after)
    return (F.col("p_tx") == F.col("r_tx")) & (
        micros("receipt_ts").between(micros("pay_ts") - F.lit(lo), micros("pay_ts") + F.lit(hi))
    )


def match_payments(
    orders: DataFrame, receipts: DataFrame, before: str = "5 seconds", after: str = "5 seconds"
) -> DataFrame:
    """Every (payment, receipt) pair that matches: ``tx_id, order_id, pay_ts, pay_channel, receipt_ts``."""
    pay, rec = _sides(orders, receipts)
    return pay.join(rec, _match(before, after), "inner").select(
        F.col("p_tx").alias("tx_id"), "order_id", "pay_ts", "pay_channel", "receipt_ts"
    )


def reconcile_payments(orders: DataFrame, receipts: DataFrame, tolerance: str = "5 seconds") -> DataFrame:
    """Matched pairs plus each side's leftovers, with ``status``.

    ``matched``, ``unmatched_pay`` (no receipt fields) or ``unmatched_receipt``
    (no order fields). One full outer join computes all three.
    """
    pay, rec = _sides(orders, receipts)
    joined = pay.join(rec, _match(tolerance, tolerance), "full_outer")
    status = (
        F.when(F.col("p_tx").isNotNull() & F.col("r_tx").isNotNull(), "matched")
        .when(F.col("p_tx").isNotNull(), "unmatched_pay")
        .otherwise("unmatched_receipt")
    )
    return joined.select(
        F.coalesce("p_tx", "r_tx").alias("tx_id"), "order_id", "pay_ts", "pay_channel", "receipt_ts",
        status.alias("status"),
    )


def unmatched_payments(orders: DataFrame, receipts: DataFrame, tolerance: str = "5 seconds") -> DataFrame:
    """Payments no receipt matches: ``order_id, tx_id, pay_ts, seq``."""
    pay, rec = _sides(orders, receipts)
    return pay.join(rec, _match(tolerance, tolerance), "left_anti").select(
        "order_id", F.col("p_tx").alias("tx_id"), "pay_ts", F.col("p_seq").alias("seq")
    )


def unmatched_receipts(orders: DataFrame, receipts: DataFrame, tolerance: str = "5 seconds") -> DataFrame:
    """Receipts no payment matches: ``tx_id, pay_channel, receipt_ts, seq``."""
    pay, rec = _sides(orders, receipts)
    return rec.join(pay, _match(tolerance, tolerance), "left_anti").select(
        F.col("r_tx").alias("tx_id"), "pay_channel", "receipt_ts", F.col("r_seq").alias("seq")
    )


def order_settlement(
    orders: DataFrame, receipts: DataFrame, timeout: str = "15 minutes", tolerance: str = "5 seconds"
) -> DataFrame:
    """Payment status per order, with its first payment and whether a receipt confirmed it.

    ``order_id, create_ts, pay_ts, status, first_tx_id, receipt_matched``: the
    first payment is the order's earliest in ``ts, seq`` order;
    ``receipt_matched`` is null for orders without a payment.
    """
    status = order_payment_status(orders, timeout)
    first_pay = (
        payments(orders)
        .groupBy("order_id")
        .agg(F.min_by(F.struct("tx_id", "ts"), F.struct("ts", "seq")).alias("_p"))
        .select("order_id", F.col("_p.tx_id").alias("p_tx"), F.col("_p.ts").alias("pay_ts"))
    )
    rec = receipts.select(F.col("tx_id").alias("r_tx"), F.col("ts").alias("receipt_ts"))
    confirmed = first_pay.join(rec, _match(tolerance, tolerance), "left_semi").select(
        "order_id", F.lit(True).alias("_hit")
    )
    firsts = first_pay.join(confirmed, "order_id", "left").select(
        "order_id", F.col("p_tx").alias("first_tx_id"), F.coalesce("_hit", F.lit(False)).alias("receipt_matched")
    )
    return status.join(firsts, "order_id", "left").select(
        "order_id", "create_ts", "pay_ts", "status", "first_tx_id", "receipt_matched"
    )


_PAYMENTS = """
SELECT * FROM order_log
WHERE tx_id IS NOT NULL AND trim(tx_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
"""

MATCH_PAYMENTS_SQL = f"""
SELECT p.tx_id, p.order_id, make_timestamp(p.ts * 1000000) AS pay_ts, r.pay_channel,
       make_timestamp(r.ts * 1000000) AS receipt_ts
FROM ({_PAYMENTS}) p JOIN receipt_log r ON p.tx_id = r.tx_id AND r.ts BETWEEN p.ts - 5 AND p.ts + 5
"""

UNMATCHED_PAYMENTS_SQL = f"""
SELECT p.order_id, p.tx_id, make_timestamp(p.ts * 1000000) AS pay_ts, p.seq
FROM ({_PAYMENTS}) p
WHERE NOT EXISTS (SELECT 1 FROM receipt_log r WHERE r.tx_id = p.tx_id AND r.ts BETWEEN p.ts - 5 AND p.ts + 5)
"""

UNMATCHED_RECEIPTS_SQL = f"""
SELECT r.tx_id, r.pay_channel, make_timestamp(r.ts * 1000000) AS receipt_ts, r.seq
FROM receipt_log r
WHERE NOT EXISTS (SELECT 1 FROM ({_PAYMENTS}) p WHERE r.tx_id = p.tx_id AND r.ts BETWEEN p.ts - 5 AND p.ts + 5)
"""

RECONCILE_PAYMENTS_SQL = f"""
SELECT *, 'matched' AS status FROM ({MATCH_PAYMENTS_SQL})
UNION ALL
SELECT tx_id, order_id, pay_ts, NULL AS pay_channel, NULL::TIMESTAMP AS receipt_ts, 'unmatched_pay'
FROM ({UNMATCHED_PAYMENTS_SQL})
UNION ALL
SELECT tx_id, NULL::BIGINT, NULL::TIMESTAMP, pay_channel, receipt_ts, 'unmatched_receipt'
FROM ({UNMATCHED_RECEIPTS_SQL})
"""

ORDER_SETTLEMENT_SQL = f"""
WITH s AS (
  SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS c, min(ts) FILTER (WHERE event_type = 'pay') AS p
  FROM order_log GROUP BY order_id
  HAVING count(*) FILTER (WHERE event_type IN ('create', 'pay')) > 0
), f AS (
  SELECT order_id, arg_min(tx_id, (ts, seq)) AS tx, arg_min(ts, (ts, seq)) AS t FROM ({_PAYMENTS}) GROUP BY order_id
)
SELECT s.order_id, make_timestamp(c * 1000000) AS create_ts, make_timestamp(p * 1000000) AS pay_ts,
       CASE WHEN c IS NOT NULL AND p IS NOT NULL AND p < c + 900 THEN 'paid'
            WHEN c IS NOT NULL AND p IS NOT NULL THEN 'paid_late'
            WHEN p IS NOT NULL THEN 'pay_without_create' ELSE 'unpaid' END AS status,
       f.tx AS first_tx_id,
       CASE WHEN f.tx IS NULL THEN NULL
            ELSE EXISTS (SELECT 1 FROM receipt_log r WHERE r.tx_id = f.tx AND r.ts BETWEEN f.t - 5 AND f.t + 5) END
         AS receipt_matched
FROM s LEFT JOIN f ON s.order_id = f.order_id
"""
