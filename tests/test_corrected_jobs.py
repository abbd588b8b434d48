"""Live jobs whose tables late rows correct: any order of arrival gives the batch result."""

import pytest

from eventide import tables
from eventide.operators import payments
from eventide.streaming import corrected
from eventide.streaming.revised import PartTable

from helpers import assert_matches_sql

HOUR, DAY = 3600, 86_400
LOGINS = "user_id long, ip string, event_type string, ts long, seq long"
ORDERS = "order_id long, event_type string, tx_id string, ts long, seq long"
RECEIPTS = "tx_id string, pay_channel string, ts long, seq long"
CLICKS = "user_id long, ad_id long, province string, city string, ts long, seq long"


def append(spark, log, table, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{log}/{table}.parquet")


def numbered(batches):
    """Give the rows of all batches their arrival numbers."""
    seq = iter(range(1, 10_000))
    return [[(*row, next(seq)) for row in batch] for batch in batches]


def test_late_receipts_replace_unmatched_payments(spark, tmp_path):
    log, root, t = str(tmp_path / "log"), str(tmp_path / "state"), 5 * DAY
    pays = numbered([[(1, "pay", "a", t - 2), (2, "pay", "b", t + 9), (3, "pay", " ", t)], [(4, "pay", "d", t - 2 * DAY)], [(5, "pay", "e", t + HOUR)]])
    receipts = numbered([[("a", "card", t + 3), ("c", "card", t + 20)], [("b", "card", t + 14)], [("d", "card", t - 2 * DAY + 6)]])
    statuses = []
    for orders, paid in zip(pays, receipts):
        append(spark, log, "order_log", orders, ORDERS)
        append(spark, log, "receipt_log", paid, RECEIPTS)
        out = corrected.tx_reconcile_job(spark, log, root=root).collect()
        statuses.append({(r.tx_id, r.status) for r in out})
    assert statuses[0] == {("a", "matched"), ("b", "unmatched_pay")} | ({("c", "unmatched_receipt")} & statuses[0])
    assert ("b", "matched") in statuses[1] and ("b", "unmatched_pay") not in statuses[1]
    final = corrected.tx_reconcile_job(spark, log, root=root, seal=True)
    assert_matches_sql(final, payments.RECONCILE_PAYMENTS_SQL, log)


def test_a_late_click_takes_another_one_out(spark, tmp_path):
    log, root, t = str(tmp_path / "log"), str(tmp_path / "state"), 5 * DAY
    click = lambda user, at, province="north": (user, 1, province, "c", at)
    batches = numbered([
        [click(1, t + 60 * k) for k in range(4)] + [click(2, t + 2 * HOUR, "south"), click(3, t + 30, "west")],
        [click(1, t + 30, "east"), click(2, t - 2 * DAY, "south")],
        [click(1, t + 10, "west"), click(3, t + DAY)],
    ])
    for batch in batches:
        append(spark, log, "ad_click_log", batch, CLICKS)
        corrected.ad_geo_job(spark, log, root=root, max_clicks=3)
    final = corrected.ad_geo_job(spark, log, root=root, max_clicks=3, seal=True)
    sql = corrected.AD_GEO_JOB_SQL.replace("<= 100", "<= 3")
    assert sql != corrected.AD_GEO_JOB_SQL
    assert_matches_sql(final, sql, log)
    passed = PartTable(spark, f"{root}/tables/passed", corrected.PASSED).read().where("user_id = 1").collect()
    assert sorted(r["province"] for r in passed) == ["east", "north", "west"]
