"""Hand-made boundary cases: window edges, caps, tolerances, timeouts, parsing."""

import datetime

from pyspark.sql import functions as F

from eventide import tables as T
from eventide.functions.bitmap import visitor_offset
from eventide.operators import marketing, orders, payments, traffic
from eventide.operators.windows import window_count
from eventide.sources import access_log, delimited


def _events(spark, rows, schema):
    return T.with_event_time(spark.createDataFrame(rows, schema))


def test_a_row_at_a_window_end_lies_outside_that_window(spark):
    df = _events(spark, [(1, 3600)], "k long, ts long")
    got = window_count(df, ["k"], "1 hour", "5 minutes").select(F.unix_seconds("window_end").alias("e")).collect()
    ends = sorted(r.e for r in got)
    assert ends[0] == 3900 and ends[-1] == 7200 and len(ends) == 12


def test_sliding_counts_sum_to_rows_times_windows(spark):
    rows = [(i % 3, 1000 + 7 * i) for i in range(200)]
    df = _events(spark, rows, "k long, ts long")
    total = window_count(df, ["k"], "10 minutes", "5 seconds").agg(F.sum("cnt")).first()[0]
    assert total == 200 * 120


def test_ties_rank_the_smaller_item_first_and_short_windows_rank_fewer(spark):
    schema = "user_id long, item_id long, category_id int, behavior string, ts long, seq long"
    rows = [(1, 9, 1, "pv", 10, 1), (1, 4, 1, "pv", 11, 2), (1, 4, 1, "PV", 12, 3), (1, 7, 1, " pv", 12, 4)]
    got = traffic.hot_items(_events(spark, rows, schema)).filter(F.unix_seconds("window_end") == 300).collect()
    assert [(r["rank"], r.item_id, r.cnt) for r in got] == [(1, 4, 1), (2, 9, 1)]


def test_two_ids_on_one_bit_count_once(spark):
    # find two ids sharing a position in a 64-bit map, then count them
    ids = spark.range(1, 200).select(F.col("id").alias("user_id"))
    offsets = ids.select("user_id", visitor_offset("user_id", bits=64).alias("o")).collect()
    seen = {}
    pair = None
    for r in offsets:
        if r.o in seen:
            pair = (seen[r.o], r.user_id)
            break
        seen[r.o] = r.user_id
    schema = "user_id long, item_id long, category_id int, behavior string, ts long, seq long"
    rows = [(pair[0], 1, 1, "pv", 5, 1), (pair[1], 1, 1, "pv", 6, 2)]
    df = _events(spark, rows, schema)
    assert traffic.unique_visitors_bloom(df, bits=64).first().uv == 1
    assert traffic.unique_visitors(df).first().uv == 2


def test_the_known_bitmap_position(spark):
    assert spark.range(1).select(visitor_offset(F.lit(543462))).first()[0] == 398203944


def test_cap_passes_exactly_the_cap_and_warns_on_the_next_click(spark):
    schema = "user_id long, ad_id long, province string, city string, ts long, seq long"
    day = 86400 * 20000
    exactly = [(1, 1, "p", "c", day + i, i) for i in range(100)]
    two_over = [(2, 1, "p", "c", day + i, 1000 + i) for i in range(102)]
    after_midnight = [(2, 1, "p", "c", day + 86400 + 5, 5000)]
    df = _events(spark, exactly + two_over + after_midnight, schema)
    assert marketing.cap_ad_clicks(df).count() == 100 + 100 + 1
    warnings = marketing.blacklist_warnings(df).collect()
    assert [(w.user_id, w.msg) for w in warnings] == [(2, "Click over 100 times today.")]
    assert warnings[0].ts == datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=day + 100)


def test_receipts_five_seconds_away_match_and_six_do_not(spark):
    order_schema = "order_id long, event_type string, tx_id string, ts long, seq long"
    receipt_schema = "tx_id string, pay_channel string, ts long, seq long"
    orders_df = _events(spark, [(1, "pay", "a", 100, 1), (2, "pay", "b", 100, 2), (3, "pay", " \t", 100, 3),
                                (4, "create", "", 90, 4)], order_schema)
    receipts_df = _events(spark, [("a", "alipay", 95, 1), ("a", "wechat", 105, 2), ("b", "alipay", 106, 3)],
                          receipt_schema)
    assert payments.match_payments(orders_df, receipts_df).count() == 2
    status = {}
    for r in payments.reconcile_payments(orders_df, receipts_df).collect():
        status[r.status] = status.get(r.status, 0) + 1
    assert status == {"matched": 2, "unmatched_pay": 1, "unmatched_receipt": 1}


def test_a_pay_at_exactly_fifteen_minutes(spark):
    schema = "order_id long, event_type string, tx_id string, ts long, seq long"
    df = _events(spark, [(1, "create", "", 0, 1), (1, "pay", "t", 900, 2), (2, "pay", "u", 50, 3)], schema)
    assert [r.status for r in orders.order_timeouts(df).collect()] == ["timeout"]
    four = {r.order_id: r.status for r in orders.order_payment_status(df).collect()}
    assert four == {1: "paid_late", 2: "pay_without_create"}
    assert [r.status for r in orders.order_deadline_verdicts(df).collect()] == ["paid"]


def test_access_log_lines_split_on_single_spaces(spark):
    # made-up log lines for the test
    lines = [
        "10.0.0.1 - - 02/03/2026:00:00:05 +0000 GET /p/3",
        "10.0.0.1 - - 02/03/2026:00:00:05 +0100 GET /p/3?q=1 extra",
        "10.0.0.1 -  - 02/03/2026:00:00:05 +0000 GET /p/3",
        "10.0.0.1\t- - 02/03/2026:00:00:05 +0000 GET /p/3",
        "10.0.0.1 - - 32/03/2026:00:00:05 +0000 GET /p/3",
        "10.0.0.1 - - 02/03/2026:00:61:05 +0000 GET /p/3",
        "10.0.0.1 - - 02/03/2026:00:00:05 +0000 GET /p/3\r",
        "10.0.0.1 - - 02/03",
        "",
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "seq long, line string")
    good = access_log.ingest_access_log(df).orderBy("seq").collect()
    assert [r.seq for r in good] == [0, 1, 6]
    assert good[1].url == "/p/3?q=1" and good[2].url == "/p/3"
    assert good[0].ts == datetime.datetime(2026, 3, 2, 0, 0, 5)
    bad = access_log.access_log_rejects(df).orderBy("seq").collect()
    assert [r.seq for r in bad] == [2, 3, 4, 5, 7, 8]
    assert bad[-1].line == ""


def test_delimited_lines_trim_fields_and_reject_bad_numbers(spark):
    # made-up behaviour lines for the test
    lines = ["7, 1001 ,12, pv ,1704067200", "7,1001,,pv,1704067200", "7,1001,12,pv", "x,1,1,pv,1", "7,1,1,PV,1"]
    df = spark.createDataFrame(list(enumerate(lines)), "seq long, line string")
    good = delimited.ingest_user_behavior(df).orderBy("seq").collect()
    assert [(r.seq, r.item_id, r.behavior) for r in good] == [(0, 1001, "pv"), (4, 1, "PV")]
    orders_df = spark.createDataFrame([(0, "1,create, ,5"), (1, "1,pay,tx9,6")], "seq long, line string")
    assert [r.tx_id for r in delimited.ingest_orders(orders_df).orderBy("seq").collect()] == [None, "tx9"]


def test_route_outputs_writes_each_status_to_its_own_folder(spark, tmp_path):
    from eventide.sources.sinks import route_outputs

    df = spark.createDataFrame([(1, "paid"), (2, "timeout"), (3, "paid")], "order_id long, status string")
    route_outputs(df, "status", str(tmp_path / "out"))
    paid = spark.read.parquet(str(tmp_path / "out" / "status=paid"))
    assert sorted(r.order_id for r in paid.collect()) == [1, 3]


def test_every_line_is_stored_once_typed_or_in_quarantine(spark, tmp_path):
    from eventide.sources import delimited
    from eventide.sources.ingest import store_parsed

    # Lines made up for the test, good and bad ones.
    lines = [
        (delimited.AD_CLICKS, ["1,2, north ,c,5", "1,2,north,c", "x,2,north,c,5", "1,2,north,,5", "", "1,2,north,c,5,6"], {0, 3}),
        (delimited.LOGINS, ["7,ip,fail,9", "7,ip,fail,9.5", "7;ip;fail;9"], {0}),
        (delimited.ORDERS, ["1,create,,5", "99999999999999999999,pay,t,5"], {0}),
        (delimited.RECEIPTS, ["t,card,", "t,card,x"], set()),
    ]
    for k, (layout, rows, good) in enumerate(lines):
        df = spark.createDataFrame(list(enumerate(rows)), "seq long, line string")
        columns = [*(name for name, _ in layout), "seq"]
        typed, bad = store_parsed(delimited.parse_delimited(df, layout), columns, str(tmp_path / str(k)))
        assert typed.columns == columns and {r.seq for r in typed.collect()} == good
        assert {r.seq: r.line for r in bad.collect()} == {i: rows[i] for i in range(len(rows)) if i not in good}


def test_counts_that_stay_the_same_are_one_span_and_rankings_use_them(spark):
    from eventide.operators import windows as W

    one = spark.createDataFrame([("a", 1, 120, 1)], "k string, _first long, _last long, _n long")
    assert [tuple(r) for r in W.count_spans(one, ["k"], 120).collect()] == [("a", 1, 120, 1)]
    rows = [(f"k{i * i % 23}", i * 7919 % 4000 - 500) for i in range(900)]
    df = spark.createDataFrame(rows, "k string, t long").select("k", F.timestamp_seconds("t").alias("ts"))
    expected = {}
    for k, t in rows:
        for end in range(t // 5 + 1, t // 5 + 121):
            expected.setdefault(end * 5, {}).setdefault(k, []).append(t)
    expected = {(e, i + 1, k, len(n)) for e, c in expected.items() for i, (k, n) in enumerate(sorted(c.items(), key=lambda x: (-len(x[1]), x[0]))[:5])}
    found = W.top_n_windows(df, ["k"], 5, "10 minutes", "5 seconds").select(F.unix_seconds("window_end"), "rank", "k", "cnt")
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)
