"""Live jobs: final outputs against oracle SQL, and restarts mid-stream."""

import pytest

from eventide.operators import payments
from eventide.streaming import jobs

from helpers import assert_matches_sql, assert_same_rows, data_dir


def _copy_ranges(spark, src_base, dst_base, table, parts, chunks):
    """Append the given seq ranges (of ``parts``) of a table as separate files, in order."""
    from pyspark.sql import functions as F

    df = spark.read.parquet(f"{src_base}/{table}.parquet")
    lo, hi = df.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // parts + 1
    for i in chunks:
        chunk = df.filter((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        chunk.coalesce(1).write.mode("append").parquet(f"{dst_base}/{table}.parquet")


KEYED = [
    ("order_status_job", "ORDER_PAYMENT_STATUS_SQL"),
    ("order_deadline_job", "ORDER_DEADLINE_VERDICTS_SQL"),
]


@pytest.mark.parametrize("name,sql_name", KEYED, ids=[k[0] for k in KEYED])
def test_keyed_jobs_converge_to_the_batch_result(spark, name, sql_name):
    from eventide.operators import orders

    base = data_dir("sf0.01")
    sql = getattr(orders, sql_name, None) or getattr(payments, sql_name)
    assert_matches_sql(getattr(jobs, name)(spark, base), sql, base)


def _revisions_grow_to_the_final_count(revisions, final, keys, count):
    """Counts only grow across revisions of a key, and its last revision is the final count."""
    revisions = revisions.sort_values([*keys, "revision"])
    for _, group in revisions.groupby(keys):
        values = group[count].tolist()
        assert values == sorted(values)
        assert group["revision"].is_unique
    last = revisions.groupby(keys, as_index=False).last()[[*keys, count]]
    merged = last.merge(final, on=keys, how="left", suffixes=("", "_final"))
    assert merged[f"{count}_final"].notna().all()
    assert (merged[count] == merged[f"{count}_final"]).all()


def test_visitor_count_revisions_rise_to_the_final_hourly_count(spark, tmp_path):
    from helpers import duckdb_result

    base = data_dir("sf0.01")
    log = str(tmp_path / "logs")
    root = str(tmp_path / "state")
    _copy_ranges(spark, base, log, "user_behavior", 4, [0, 1])
    jobs.visitor_count_revisions(spark, log, root=root)
    _copy_ranges(spark, base, log, "user_behavior", 4, [2, 3])
    revisions = jobs.visitor_count_revisions(spark, log, root=root, seal=True).toPandas()
    final = duckdb_result(jobs.BLOOM_VISITORS_JOB_SQL, base)
    assert revisions["revision"].nunique() > 1
    _revisions_grow_to_the_final_count(revisions, final, ["window_end"], "uv")
    assert_same_rows(revisions, jobs.visitor_count_revisions(spark, base).toPandas())
    assert set(final["window_end"].astype("datetime64[us]")) == set(revisions["window_end"].astype("datetime64[us]"))


def test_hot_url_revisions_are_late_updates_of_closed_windows(spark):
    from helpers import duckdb_result

    base = data_dir("sf0.01")
    revisions = jobs.hot_urls_revisions(spark, base).toPandas()
    final = duckdb_result(jobs.HOT_URL_COUNTS_JOB_SQL, base)
    assert len(revisions) > 0
    for frame in (revisions, final):
        frame["window_end"] = frame["window_end"].astype("datetime64[us]")
    _revisions_grow_to_the_final_count(revisions, final, ["window_end", "url"], "cnt")


def _append(spark, log, table, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{log}/{table}.parquet")


ORDERS = "order_id long, event_type string, tx_id string, ts long, seq long"


def test_order_jobs_count_rows_that_come_days_late_after_a_restart(spark, tmp_path):
    log, day = str(tmp_path / "logs"), 86_400
    first = [(1, "pay", "a", 5 * day, 1), (2, "create", "", 5 * day, 2), (3, "create", "", 5 * day + 7200, 3)]
    late = [(1, "create", "", 3 * day, 4), (2, "pay", "b", 5 * day + 60, 5), (4, "create", "", 5 * day - 7200, 6)]
    status, deadline = str(tmp_path / "status"), str(tmp_path / "deadline")
    _append(spark, log, "order_log", first, ORDERS)
    found = {r.order_id: r.status for r in jobs.order_status_job(spark, log, root=status).collect()}
    assert found == {1: "pay_without_create", 2: "unpaid", 3: "unpaid"}
    found = {r.order_id: r.status for r in jobs.order_deadline_job(spark, log, root=deadline).collect()}
    assert found == {2: "timeout"}  # the deadline of order 3 is still to come
    _append(spark, log, "order_log", late, ORDERS)
    found = {r.order_id: r.status for r in jobs.order_status_job(spark, log, root=status).collect()}
    assert found == {1: "paid_late", 2: "paid", 3: "unpaid", 4: "unpaid"}
    found = {r.order_id: r.status for r in jobs.order_deadline_job(spark, log, root=deadline, seal=True).collect()}
    assert found == {1: "timeout", 2: "paid", 3: "timeout", 4: "timeout"}


def test_an_open_log_takes_later_rows_and_a_closed_one_refuses_them(spark, tmp_path):
    log, root = str(tmp_path / "logs"), str(tmp_path / "state")
    schema = "user_id long, item_id long, category_id int, behavior string, ts long, seq long"
    hour = lambda n: [(1, 1, 1, "pv", n * 3600 + 5, n)]
    _append(spark, log, "user_behavior", hour(1), schema)
    jobs.page_views_job(spark, log, root=root)
    _append(spark, log, "user_behavior", hour(2), schema)
    assert jobs.page_views_job(spark, log, root=root, seal=True).count() == 2
    _append(spark, log, "user_behavior", hour(3), schema)
    with pytest.raises(Exception, match="was closed"):
        jobs.page_views_job(spark, log, root=root)


LINES = "seq long, line string"


def test_revisions_after_a_restart_count_rows_of_both_runs(spark, tmp_path):
    """Made-up requests: one 70 s behind the newest reopens the two windows that ended since."""
    log, root = str(tmp_path / "logs"), str(tmp_path / "state")
    line = lambda m, s, url: f"10.0.0.1 7 - 02/03/2026:10:{m:02}:{s:02} +0000 GET {url}"
    _append(spark, log, "access_log_lines", [(1, line(0, 1, "/a")), (2, line(11, 13, "/b"))], LINES)
    assert jobs.hot_urls_revisions(spark, log, root=root).count() == 0
    _append(spark, log, "access_log_lines", [(3, line(10, 3, "/b")), (4, line(0, 12, "/a"))], LINES)
    found = jobs.hot_urls_revisions(spark, log, root=root, seal=True).collect()
    assert {(r.window_end.strftime("%M:%S"), r.url, r.cnt) for r in found} == {("10:05", "/b", 1), ("10:10", "/b", 1)} | {
        (f"{m:02}:{s:02}", "/a", n) for m, s, n in LATE_A
    }
    assert not (tmp_path / "state/checkpoints/revisions/state").exists()


# The late request for /a at 10:00:12 still enters windows that end after 09:13; those up to 10:10 had closed.
LATE_A = [(9, 15 + 5 * i, 2) for i in range(9)] + [(10, 0, 2), (10, 5, 1), (10, 10, 1)]


def test_only_logins_near_the_watermark_wait_for_the_next_batch(spark, tmp_path):
    log, root = str(tmp_path / "logs"), str(tmp_path / "state")
    _append(spark, log, "login_log", [(i, "1.1.1.1", "fail", i, i) for i in range(100)], "user_id long, ip string, event_type string, ts long, seq long")
    jobs.login_fail_pattern_job(spark, log, root=root)
    assert sorted(r.ts.timestamp() for r in spark.read.parquet(f"{root}/tables/waiting/batch=0").collect()) == list(range(93, 100))


def test_only_open_orders_wait_for_the_next_batch(spark, tmp_path):
    log, root = str(tmp_path / "logs"), str(tmp_path / "state")
    _append(spark, log, "order_log", [(i, "create", "", 60 * i, i) for i in range(100)], ORDERS)
    assert jobs.order_timeout_job(spark, log, root=root).count() == 85
    assert spark.read.parquet(f"{root}/tables/waiting/batch=0").count() == 15
