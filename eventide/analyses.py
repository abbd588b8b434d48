"""Ready-to-run batch analyses over a folder of log tables.

Each function takes a session and the folder holding the tables
(``user_behavior.parquet`` and so on) and returns the result as a DataFrame.
Some run small jobs first, to size the stretches that ordered scans work on. The live forms of these analyses are in
:mod:`eventide.streaming.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import tables as T
from eventide.operators import logins, marketing, orders, payments, shop, traffic
from eventide.sources import access_log
from eventide.sources.ingest import store_parsed
from eventide.sources.sinks import write_results
from eventide.session import ensure_utc, new_run_dir


def _events(spark: SparkSession, base: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return T.read_events(spark, base, name)


# --- shop traffic -----------------------------------------------------------

def item_view_counts(spark: SparkSession, base: str) -> DataFrame:
    return traffic.item_view_counts(_events(spark, base, T.USER_BEHAVIOR))


def hot_items(spark: SparkSession, base: str) -> DataFrame:
    return traffic.hot_items(_events(spark, base, T.USER_BEHAVIOR))


def hot_items_report(spark: SparkSession, base: str) -> DataFrame:
    return traffic.hot_items_report(_events(spark, base, T.USER_BEHAVIOR))


def page_views(spark: SparkSession, base: str) -> DataFrame:
    return traffic.page_views(_events(spark, base, T.USER_BEHAVIOR))


def unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    return traffic.unique_visitors(_events(spark, base, T.USER_BEHAVIOR))


def unique_visitors_sketch(spark: SparkSession, base: str) -> DataFrame:
    return traffic.unique_visitors_sketch(_events(spark, base, T.USER_BEHAVIOR))


def unique_visitors_bloom(spark: SparkSession, base: str) -> DataFrame:
    return traffic.unique_visitors_bloom(_events(spark, base, T.USER_BEHAVIOR))


def running_unique_visitors(spark: SparkSession, base: str) -> DataFrame:
    return traffic.running_unique_visitors(_events(spark, base, T.USER_BEHAVIOR))


def visitor_bitmap_offsets(spark: SparkSession, base: str) -> DataFrame:
    return traffic.visitor_bitmap_offsets(_events(spark, base, T.USER_BEHAVIOR))


def traffic_hourly(spark: SparkSession, base: str) -> DataFrame:
    return traffic.traffic_hourly(_events(spark, base, T.USER_BEHAVIOR))


# --- web access log ----------------------------------------------------------

def _requests(spark: SparkSession, base: str) -> DataFrame:
    return access_log.ingest_access_log(T.read_raw(spark, base, T.ACCESS_LOG_LINES))


def ingest_access_log(spark: SparkSession, base: str) -> DataFrame:
    """Typed requests, stored below ``spark.checkpoint.dir`` beside a quarantine table of the lines that failed."""
    ensure_utc(spark)
    parsed = access_log.parse_access_log(T.read_raw(spark, base, T.ACCESS_LOG_LINES))
    return store_parsed(parsed, access_log.REQUEST_COLUMNS, new_run_dir(spark, "access_log"))[0]


def access_log_rejects(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return access_log.access_log_rejects(T.read_raw(spark, base, T.ACCESS_LOG_LINES))


def url_view_counts(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return traffic.url_view_counts(_requests(spark, base))


def hot_urls(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return traffic.hot_urls(_requests(spark, base))


def hot_urls_report(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return traffic.hot_urls_report(_requests(spark, base))


# --- app marketing and ads ---------------------------------------------------

def marketing_by_channel(spark: SparkSession, base: str) -> DataFrame:
    return marketing.marketing_by_channel(_events(spark, base, T.APP_MARKETING))


def marketing_total(spark: SparkSession, base: str) -> DataFrame:
    return marketing.marketing_total(_events(spark, base, T.APP_MARKETING))


def _clicks_with_time(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    raw = T.read_raw(spark, base, T.AD_CLICK_LOG)
    return raw.withColumn("_event_time", F.timestamp_seconds("ts"))


def cap_ad_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Passed clicks with every column as stored (``ts`` stays epoch seconds)."""
    return marketing.cap_ad_clicks(_clicks_with_time(spark, base), time_col="_event_time").drop("_event_time")


def blacklist_warnings(spark: SparkSession, base: str) -> DataFrame:
    return marketing.blacklist_warnings(_events(spark, base, T.AD_CLICK_LOG))


def ad_clicks_by_province(spark: SparkSession, base: str) -> DataFrame:
    return marketing.ad_clicks_by_province(_events(spark, base, T.AD_CLICK_LOG))


def ad_cap_by_province_day(spark: SparkSession, base: str) -> DataFrame:
    return marketing.ad_cap_by_province_day(_events(spark, base, T.AD_CLICK_LOG))


# --- logins ------------------------------------------------------------------

def login_fail_alerts(spark: SparkSession, base: str) -> DataFrame:
    return logins.login_fail_alerts(_events(spark, base, T.LOGIN_LOG))


def login_fail_pattern(spark: SparkSession, base: str) -> DataFrame:
    return logins.login_fail_pattern(_events(spark, base, T.LOGIN_LOG))


def login_fail_bursts(spark: SparkSession, base: str) -> DataFrame:
    return logins.login_fail_bursts(_events(spark, base, T.LOGIN_LOG))


# --- orders and payments -------------------------------------------------------

def order_timeouts(spark: SparkSession, base: str) -> DataFrame:
    return orders.order_timeouts(_events(spark, base, T.ORDER_LOG))


def order_payment_status(spark: SparkSession, base: str) -> DataFrame:
    return orders.order_payment_status(_events(spark, base, T.ORDER_LOG))


def order_deadline_verdicts(spark: SparkSession, base: str) -> DataFrame:
    return orders.order_deadline_verdicts(_events(spark, base, T.ORDER_LOG))


def _order_and_receipts(spark: SparkSession, base: str):
    return _events(spark, base, T.ORDER_LOG), _events(spark, base, T.RECEIPT_LOG)


def match_payments(spark: SparkSession, base: str) -> DataFrame:
    return payments.match_payments(*_order_and_receipts(spark, base))


def reconcile_payments(spark: SparkSession, base: str) -> DataFrame:
    return payments.reconcile_payments(*_order_and_receipts(spark, base))


def unmatched_payments(spark: SparkSession, base: str) -> DataFrame:
    return payments.unmatched_payments(*_order_and_receipts(spark, base))


def unmatched_receipts(spark: SparkSession, base: str) -> DataFrame:
    return payments.unmatched_receipts(*_order_and_receipts(spark, base))


def order_settlement(spark: SparkSession, base: str) -> DataFrame:
    return payments.order_settlement(*_order_and_receipts(spark, base))


# --- daily reports, each written to a table below spark.checkpoint.dir -----------

def _written(report: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(report.sparkSession, name)
    write_results(report, path)
    return report.sparkSession.read.schema(report.schema).parquet(path)


def shopper_visits(spark: SparkSession, base: str) -> DataFrame:
    return _written(shop.shopper_visits(_events(spark, base, T.USER_BEHAVIOR)), "shopper_visits")


def item_conversion(spark: SparkSession, base: str) -> DataFrame:
    return _written(shop.item_conversion(_events(spark, base, T.USER_BEHAVIOR)), "item_conversion")


def repeat_buyers(spark: SparkSession, base: str) -> DataFrame:
    return _written(shop.repeat_buyers(_events(spark, base, T.USER_BEHAVIOR)), "repeat_buyers")


def promotion_funnel(spark: SparkSession, base: str) -> DataFrame:
    return _written(shop.promotion_funnel(_events(spark, base, T.APP_MARKETING)), "promotion_funnel")


def double_payments(spark: SparkSession, base: str) -> DataFrame:
    return _written(shop.double_payments(*_order_and_receipts(spark, base)), "double_payments")
