"""The seven append-only logs the jobs read, and how to load them.

Every table carries ``seq``, its arrival number: sorted by ``seq`` the rows are
in arrival order. Event time ``ts`` is epoch seconds, epoch milliseconds in
``app_marketing``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

USER_BEHAVIOR = "user_behavior"
ACCESS_LOG_LINES = "access_log_lines"
APP_MARKETING = "app_marketing"
AD_CLICK_LOG = "ad_click_log"
LOGIN_LOG = "login_log"
ORDER_LOG = "order_log"
RECEIPT_LOG = "receipt_log"

# Columns of each raw table, in file order.
RAW_COLUMNS = {
    USER_BEHAVIOR: ["user_id", "item_id", "category_id", "behavior", "ts", "seq"],
    ACCESS_LOG_LINES: ["seq", "line"],
    APP_MARKETING: ["user_id", "behavior", "channel", "ts", "seq"],
    AD_CLICK_LOG: ["user_id", "ad_id", "province", "city", "ts", "seq"],
    LOGIN_LOG: ["user_id", "ip", "event_type", "ts", "seq"],
    ORDER_LOG: ["order_id", "event_type", "tx_id", "ts", "seq"],
    RECEIPT_LOG: ["tx_id", "pay_channel", "ts", "seq"],
}

# Tables whose ts is in epoch milliseconds; the rest use epoch seconds.
MILLISECOND_TABLES = {APP_MARKETING}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table as stored: ``ts`` is a long."""
    return spark.read.parquet(table_path(base, name))


def with_event_time(df: DataFrame, millis: bool = False, column: str = "ts") -> DataFrame:
    """Turn an epoch ``ts`` long into a UTC ``timestamp`` column of the same name."""
    conv = F.timestamp_millis if millis else F.timestamp_seconds
    return df.withColumn(column, conv(F.col(column)))


def read_events(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table with ``ts`` as an event-time timestamp."""
    if name == ACCESS_LOG_LINES:
        return read_raw(spark, base, name)
    return with_event_time(read_raw(spark, base, name), millis=name in MILLISECOND_TABLES)
