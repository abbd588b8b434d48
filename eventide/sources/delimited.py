"""Comma-separated log lines to typed rows.

Each record type is a fixed list of fields. A line must have exactly that
many fields; every field is trimmed of surrounding white space; numeric
fields must be whole numbers that fit their type, and ``ts`` is whole epoch
seconds. Lines that fail are bad: they give no typed row and are set aside.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import strip_ws

WHOLE_NUMBER = r"^[+-]?[0-9]+$"

# Record layouts, fields in line order: (name, type), type "text" or a Spark
# integral type; "ts" is epoch seconds and becomes a timestamp.
USER_BEHAVIOR = [("user_id", "long"), ("item_id", "long"), ("category_id", "int"), ("behavior", "text"), ("ts", "ts")]
AD_CLICKS = [("user_id", "long"), ("ad_id", "long"), ("province", "text"), ("city", "text"), ("ts", "ts")]
LOGINS = [("user_id", "long"), ("ip", "text"), ("event_type", "text"), ("ts", "ts")]
ORDERS = [("order_id", "long"), ("event_type", "text"), ("tx_id", "text"), ("ts", "ts")]
RECEIPTS = [("tx_id", "text"), ("pay_channel", "text"), ("ts", "ts")]


def _typed(raw: Column, kind: str) -> tuple[Column, Column]:
    """The typed value and whether it is valid."""
    if kind == "text":
        return raw, raw.isNotNull()
    target = "long" if kind == "ts" else kind
    value = raw.try_cast(target)
    valid = F.coalesce(raw.rlike(WHOLE_NUMBER), F.lit(False)) & value.isNotNull()
    if kind == "ts":
        value = F.timestamp_seconds(value)
    return value, valid


def parse_delimited(
    lines: DataFrame,
    layout: Sequence[tuple[str, str]],
    *,
    sep: str = ",",
    line_col: str = "line",
    null_if_empty: Sequence[str] = (),
) -> DataFrame:
    """Every input column plus one typed column per field and ``ok``."""
    parts = F.split(F.col(line_col), sep, -1)
    ok = F.size(parts) == F.lit(len(layout))
    typed = []
    for pos, (name, kind) in enumerate(layout):
        raw = strip_ws(F.try_element_at(parts, F.lit(pos + 1)))
        value, valid = _typed(raw, kind)
        if name in null_if_empty:
            value = F.when(value != F.lit(""), value)
        typed.append(value.alias(name))
        ok = ok & valid
    return lines.select("*", *typed, F.coalesce(ok, F.lit(False)).alias("ok"))


def good_rows(parsed: DataFrame, layout: Sequence[tuple[str, str]]) -> DataFrame:
    return parsed.filter(F.col("ok")).select(*[name for name, _ in layout], "seq")


def bad_lines(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    return parsed.filter(~F.col("ok")).select("seq", F.col(line_col).alias("line"))


def ingest_user_behavior(lines: DataFrame) -> DataFrame:
    """``user_id, item_id, category_id, behavior, ts, seq`` from behaviour lines."""
    return good_rows(parse_delimited(lines, USER_BEHAVIOR), USER_BEHAVIOR)


def ingest_ad_clicks(lines: DataFrame) -> DataFrame:
    """``user_id, ad_id, province, city, ts, seq``; an empty city stays empty."""
    return good_rows(parse_delimited(lines, AD_CLICKS), AD_CLICKS)


def ingest_logins(lines: DataFrame) -> DataFrame:
    """``user_id, ip, event_type, ts, seq`` from login lines."""
    return good_rows(parse_delimited(lines, LOGINS), LOGINS)


def ingest_orders(lines: DataFrame) -> DataFrame:
    """``order_id, event_type, tx_id, ts, seq``; a blank transaction id becomes null."""
    return good_rows(parse_delimited(lines, ORDERS, null_if_empty=["tx_id"]), ORDERS)


def ingest_receipts(lines: DataFrame) -> DataFrame:
    """``tx_id, pay_channel, ts, seq`` from receipt lines."""
    return good_rows(parse_delimited(lines, RECEIPTS), RECEIPTS)
