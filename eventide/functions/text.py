"""Text helpers: white space, blanks and printed times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding white space when fields are trimmed:
# space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def strip_ws(col: Column | str) -> Column:
    """Remove surrounding white space, not only spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_blank(col: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (strip_ws(c) == F.lit(""))


def format_utc(ts: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A timestamp printed as UTC wall-clock time, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), pattern)
