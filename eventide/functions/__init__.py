"""Column expressions shared by the operators; all run inside the JVM."""

from eventide.functions.bitmap import visitor_offset
from eventide.functions.text import strip_ws, is_blank, format_utc
from eventide.functions.time import duration_micros, shift, utc_day, micros

__all__ = [
    "visitor_offset",
    "strip_ws",
    "is_blank",
    "format_utc",
    "duration_micros",
    "shift",
    "utc_day",
    "micros",
]
