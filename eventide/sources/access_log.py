"""Web server access log lines to typed requests.

A line is ``ip user - dd/MM/yyyy:HH:mm:ss zone method url``. It is split at
each single space; fields 0 (ip), 1 (user), 3 (time), 5 (method) and 6 (url)
are kept, each trimmed of surrounding white space; the zone and any further
fields are ignored. A line is bad when it has fewer than 7 fields, a kept
field is empty after trimming, or the time is not a real calendar time in
that exact form. Good lines become typed rows, bad lines go to quarantine
with their text untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import strip_ws

TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"
TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"

# zero-based field positions of the kept fields
FIELDS = {"ip": 0, "user_id": 1, "time": 3, "method": 5, "url": 6}

REQUEST_COLUMNS = ["seq", "ip", "user_id", "ts", "method", "url"]


def parse_access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every input column plus the parsed fields and ``ok``, true for a good line.

    Works on tables and streams alike; the time is read in the session time
    zone, which the library pins to UTC.
    """
    parts = F.split(F.col(line_col), " ", -1)
    field = {name: strip_ws(F.try_element_at(parts, F.lit(pos + 1))) for name, pos in FIELDS.items()}
    ts = F.try_to_timestamp(field["time"], F.lit(TIME_FORMAT))
    nonempty = [F.coalesce(c != F.lit(""), F.lit(False)) for c in field.values()]
    ok = (F.size(parts) >= 7) & F.coalesce(field["time"].rlike(TIME_SHAPE), F.lit(False)) & ts.isNotNull()
    for cond in nonempty:
        ok = ok & cond
    return lines.select(
        "*",
        field["ip"].alias("ip"),
        field["user_id"].alias("user_id"),
        ts.alias("ts"),
        field["method"].alias("method"),
        field["url"].alias("url"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )


def requests(parsed: DataFrame) -> DataFrame:
    """Good lines as typed requests: ``seq, ip, user_id, ts, method, url``."""
    return parsed.filter(F.col("ok")).select(*REQUEST_COLUMNS)


def rejects(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    """Bad lines with their arrival number and exact text: ``seq, line``."""
    return parsed.filter(~F.col("ok")).select("seq", F.col(line_col).alias("line"))


def ingest_access_log(lines: DataFrame) -> DataFrame:
    return requests(parse_access_log(lines))


def access_log_rejects(lines: DataFrame) -> DataFrame:
    return rejects(parse_access_log(lines))


INGEST_ACCESS_LOG_SQL = r"""
WITH p AS (
  SELECT seq, line, string_split(line, ' ') AS f FROM access_log_lines
), t AS (
  SELECT seq, line, len(f) AS n,
         trim(f[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS ip,
         trim(f[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS user_id,
         trim(f[4], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS tm,
         trim(f[6], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS method,
         trim(f[7], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS url
  FROM p
), v AS (
  SELECT *, CASE WHEN regexp_full_match(tm, '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(tm, '%d/%m/%Y:%H:%M:%S') END AS ts
  FROM t
)
SELECT seq, ip, user_id, ts, method, url FROM v
WHERE n >= 7 AND ip <> '' AND user_id <> '' AND tm <> '' AND method <> '' AND url <> '' AND ts IS NOT NULL
"""

ACCESS_LOG_REJECTS_SQL = f"""
SELECT seq, line FROM access_log_lines
WHERE seq NOT IN (SELECT seq FROM ({INGEST_ACCESS_LOG_SQL}))
"""

URL_VIEW_COUNTS_SQL = f"""
SELECT make_timestamp((floor(epoch(ts) / 5)::BIGINT + k + 1 - 120) * 5000000) AS window_start,
       make_timestamp((floor(epoch(ts) / 5)::BIGINT + k + 1) * 5000000) AS window_end, url, count(*) AS cnt
FROM ({INGEST_ACCESS_LOG_SQL}), range(120) AS r(k) GROUP BY ALL
"""

HOT_URLS_SQL = f"""
SELECT window_end, rank::INTEGER AS rank, url, cnt FROM (
  SELECT window_end, url, cnt, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rank
  FROM ({URL_VIEW_COUNTS_SQL})
) WHERE rank <= 5
"""

HOT_URLS_REPORT_SQL = f"""
SELECT window_end,
       'window end: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('No' || rank || ': url=' || url || ' count=' || cnt, chr(10) ORDER BY rank) AS report
FROM ({HOT_URLS_SQL})
GROUP BY window_end
"""
