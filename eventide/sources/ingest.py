"""Storing parsed log lines: typed rows in one table, lines that failed in another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.sources.sinks import route_outputs


def store_parsed(parsed: DataFrame, columns: Sequence[str], path: str) -> tuple[DataFrame, DataFrame]:
    """Write lines parsed by this package's parsers to ``path`` and read both tables back.

    Good lines become rows of ``columns``, which must include ``seq``, below
    ``path/kind=typed``; bad ones keep ``seq`` and their exact text below
    ``path/kind=quarantine``. Lines are parsed and written once for both. Every
    line is in just one of the tables. Returns typed rows and bad lines.
    """
    good = F.col("ok")
    typed = [F.when(good, F.col(c)).alias(c) if c != "seq" else F.col(c) for c in columns]
    rows = parsed.select(
        *typed, F.when(~good, F.col("line")).alias("line"), F.when(good, "typed").otherwise("quarantine").alias("kind")
    )
    route_outputs(rows, "kind", path)
    stored = parsed.sparkSession.read.schema(rows.schema).parquet(path)
    return stored.filter("kind = 'typed'").select(*columns), stored.filter("kind = 'quarantine'").select("seq", "line")
