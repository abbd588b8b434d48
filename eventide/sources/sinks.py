"""Writing results: plain tables, routed main and side outputs, keyed upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_results(df: DataFrame, path: str | None = None, label: str | None = None, mode: str = "append",
                  trigger: dict | None = None):
    """Write a result table, optionally tagged with a ``label`` column.

    Without a path the rows are shown on the console (batch) or streamed to it.
    A stream keeps its checkpoint below ``path``, so that writing to the same
    path again goes on where it stopped and no row is written twice; ``trigger``
    takes the options of ``DataStreamWriter.trigger``. Returns the streaming
    query for streams, else None.
    """
    out = df.withColumn("label", F.lit(label)) if label is not None else df
    if out.isStreaming:
        writer = out.writeStream.outputMode(mode).trigger(**(trigger or {"processingTime": "0 seconds"}))
        if path is None:
            return writer.format("console").start()
        return writer.format("parquet").option("path", path).option("checkpointLocation", f"{path}/_checkpoint").start()
    if path is None:
        out.show(truncate=False)
        return None
    out.write.mode(mode).parquet(path)
    return None


def route_outputs(df: DataFrame, by: str, path: str, mode: str = "append") -> None:
    """Send each value of ``by`` (main output, side outputs) to its own folder.

    One writer partitions by the routing column, so the input is computed once
    however many outputs it feeds: ``path/<by>=<value>/``.
    """
    df.write.mode(mode).partitionBy(by).parquet(path)
