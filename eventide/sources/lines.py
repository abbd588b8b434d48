"""Reading text logs line by line, and numbering their lines in arrival order.

Only a line feed ends a line; white space, tabs and carriage returns stay part
of it. A log is a folder of files that arrive one after another: files are
ordered by modification time, then path, and lines as they stand in their file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, streaming: bool = False, **options: str) -> DataFrame:
    """A text log, as table or stream: ``line`` and the piece of a file (``modified``, ``file``, ``block``) it stands in."""
    reader = spark.readStream if streaming else spark.read
    meta = F.col("_metadata")
    return reader.options(lineSep="\n", **options).text(path).select(
        F.col("value").alias("line"), meta["file_modification_time"].alias("modified"), meta["file_path"].alias("file"),
        meta["file_block_start"].alias("block"),
    )


def number_lines(lines: DataFrame, before: int = 0) -> tuple[DataFrame, DataFrame]:
    """Number the rows of ``read_lines`` from ``before`` + 1 on: ``arrival, line``.

    Also returns the pieces read, with the numbers of their first and last
    line. Lines are not sorted: each task reads pieces from start to end, so a
    line's place in its piece and the number of lines in earlier pieces give its
    number. A piece is a file, or 128 MB of a longer one, and every task gets the
    list of pieces; for more than some million files, number them in turns.
    """
    piece = ["modified", "file", "block"]
    placed = lines.withColumn("_place", F.monotonically_increasing_id())
    counted = placed.groupBy(*piece).agg(F.count(F.lit(1)).alias("lines"), F.min("_place").alias("_from"))
    earlier = F.sum("lines").over(Window.orderBy(*piece).rowsBetween(Window.unboundedPreceding, -1))
    first = F.coalesce(earlier, F.lit(0)) + F.lit(before + 1)
    pieces = counted.withColumn("first", first).withColumn("last", F.col("first") + F.col("lines") - 1)
    numbered = placed.join(F.broadcast(pieces.drop("lines", "last")), piece)
    return (
        numbered.select((F.col("first") + F.col("_place") - F.col("_from")).alias("arrival"), "line"),
        pieces.select(*piece, "first", "last"),
    )
