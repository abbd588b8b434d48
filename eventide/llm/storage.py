"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.session import new_run_dir
from eventide.tables import table_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: later steps read the files instead of computing ``df``
    again, also after an executor is lost.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Texts are long: this many rows make an Arrow batch of several megabytes.
ROWS_PER_BATCH = "2000"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table of texts; the session then hands texts to Python in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return spark.read.parquet(table_path(base, name))


def bucketed(df: DataFrame, key: str, name: str) -> DataFrame:
    """Write ``df`` in buckets of ``key``, so that joins on it don't shuffle it again."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = path.rsplit("/", 1)[1].replace("-", "_")
    df.repartition(n, key).write.bucketBy(n, key).sortBy(key).option("compression", "zstd").option("path", path).saveAsTable(table)
    return spark.table(table)
