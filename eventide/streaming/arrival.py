"""The arrival stage: stamp each row with the watermark it meets on arrival.

Spark advances a stream's watermark once per micro-batch. The jobs here
define lateness per row instead: the watermark at a row is the greatest
event time among rows that arrived before it (smaller ``seq``), minus the
allowed delay. The arrival stage computes that exactly. For each micro-batch
it takes the greatest event time of all earlier batches (kept in a small
marks table) and a running maximum over the batch in ``seq`` order, bucketed
so no task scans more than a bucket. Stamped rows go to an intermediate table,
one folder per batch, written once: a replayed batch finds its folder and
skips it. Downstream stages read that table as a stream, filter on the
stamped watermark and let Spark keep the window and key state.

When a log is complete, ``seal`` closes it with one end-of-input row far in the
future; rows that arrive afterwards raise an error. It moves every downstream watermark past all windows and
timers, so the last windows close as they would at the end of a file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.scans import prefix_aggregate

# Event time of the end-of-input row: 2100-01-01 00:00:00 UTC, in microseconds.
END_OF_INPUT_US = 4_102_444_800_000_000
SEALED_BATCH = 2_147_483_647


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> set[str]:
    """Names of the entries of a folder; none if it doesn't exist."""
    fs, hpath = _fs(spark, path)
    return {s.getPath().getName() for s in fs.listStatus(hpath)} if fs.exists(hpath) else set()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the streaming file source accepts: a single file becomes a one-name glob."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` unless a complete earlier attempt is already there."""
    if path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        return
    df.write.mode("overwrite").parquet(path)


def stamp_watermark(batch: DataFrame, carried_us: int | None, delay_us: int, event_us: Column) -> DataFrame:
    """Add ``event_us`` and ``wm_us``: greatest earlier event time minus ``delay_us``.

    ``carried_us`` is the greatest event time of all earlier batches. ``wm_us``
    is null for the very first row of a log.
    """
    rows = batch.withColumn("event_us", event_us)
    scanned = prefix_aggregate(rows, [], ["seq"], {"_earlier": ("max", F.col("event_us"))})
    carried = F.lit(carried_us).cast("long")
    return scanned.withColumn(
        "wm_us", F.greatest(carried, F.col("_earlier")) - F.lit(delay_us)
    ).drop("_earlier")


class ArrivalStage:
    """Run the arrival stage of one job over a streaming source.

    ``prepare`` turns each raw micro-batch into the rows to stamp (parsing,
    say) and may route rejected rows elsewhere; it gets the batch id.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        event_us: Column,
        delay_us: int = 0,
        prepare: Callable[[DataFrame, int], DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.event_us = event_us
        self.delay_us = delay_us
        self.prepare = prepare
        self.stamped = f"{root}/stamped"
        self.marks = f"{root}/marks"

    def _carried(self, batch_id: int) -> int | None:
        if not path_exists(self.spark, self.marks):
            return None
        row = (
            self.spark.read.parquet(self.marks)
            .filter(F.col("batch") < batch_id)
            .agg(F.max("max_us").alias("m"))
            .first()
        )
        return None if row is None or row["m"] is None else int(row["m"])

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        target = f"{self.stamped}/batch={batch_id}"
        if path_exists(self.spark, f"{target}/_SUCCESS"):
            return
        if path_exists(self.spark, f"{self.stamped}/batch={SEALED_BATCH}/_SUCCESS") and not batch.isEmpty():
            raise RuntimeError(f"rows arrived after the log of {self.root} was closed")
        rows = (self.prepare(batch, batch_id) if self.prepare else batch).persist()
        carried = self._carried(batch_id)
        stamped = stamp_watermark(rows, carried, self.delay_us, self.event_us).withColumn(
            "end_of_input", F.lit(False)
        )
        stamped = stamped.persist()
        top = stamped.agg(F.max("event_us").alias("m")).first()["m"]
        mark = max(v for v in (carried, top, -(1 << 62)) if v is not None)
        self.spark.createDataFrame([(mark,)], "max_us long").write.mode("overwrite").parquet(
            f"{self.marks}/batch={batch_id}"
        )
        stamped.write.mode("overwrite").parquet(target)
        stamped.unpersist()
        rows.unpersist()

    def run(self, source: DataFrame, checkpoint: str | None = None, available_now: bool = True):
        writer = source.writeStream.foreachBatch(self._process).option(
            "checkpointLocation", checkpoint or f"{self.root}/checkpoints/arrival"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def seal(self, template: DataFrame) -> None:
        """Append the end-of-input row; ``template`` gives the stamped schema."""
        target = f"{self.stamped}/batch={SEALED_BATCH}"
        if path_exists(self.spark, f"{target}/_SUCCESS"):
            return
        cols = []
        for field in template.schema.fields:
            if field.name in ("batch",):
                continue
            if field.name == "event_us":
                cols.append(F.lit(END_OF_INPUT_US).alias("event_us"))
            elif field.name == "wm_us":
                cols.append(F.lit(None).cast("long").alias("wm_us"))
            elif field.name == "end_of_input":
                cols.append(F.lit(True).alias("end_of_input"))
            elif field.name == "ts":
                cols.append(F.timestamp_micros(F.lit(END_OF_INPUT_US)).cast(field.dataType).alias("ts"))
            else:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        self.spark.range(1).select(*cols).write.mode("overwrite").parquet(target)

    def schema(self):
        return self.spark.read.parquet(self.stamped).schema

    def stream(self) -> DataFrame:
        """The stamped rows as a stream, batches in arrival order."""
        return self.spark.readStream.schema(self.schema()).parquet(self.stamped)

    def table(self) -> DataFrame:
        return self.spark.read.parquet(self.stamped)
