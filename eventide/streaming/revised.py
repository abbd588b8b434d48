"""Published results that late rows can still change.

A job cuts event time into parts (hours, days). ``TimeLog`` keeps every input
row under its part; ``PartTable`` keeps the results of each part. When a
micro-batch brings rows, however late, the job computes the parts they touch
again with its batch operator and replaces them. All replaced parts of a
micro-batch become visible in one step, when the new list of parts is written,
so readers never see half of a change, and a micro-batch that is run again
after a failure changes nothing.

Folders of replaced parts stay until the operator of the job removes them; the
newest list names those in use.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.functions.time import micros
from eventide.plans.scans import floor_div
from eventide.streaming.arrival import child_names, path_exists

# Rows without an event time have a part of their own, far from all others.
TIMELESS = -(1 << 40)


def part_of(ts: Column | str, unit_us: int, shift_us: int = 0) -> Column:
    """Number of the stretch of ``unit_us`` that a timestamp, moved by ``shift_us``, lies in."""
    return F.coalesce(floor_div(micros(ts) + F.lit(shift_us), unit_us), F.lit(TIMELESS))


class TimeLog:
    """Input rows, each under its part of event time."""

    def __init__(self, spark: SparkSession, path: str, schema: str, unit_us: int):
        self.spark, self.path, self.unit_us = spark, path, unit_us
        self.schema = StructType.fromDDL(schema)

    def add(self, rows: DataFrame, batch_id: int, reach_us: Iterable[int] = (0,)) -> list[int]:
        """Store a micro-batch; running it again replaces its own files only.

        Returns the parts in which its rows lie when moved by each of
        ``reach_us``: one number for each stretch of time the batch touches.
        """
        rows = rows.select(*self.schema.names, part_of("ts", self.unit_us).alias("part")).withColumn("batch", F.lit(batch_id).cast("long"))
        (rows.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("part", "batch").parquet(self.path))
        near = F.explode(F.array(*[part_of("ts", self.unit_us, us) for us in reach_us]))
        return sorted(r[0] for r in rows.select(near).distinct().collect())

    def read(self, parts: Iterable[int]) -> DataFrame:
        """The rows of ``parts``, with their ``part`` and ``batch``; nothing else is read."""
        full = StructType([*self.schema.fields]).add("part", "long").add("batch", "long")
        paths = [f"{self.path}/part={p}" for p in sorted(set(parts) & self.parts())]
        if not paths:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).option("basePath", self.path).parquet(*paths)

    def parts(self) -> set[int]:
        """Parts that hold rows."""
        return {int(name.split("=")[1]) for name in child_names(self.spark, self.path) if name.startswith("part=")}

    def newest(self) -> int | None:
        """The greatest event time of all rows, in microseconds; reads the last part only."""
        last = max(self.parts(), default=None)
        return None if last is None else self.read([last]).agg(F.max(micros("ts"))).first()[0]


class PartTable:
    """Results by part. ``put`` computes parts anew, ``commit`` publishes them together.

    ``note`` is an aggregate kept for each part in the list of parts, so that
    jobs can look it up without reading results. A micro-batch starts from the
    newest list ``before`` its own, also when it runs again.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, by: Iterable[str] = (), note: Column | None = None,
                 before: int | None = None):
        self.spark, self.path, self.by = spark, path, list(by)
        self.schema = StructType.fromDDL(schema)
        self.note = F.lit(None).cast("long") if note is None else note
        versions = {int(name.split("=")[1]) for name in child_names(spark, f"{path}/lists")}
        versions = sorted((v for v in versions if before is None or v < before), reverse=True)
        self.version = next((v for v in versions if path_exists(spark, f"{path}/lists/version={v}/_SUCCESS")), -1)
        #: part: (folder, digest of its rows, note)
        self.parts: dict[int, tuple[str, int, int | None]] = {}
        if self.version >= 0:
            rows = spark.read.parquet(f"{path}/lists/version={self.version}").collect()
            self.parts = {r["part"]: (r["folder"], r["digest"], r["note"]) for r in rows}

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        """The rows of ``parts`` (of all, if None) with their ``part``."""
        wanted = self.parts if parts is None else set(parts) & set(self.parts)
        full = StructType([*self.schema.fields]).add("part", "long").add("batch", "string")
        paths = [f"{self.path}/{self.parts[p][0]}" for p in sorted(wanted)]
        if not paths:
            return self.spark.createDataFrame([], full).drop("batch")
        return self.spark.read.schema(full).option("basePath", f"{self.path}/rows").parquet(*paths).drop("batch")

    def put(self, rows: DataFrame, parts: Iterable[int], tag: str) -> list[int]:
        """Take ``rows`` (with their ``part``) for the whole content of ``parts``; returns the parts that changed.

        ``tag`` names the micro-batch and step, and is the same if it runs again.
        """
        target = f"{self.path}/rows/batch={tag}"
        names = self.schema.names
        rows.select(*names, "part").hint("rebalance", "part").write.mode("overwrite").partitionBy("part", *self.by).parquet(target)
        found = {}
        if any(name.startswith("part=") for name in child_names(self.spark, target)):
            written = self.spark.read.schema(StructType([*self.schema.fields]).add("part", "long")).parquet(target)
            digest = F.sum(F.pmod(F.xxhash64(*names), F.lit(1 << 31))).alias("digest")
            found = {r["part"]: r for r in written.groupBy("part").agg(digest, self.note.alias("note")).collect()}
        changed = []
        for part in parts:
            old, new = self.parts.get(part), found.get(part)
            if (old and old[1]) == (new and new["digest"]):
                continue
            changed.append(part)
            self.parts.pop(part, None)
            if new is not None:
                self.parts[part] = (f"rows/batch={tag}/part={part}", new["digest"], new["note"])
        return changed

    def commit(self, batch_id: int) -> None:
        """Publish everything put since the last commit."""
        listed = [(part, *entry) for part, entry in sorted(self.parts.items())]
        frame = self.spark.createDataFrame(listed, "part long, folder string, digest long, note long")
        frame.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/lists/version={batch_id}")
        self.version = batch_id
