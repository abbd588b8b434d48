"""Ordered scans (running aggregates, previous row) that survive hot keys.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key into
one task, and a scan over the whole table (no key) puts the table into one
task. Both break when one key holds a large share of the rows. Here the order
range is cut into buckets; each (key, bucket) is scanned on its own and
receives a carry: the aggregate of all earlier buckets of its key, computed
from a small per-bucket summary. The result equals the plain window for any
associative aggregate (``max``, ``min``, ``sum``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows a single bucket is planned to hold; a task scans about this many.
ROWS_PER_BUCKET = 1 << 20
# Quantiles that bound the buckets.
STRIPS = 32

_AGG = {"max": F.max, "min": F.min, "sum": F.sum}


def floor_div(col: Column, n: int) -> Column:
    """Integer floor division by a positive constant, exact for negative values."""
    return ((col - F.pmod(col, F.lit(n))) / F.lit(n)).cast("long")


def _combine(how: str, carry: Column, inner: Column) -> Column:
    if how == "max":
        return F.greatest(carry, inner)
    if how == "min":
        return F.least(carry, inner)
    return F.coalesce(carry, F.lit(0)) + F.coalesce(inner, F.lit(0))


def bucket_of(df: DataFrame, column: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> Column:
    """A bucket number that rises with ``column`` and holds about ``rows_per_bucket`` rows.

    Runs a small aggregate job over the column (its count and, if there is more
    than one bucket, its approximate quantiles), so pass the result on where
    several scans share an order. The quantiles cut the column into strips of
    equal row numbers, and each strip is cut into buckets of equal width: a few
    stray values far away don't stretch the buckets of the others. Timestamps
    are bucketed by their microseconds since the epoch. Nulls are in bucket 0.
    """
    kind = df.schema[column].dataType.typeName()
    value = F.unix_micros(F.col(column)) if kind.startswith("timestamp") else F.col(column).cast("long")
    n = df.agg(F.count(value)).first()[0]
    buckets = math.ceil(n / rows_per_bucket)
    if buckets <= 1:
        return F.lit(0).cast("long")
    shares = [i / STRIPS for i in range(STRIPS + 1)]
    bounds = sorted(set(df.agg(F.percentile_approx(value, shares, 10 * STRIPS)).first()[0]))
    per_strip = math.ceil(buckets / STRIPS)

    def place(first: int, last: int) -> Column:
        """Bucket of a value in the strips from ``first`` to before ``last``, found by halving."""
        if last - first > 1:
            middle = (first + last) // 2
            return F.when(value < F.lit(bounds[middle]), place(first, middle)).otherwise(place(middle, last))
        low, high = bounds[first], bounds[min(last, len(bounds) - 1)]
        width = max(1, math.ceil((high - low) / per_strip))
        inside = F.least(F.greatest(floor_div(value - F.lit(low), width), F.lit(0)), F.lit(per_strip - 1))
        return F.lit(first * per_strip) + inside

    return F.coalesce(place(0, max(1, len(bounds) - 1)), F.lit(0)).cast("long")


def prefix_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, tuple[str, Column]],
    *,
    inclusive: bool = False,
    bucket: Column | None = None,
) -> DataFrame:
    """Add running aggregates over earlier rows of the same key.

    ``aggregates`` maps an output name to ``(how, value)`` with ``how`` one of
    ``max``, ``min`` or ``sum``. With ``inclusive`` the row itself counts, else
    only rows strictly before it in ``order``. ``bucket`` must not fall as the
    order rises; by default it is sized from the leading order column.
    """
    keys = list(keys)
    order = list(order)
    if bucket is None:
        bucket = bucket_of(df, order[0])
    vals = {f"_v_{name}": value for name, (_, value) in aggregates.items()}
    rows = df.withColumn("_bkt", bucket)
    for name, value in vals.items():
        rows = rows.withColumn(name, value)

    summary = rows.groupBy(*keys, "_bkt").agg(
        *[_AGG[how](F.col(f"_v_{name}")).alias(f"_s_{name}") for name, (how, _) in aggregates.items()]
    )
    before = Window.orderBy("_bkt") if not keys else Window.partitionBy(*keys).orderBy("_bkt")
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    carries = summary.select(
        *keys,
        "_bkt",
        *[
            _AGG[how](F.col(f"_s_{name}")).over(before).alias(f"_c_{name}")
            for name, (how, _) in aggregates.items()
        ],
    )

    cond = [rows[k].eqNullSafe(carries[k]) for k in keys] + [rows["_bkt"] == carries["_bkt"]]
    joined = rows.join(carries, cond, "inner").select(
        rows["*"], *[carries[f"_c_{name}"] for name in aggregates]
    )
    inner = Window.partitionBy(*keys, "_bkt").orderBy(*order)
    inner = inner.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    out = joined
    for name, (how, _) in aggregates.items():
        out = out.withColumn(
            name,
            _combine(how, F.col(f"_c_{name}"), _AGG[how](F.col(f"_v_{name}")).over(inner)),
        )
    drop = ["_bkt", *vals, *[f"_c_{name}" for name in aggregates]]
    return out.drop(*drop)


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    *,
    prefix: str = "prev_",
    bucket: Column | None = None,
) -> DataFrame:
    """Add the ``carry`` columns of the previous row of the same key in ``order``.

    The previous row is the greatest earlier ``(order, carry)`` tuple, so the
    scan is an associative running ``max`` and splits hot keys like any other.
    Rows tied on ``order`` must be identical copies for the result to be unique.
    """
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(c) for c in carry])
    out = prefix_aggregate(df, keys, order, {"_prev": ("max", packed)}, bucket=bucket)
    return out.select(
        *[c for c in df.columns],
        *[F.col("_prev")[c].alias(prefix + c) for c in carry],
    )
