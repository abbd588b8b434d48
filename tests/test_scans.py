"""Buckets of ordered scans, and scans over several buckets."""

from pyspark.sql import functions as F

from eventide.plans.scans import STRIPS, bucket_of, prefix_aggregate


def test_stray_values_leave_buckets_even_and_in_order(spark):
    df = spark.range(20_000).select(F.when(F.col("id") == 5, -(10**15)).when(F.col("id") == 7, 10**15).otherwise(F.col("id")).alias("t"))
    for rows_per_bucket in (100, 2_000):
        found = df.withColumn("b", bucket_of(df, "t", rows_per_bucket)).orderBy("t").toPandas()
        assert found["b"].is_monotonic_increasing
        assert found["b"].value_counts().max() <= 2 * max(rows_per_bucket, 20_000 // STRIPS)
    few = df.limit(3)
    assert {r[0] for r in few.select(bucket_of(few, "t")).collect()} == {0}


def test_a_scan_over_many_buckets_equals_one_over_all_rows(spark):
    df = spark.range(3_000).select((F.col("id") * 7919 % 3001).alias("t"), (F.col("id") % 3).alias("k"), (F.col("id") % 17).alias("v"))
    scan = lambda bucket: prefix_aggregate(df, ["k"], ["t"], {"s": ("sum", F.col("v")), "m": ("max", F.col("v"))}, bucket=bucket)
    one, many = (sorted(map(tuple, scan(b).collect()), key=str) for b in (F.lit(0), bucket_of(df, "t", 50)))
    assert one == many
