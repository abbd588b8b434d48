"""eventide: event-time analytics over e-commerce behaviour logs on Apache Spark.

Batch operators are plain ``DataFrame -> DataFrame`` functions built from
Spark's built-in expressions; the live jobs in :mod:`eventide.streaming` run
the same analyses on Structured Streaming.
"""

__version__ = "0.1.0"
