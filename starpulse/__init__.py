"""starpulse: repository-popularity analytics on Spark.

A crawler polls a code-hosting search API, publishes one observation per
repository per poll and lands detail responses.  This package turns those raw
inputs into layered tables -- a raw log, deduplicated detail rows, daily and
hourly rollups, dimensions, leaderboards and dashboard metrics -- and checks
their quality and provenance.  Every transformation is a plain
``DataFrame -> DataFrame`` function so the same logic serves batch jobs and
Structured Streaming micro-batches.

Layout:

* ``functions``  column expressions shared by the operators (ids, clocks, JSON).
* ``sources``    readers, message decoding and lake writers (sources and sinks).
* ``operators``  the relational work: cleaning, dedup, rollups, ranks, marts.
* ``plans``      runnable jobs of ``(spark, root)`` that read the raw tables,
                 compose operators and write their outputs.
* ``streaming``  Structured Streaming jobs built on the same operators.
"""

__version__ = "0.1.0"
