"""Structured Streaming jobs.

They reuse the batch operators.  Stateless landing jobs write through the
file sink, which commits each micro-batch exactly once.  Keyed tables and
growth tables are kept current in ``foreachBatch`` from logs that only grow,
so a replayed batch changes nothing.
"""
