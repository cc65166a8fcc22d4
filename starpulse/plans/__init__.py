"""Runnable jobs.

Each job is a function of ``(spark, root, **params)``: it reads the landed
tables under ``root``, composes operators, writes any tables it owns under the
shared lake folder and returns its result as a DataFrame.  Jobs that write
return what they wrote, read back.
"""
