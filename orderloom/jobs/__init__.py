"""Batch jobs that write stored tables.

Each job takes an ``output`` path and returns its result. If no path is given, it writes to a new
folder under ``spark.checkpoint.dir``, which is useful for trial runs.
"""
