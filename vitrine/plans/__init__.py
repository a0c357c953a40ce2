"""Batch jobs and serving queries.

Every job takes the session and the location of its input tables and returns a DataFrame. Jobs that
write tables also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
