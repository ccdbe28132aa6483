"""Batch jobs and queries that apply the operators to tables.

A query takes ``(spark, data_dir)`` and returns a DataFrame. If the underlying job writes output,
the query runs it in a new directory on shared storage and reads the result back from there.
"""
