"""Batch jobs, grouped by domain.

Each job is a function over DataFrames or directories. It comes with a ``(spark, data_dir)``
entry point that runs it on the stored tables, and often a ``.sql`` file of the same name
with the equivalent SQL query.
"""
