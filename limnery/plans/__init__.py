"""Batch jobs.

A job is a function ``job(spark, data_dir, *, ...)`` that returns a DataFrame. Jobs that write
tables take an ``output`` directory, which defaults to a new scratch directory. Rerunning a
job with the same ``output`` resumes or overwrites the previous run.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries, where SQL can express them.
"""
