"""Reporting jobs.

Each module holds DataFrame-level builders (``build_*``: DataFrames in, a
DataFrame out, no actions) and job functions named after the table they
produce, taking ``(spark, source_dir, ...)``: they read the sources with
their declared schemas, run the builders and, where the job's purpose is a
stored table, write it under the shared folder.
"""
