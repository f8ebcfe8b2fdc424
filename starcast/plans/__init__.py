"""Runnable jobs: each reads the review tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``.  Jobs that must persist a table write
it under the shared storage root (``spark.checkpoint.dir``) and return the
written table.
"""
