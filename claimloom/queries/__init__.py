"""Entry points that run each job and report against a directory of extracts.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. A job runs in a fresh warehouse
under ``spark.checkpoint.dir`` and its result is read back from the committed tables, so the
extracts are never modified. Each module has a companion ``*_sql`` module with the equivalent
DuckDB SQL.
"""
