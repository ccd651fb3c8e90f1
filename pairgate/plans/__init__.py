"""Predefined jobs and reports for the release topics.

Every plan takes ``(spark, sf_dir)``, where ``sf_dir`` is the directory containing the Parquet
tables, and returns a DataFrame. Plans that write data also accept ``output``, which defaults to
a new directory under ``spark.checkpoint.dir``. When rerun with the same ``output``, streaming
plans resume from their checkpoint, backfills overwrite their messages and all other plans fail.
"""
