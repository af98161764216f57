"""Runnable jobs. Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds
the staged feeds as ``<name>.parquet``, and returns a DataFrame."""
