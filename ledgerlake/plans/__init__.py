"""Runnable jobs and reports over a folder of tables, each ``fn(spark, folder) -> DataFrame``."""
