"""Whole queries and end-to-end jobs, each runnable as a function of ``(spark, data_dir)``."""
