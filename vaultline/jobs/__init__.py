"""Runnable jobs: each takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (one ``<table>.parquet`` per table) and returns its result DataFrame."""
