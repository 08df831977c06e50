"""Predefined analytical queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one ``<name>.parquet`` per input table. Queries that write files take an optional
``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``. The ``*_sql`` modules contain
equivalent DuckDB queries; the tests compare the results of the two.
"""
