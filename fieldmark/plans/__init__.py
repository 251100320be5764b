"""Spark jobs, grouped by domain.

Every job takes a SparkSession and ``data_dir``, the directory of the input tables, and returns a DataFrame.
Jobs that write output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each module has a ``<module>_sql`` counterpart with DuckDB reference queries that the tests compare results against.
"""
