"""Predefined queries over a directory of input datasets.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a
new directory under ``spark.checkpoint.dir`` and return the data read back. Queries expressible in
SQL are followed by an equivalent DuckDB statement, and the tests compare the two results.
"""
