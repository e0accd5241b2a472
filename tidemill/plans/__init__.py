"""Predefined queries. Each takes a SparkSession and a table directory, and returns a DataFrame.

The directory is either a warehouse or contains one ``<table>.parquet`` per table. It is treated as
read-only: queries that write data use a new warehouse under ``spark.checkpoint.dir``.

Each module has a matching ``<module>_sql.py`` with an independent reference implementation in
DuckDB SQL. The tests compare the results of the two.
"""
