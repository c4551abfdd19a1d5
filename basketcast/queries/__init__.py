"""Predefined queries and job runs over a data folder, each a function of ``(spark, data_dir)``.

A data folder contains one ``<name>.parquet`` per table; see the README for the list. Queries that
write output use a new directory under ``spark.checkpoint.dir``. Each module has a companion
``*_sql.py`` with equivalent DuckDB SQL, and the tests compare the results of the two.
"""
