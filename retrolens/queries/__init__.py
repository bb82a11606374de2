"""Jobs for an example study, each taking a SparkSession and a folder of Parquet tables.

They define the study's parameters and show how the library's components fit together. Output is written to a
new folder under ``spark.checkpoint.dir``. The ``*_sql`` modules compute the same results in plain DuckDB SQL.
"""
