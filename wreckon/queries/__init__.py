"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

A query that runs a job publishes its output to a scratch store and returns the stored rows; call the
job in ``wreckon.plans`` or ``wreckon.streaming`` to choose the output directory. The ``*_sql`` modules
provide DuckDB SQL reference implementations for independent validation on small datasets.
"""
