"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame; ``data_dir`` contains
``<table>.parquet`` for the tables in :mod:`nestweave.schemas`. Queries that write data use scratch
space unless given an output location. Each ``*_sql`` module provides the equivalent DuckDB SQL for
its sibling module.
"""
