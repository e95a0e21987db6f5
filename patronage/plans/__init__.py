"""Predefined analyses that run against a data directory.

Each public function takes ``(spark, data_dir)``, reads the tables described in
``patronage.sources.tables`` and returns a DataFrame. Analyses that persist output write to a new
directory in the shared workspace; call ``patronage.jobs`` or ``patronage.streaming`` to set the output path.

Each ``*_sql`` module provides DuckDB reference queries that define its sibling module's exact results for the tests.
"""
