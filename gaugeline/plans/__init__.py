"""Predefined queries over an exported dataset, each a function of ``(spark, data_dir)``.

A plan only wires tables to operators and jobs. Plans that write use a new scratch directory, so
the dataset is never modified. Each ``*_sql`` module holds the equivalent DuckDB SQL for its sibling
module, which the tests use as a reference implementation.
"""
