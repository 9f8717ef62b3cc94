"""Whole jobs over the input tables: ``(spark, tables_dir, ...) -> DataFrame``.

Each module also carries, as top-level constants, DuckDB SQL stating what its
queries return over the same tables (registered as views under their names).
The test suite runs both and compares them.
"""
