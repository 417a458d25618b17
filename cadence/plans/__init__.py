"""Whole jobs over a folder of input tables: one function per named query, taking (spark, folder).

Each module keeps, beside its query functions, DuckDB SQL that states the same result over the
same tables (registered as views under their table names); the test suite compares the two.
"""
