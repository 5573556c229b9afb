"""Queries over a folder of tables: each takes (spark, root) and returns a DataFrame.

Reference SQL constants beside the queries state the same results in
DuckDB's dialect over the same tables; the tests compare the two.
"""
