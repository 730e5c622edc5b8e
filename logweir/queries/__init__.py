"""Predefined queries over an archive. Each takes a SparkSession and the archive path.

Where a query can be expressed in SQL, a constant next to it holds a DuckDB reference implementation,
written for clarity rather than scale. It documents the expected result, and the tests compare the two.
"""
