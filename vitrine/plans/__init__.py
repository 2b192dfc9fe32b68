"""Runnable jobs: each ``job(spark, root)`` reads the tables below ``root``,
runs one operator with its standard parameters and returns the result."""
