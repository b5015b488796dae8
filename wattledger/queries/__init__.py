"""Predefined queries. Each takes a session and a folder of input tables and returns a DataFrame.

Queries that persist data write to a new warehouse under `spark.checkpoint.dir`. The input
folder is never modified.
"""
