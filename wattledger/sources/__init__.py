"""Readers and writers: Parquet inputs, CSV files, uploads, feeds and the warehouse."""
