"""Readers and writers: CSV text with inferred types, landed CSV batches, Parquet, file-order row numbers."""
