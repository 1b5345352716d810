"""Readers and writers for zip archives, delimited text, the lake's Parquet layers and the catalog."""
