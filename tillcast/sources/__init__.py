"""Readers and writers for Parquet tables, CSV deliveries, published versions and scratch storage."""
