"""Batch jobs. Each takes DataFrames and an output directory, and writes to fixed paths under that directory."""
