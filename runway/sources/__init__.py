"""Inputs and outputs: Parquet tables, raw comma-separated files, report sinks."""
