"""Inputs and outputs: parquet tables, case lists and rule files, saved
lookups of the metadata service, the graph view of them, and TSV files."""
