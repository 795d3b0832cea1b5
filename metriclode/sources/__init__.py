"""Readers and writers for input tables, exchange files, upserted tables and intermediate data."""
