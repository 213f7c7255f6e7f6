"""Readers and writers for input tables, CSV files, intermediate results and stored outputs."""
