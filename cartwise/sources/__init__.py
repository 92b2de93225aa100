"""Readers and writers for input tables, delimited files, scratch space and updatable tables."""
