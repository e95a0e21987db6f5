"""Readers and writers for tables, text exports and small local datasets."""
