"""Readers: delimited text files and landed market-data service responses."""
