"""Readers and writers for raw tables, downloaded files, CSV extracts and incrementally loaded tables."""
