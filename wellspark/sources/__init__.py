"""Readers and writers for archives, databases, manifests, Parquet, CSV and versioned tables.

Stored data is never overwritten or deleted. Writes go to new directories, and a manifest tracks the current version.
"""
