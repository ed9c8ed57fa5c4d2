"""Manifest-backed Parquet tables and shared scratch storage."""
