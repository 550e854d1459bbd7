"""Readers and writers for Parquet tables, CSV files and uploads, JSON, and shared storage."""
