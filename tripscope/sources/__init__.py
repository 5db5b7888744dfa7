"""Readers and writers of trip data: text lines, zip archives, CSV and Parquet."""
