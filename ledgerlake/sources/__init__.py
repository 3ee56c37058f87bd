"""Readers: staged Parquet tables, the message topic, the landing folder."""
