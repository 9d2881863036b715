"""Readers for the Parquet tables, the CSV training export and the registration topic."""
