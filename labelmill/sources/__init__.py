"""Readers and writers for CSV files, raw deliveries, Parquet tables, models and persisted state."""
