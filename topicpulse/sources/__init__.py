"""Data sources: explicit schemas, Parquet tables, text streams and presets."""
