"""Readers and writers: Parquet tables, GeoJSON, GeoParquet, CSV reports and the catalog."""
