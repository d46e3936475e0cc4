"""Sources and sinks: Parquet tables, CSV bundles, binary image files, schemas."""
