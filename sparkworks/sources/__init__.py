"""Sources and sinks: named Parquet tables, text folders and parsed text records."""
