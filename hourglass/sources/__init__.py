"""Sources and sinks: Parquet tables, raw literal-line files and JSON lines."""
