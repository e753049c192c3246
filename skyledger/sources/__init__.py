"""Sources and sinks: Parquet tables, the landing folder, SQL databases and HTTP."""
