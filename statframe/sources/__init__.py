"""Sources and sinks: Parquet tables, CSV files and raw CSV export bodies."""
