"""Sources and sinks: Parquet layers, CSV files, workbooks, JDBC and the catalog."""
