"""Sources and sinks: table reads, JDBC scans, Parquet copies, document indexes."""
