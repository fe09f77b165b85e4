"""Sources and sinks: the archive on Parquet, landed tables, and the CDN API."""
