"""Sources and sinks: topics, the Avro wire format, Parquet lakes, stored tables and roster files."""
