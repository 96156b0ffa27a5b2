"""Sources and sinks: declared schemas, table loading, ingest and publishing."""
