"""Sources and sinks: landing-folder ingestion, layered table storage."""
