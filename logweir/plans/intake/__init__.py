"""Log ingestion: publish files to a topic, ingest it into a landed table and build reports."""
