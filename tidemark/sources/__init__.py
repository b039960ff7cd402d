"""Table schemas and readers, the generator, the text sink and the ingest job."""
