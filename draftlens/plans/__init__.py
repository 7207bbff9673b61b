"""End-to-end batch jobs: ingest downloaded data, then build, export and validate the model."""
