"""End-to-end pipelines that run ingestion, the model build and data quality checks."""
