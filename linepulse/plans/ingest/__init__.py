"""CSV ingestion into raw tables and staging views, and the daily pipeline run."""
