"""Spark pipelines for brand catalog events: publishing, ingestion, change feeds and reporting."""
