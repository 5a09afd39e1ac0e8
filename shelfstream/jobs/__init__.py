"""Batch jobs that write to topics and collections. Each job is safe to rerun after a failure."""
