"""Validation and publishing of requests to the topic."""
