"""Queries for reading, relaying and maintaining a topic."""
