"""Monitoring of event volume, data quality and event flows on the topic."""
