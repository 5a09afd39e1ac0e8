"""Flat, typed tables derived from brand events."""
