"""Individual steps of the main jobs, run in isolation."""
