"""Current state and history of the brand catalog."""
