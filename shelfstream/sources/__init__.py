"""Reading and writing topics, collections and tables."""
