"""The schemaless document store."""
