"""Change data capture (CDC) queries over the store's change log."""
