"""Default arguments shared across query packages."""

from datetime import UTC, datetime

# The collection that the topic is loaded into.
DATABASE = "catalog_db"
COLLECTION = "products"

# Timestamp of the later store snapshot.
LATER_COPY_TIME = datetime(2025, 3, 24, tzinfo=UTC)
