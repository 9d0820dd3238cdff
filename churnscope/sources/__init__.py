"""Reading and ingesting the raw marketplace tables."""
