"""The control table: one JSON config per source table."""
