"""The run log: one status row per (source, table, batch)."""
