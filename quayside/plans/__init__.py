"""Run planning: batch ids, tables to load and their watermarks, for all sources at once."""
