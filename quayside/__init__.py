"""Metadata-driven table ingestion on Apache Spark.

A control table holds one JSON config per source table and a run log holds
one status row per (source, table, batch).  The jobs in :mod:`quayside.jobs`
read a source, add audit columns, land the extract as Parquet in a folder per
batch and then replace the target (full load) or upsert the rows changed
since the last successful batch (incremental load).  Every building block is
a plain function from DataFrames to a DataFrame so it can be used alone.
"""

__version__ = "0.1.0"
