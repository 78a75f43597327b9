"""End-to-end jobs: full and incremental loads, one table, a whole source, retries."""

from quayside.jobs.lake import Lake
from quayside.jobs.loads import TableSpec, full_load, incremental_load

__all__ = [
    "Lake",
    "TableSpec",
    "full_load",
    "incremental_load",
]
