"""Batch ids: the run id, the landing folder value and the next watermark.

A batch id is the wall-clock time of the run written ``yyyy-MM-dd-HH-mm-ss``
on a 24-hour clock, in UTC.  The string ``'-1'`` stands for "never
succeeded".  Batch ids sort correctly as strings, which the run log relies on.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark datetime pattern of batch ids and extract times (24-hour clock).
BATCH_ID_FORMAT = "yyyy-MM-dd-HH-mm-ss"
# The same pattern for Python's strftime / strptime.
BATCH_ID_PY_FORMAT = "%Y-%m-%d-%H-%M-%S"
# Watermark of a table that has never succeeded.
NO_WATERMARK = "-1"

# Exact shape of a batch id: fixed widths, hour 00-29 and minutes/seconds
# 00-59 (impossible hours such as 24 are rejected by the timestamp builder).
_BATCH_ID_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-2][0-9]-[0-5][0-9]-[0-5][0-9]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_batch_id(c: Column | str) -> Column:
    """TIMESTAMP_NTZ written by a batch id, or NULL.

    ``'-1'``, NULL and anything that is not a real date-time in exactly the
    batch-id form (such as ``'1933'`` or February 30) give NULL, never an
    error, so the function is safe on dirty run-log rows.
    """
    c = _col(c)
    parts = F.split(c, "-")
    built = F.try_make_timestamp_ntz(
        parts[0].cast("int"),
        parts[1].cast("int"),
        parts[2].cast("int"),
        parts[3].cast("int"),
        parts[4].cast("int"),
        parts[5].cast("int"),
    )
    return F.when(c.rlike(_BATCH_ID_SHAPE), built)


def is_batch_id(c: Column | str) -> Column:
    """True when the string is a valid batch id, False otherwise (never NULL)."""
    return parse_batch_id(c).isNotNull()


def format_batch_id(ts: Column | str) -> Column:
    """Write a timestamp column as a batch id."""
    return F.date_format(_col(ts), BATCH_ID_FORMAT)


def batch_id_from_datetime(moment: datetime) -> str:
    """Batch id of a wall-clock moment (taken as UTC)."""
    return moment.strftime(BATCH_ID_PY_FORMAT)


def datetime_from_batch_id(batch_id: str) -> datetime:
    """Parse a batch id on the driver (for scalar parameters, not data)."""
    return datetime.strptime(batch_id, BATCH_ID_PY_FORMAT)


def shifted_cutoff(batch_id: str, offset_days: int) -> datetime:
    """The watermark cutoff: the batch id's time plus ``offset_days`` days.

    A negative offset looks back; a positive one skips data.
    """
    return datetime_from_batch_id(batch_id) + timedelta(days=offset_days)
