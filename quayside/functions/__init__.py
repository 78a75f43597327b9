"""Column-level helpers: batch ids and JSON text."""

from quayside.functions.batch_ids import (
    BATCH_ID_FORMAT,
    NO_WATERMARK,
    batch_id_from_datetime,
    datetime_from_batch_id,
    format_batch_id,
    is_batch_id,
    parse_batch_id,
)
from quayside.functions.json_text import (
    is_json_document,
    is_json_object,
    is_json_array,
    json_int,
    json_string,
    json_text,
    set_json_path,
)

__all__ = [
    "BATCH_ID_FORMAT",
    "NO_WATERMARK",
    "batch_id_from_datetime",
    "datetime_from_batch_id",
    "format_batch_id",
    "is_batch_id",
    "parse_batch_id",
    "is_json_document",
    "is_json_object",
    "is_json_array",
    "json_int",
    "json_string",
    "json_text",
    "set_json_path",
]
