"""DataFrame operators: plain functions from DataFrames to a DataFrame."""
from quayside.operators.rows import append_rows, delete_where, update_where

__all__ = [
    "append_rows",
    "update_where",
    "delete_where",
]
