"""Small helpers for column expressions over arrays of words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value evaluated once, also where ``use`` names it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def split_words(text: Column, blanks: str = BLANKS) -> Column:
    """The words of a text, in order; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), blanks, -1), lambda w: w != "")
