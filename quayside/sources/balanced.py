"""Parallel reads of a skewed table in ranges that hold about as many rows each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.sources.tables import JdbcSource, qualified_name, quote_identifier

#: Percentiles taken per range: more of them place the bounds more exactly.
FINENESS = 16


def balanced_bounds(table: DataFrame, column: str, ranges: int) -> list[int]:
    """Greatest value of each range but the last, ascending; at most ``ranges`` ranges.

    The ranges are even but for values that hold more than a range's share of the rows
    alone: those get a range of their own.  One approximate aggregation reads the column.
    """
    steps = ranges * FINENESS
    marks = table.agg(F.percentile_approx(column, [i / steps for i in range(1, steps)], 100 * steps)).first()[0]
    pieces: list[tuple[int, int]] = []  # (last value, steps it may hold): what lies before a frequent value, then that value
    for value in sorted(set(marks or ())):
        times = marks.count(value)
        if times > 1 and (not pieces or pieces[-1][0] < value - 1):
            pieces.append((value - 1, 1))
        pieces.append((value, times + 1))

    def cut(most: int) -> list[int]:
        ends, held = [], 0
        for (last, size), (_, after) in zip(pieces, [*pieces[1:], (0, 1)]):
            held += size
            if held + after > most:
                ends.append(last)
                held = 0
        return ends

    return next((ends for most in range(FINENESS, 2 * steps) if len(ends := cut(most)) < ranges), [])


def range_number(column: str, bounds: list[int]) -> Column:
    """Number of a value's range, from 0; NULL belongs to the first."""
    return reduce(lambda n, bound: n + F.coalesce((F.col(column) > bound).cast("int"), F.lit(0)), bounds, F.lit(0))


def range_conditions(column: str, bounds: list[int], quote: str = '"') -> list[str]:
    """SQL condition of each range, for a database."""
    name = quote_identifier(column, quote)
    if not bounds:
        return ["1 = 1"]
    inner = [f"{name} > {low} AND {name} <= {high}" for low, high in zip(bounds, bounds[1:])]
    return [f"{name} <= {bounds[0]} OR {name} IS NULL", *inner, f"{name} > {bounds[-1]}"]


def read_in_ranges(table: DataFrame, column: str, bounds: list[int]) -> DataFrame:
    """The rows of files, read once, with one task for each range from there on."""
    return table.repartitionById(len(bounds) + 1, range_number(column, bounds))


def read_database_in_ranges(spark: SparkSession, source: JdbcSource, schema: str | None, table: str, column: str, bounds: list[int]) -> DataFrame:
    """The rows of a database table, with one query and one task for each range."""
    properties = {k: v for k, v in {"user": source.user, "password": source.secret(), "driver": source.driver, "preferTimestampNTZ": "true", **source.options}.items() if v}
    return spark.read.jdbc(source.url, qualified_name(schema, table), predicates=range_conditions(column, bounds), properties=properties)


def range_sizes(rows: DataFrame, column: str) -> DataFrame:
    """range_no (from 1), lower_id, upper_id and row_count of each task's rows, as read in ranges."""
    sizes = rows.groupBy(F.spark_partition_id().alias("task")).agg(F.min(column).alias("lower_id"), F.max(column).alias("upper_id"), F.count("*").alias("row_count"))
    # One row per range: a window over them without a key stays small.
    return sizes.select(F.row_number().over(Window.orderBy("lower_id")).alias("range_no"), "lower_id", "upper_id", "row_count")
