"""One set of column types for all batches of a table whose source columns changed type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE = ["source_name", "table_name"]
#: Declared types, and what each can also be read as without loss.
PLAIN = ("int", "bigint", "double", "date", "timestamp", "boolean", "string")
#: Digits of whole numbers when they meet decimals.
DIGITS = {"int": 10, "bigint": 19}
_DECIMAL = r"^decimal\(([1-9][0-9]?),(0|[1-9][0-9]?)\)\z"


def _union(types: dict[str, Column]) -> Column:
    """Narrowest type that holds all declared ones, from a flag for each kind; NULL if there is none."""

    def only(*names: str) -> Column:
        allowed = F.lit(True)
        for name, present in types.items():
            if name not in names and name not in ("before", "after"):
                allowed = allowed & ~present
        return allowed

    before, after = types["before"], types["after"]
    merged = F.when(before + after <= 38, F.format_string("decimal(%d,%d)", before + after, after))
    union = F.when(types["other"], None)
    for name in PLAIN:
        union = union.when(only(name), name)
    return (
        union.when(only("int", "bigint"), "bigint").when(only("decimal", "int", "bigint"), merged)
        .when(only("int", "double"), "double").when(only("date", "timestamp"), "timestamp")
    )


def landed_columns(landed: DataFrame) -> DataFrame:
    """One row per table and column (in lower case) of landed rows with their own ``fields``.

    Gives the type that holds every batch without loss (NULL where types conflict), the first
    batch with the column and the number of values.  The order of batches does not matter.
    """
    fields = landed.select(*TABLE, "batch_exec_date", F.explode("fields").alias("f")).where("f.name IS NOT NULL")
    kind = F.col("f.type")
    digits, after = F.regexp_extract(kind, _DECIMAL, 1), F.regexp_extract(kind, _DECIMAL, 2)
    digits, after = F.when(digits != "", digits).cast("int"), F.when(after != "", after).cast("int")
    decimal = F.coalesce((digits <= 38) & (after <= digits), F.lit(False))
    whole = F.when(kind == "int", DIGITS["int"]).when(kind == "bigint", DIGITS["bigint"])
    known = F.coalesce(kind.isin(*PLAIN), F.lit(False)) | decimal
    flags = {name: F.coalesce(F.max(kind == name), F.lit(False)) for name in PLAIN}
    flags |= {"decimal": F.max(decimal), "other": F.max(~known)}
    flags |= {"before": F.max(F.coalesce(whole, digits - after)), "after": F.coalesce(F.max(after), F.lit(0))}
    columns = fields.groupBy(*TABLE, F.lower("f.name").alias("column_name")).agg(
        *[v.alias(f"__{k}") for k, v in flags.items()], F.min("batch_exec_date").alias("first_batch"), F.count("f.value").alias("value_count"))
    return columns.select(*TABLE, "column_name", _union({k: F.col(f"__{k}") for k in flags}).alias("target_type"), "first_batch", "value_count")


def typed_row(columns: dict[str, str]) -> list[Column]:
    """The columns of a landed row in the given types; NULL where its batch lacks a column."""

    def value(name: str, kind: str) -> Column:
        own = F.filter("fields", lambda f: (F.lower(f["name"]) == name) & f["value"].isNotNull())
        # A session may read timestamps with a time zone; landed ones have none.
        return F.get(own, F.lit(0))["value"].cast("timestamp_ntz" if kind == "timestamp" else kind).alias(name)

    return [value(name, kind) for name, kind in columns.items()]
