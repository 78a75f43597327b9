"""Reading, checking and editing the control table.

The control table has ``id`` (identity), ``source_name``, ``table_name`` and
``config``, a JSON document with four groups of settings:
``SourceObjectSettings``, ``SinkObjectSettings``, ``CopySourceSettings`` and
``DataLoadingBehaviorSettings``.  The document stays text so new settings
need no schema change; it is parsed with Spark's variant type, which keeps
unknown keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.ordering import number_rows
from quayside.functions.json_text import (
    is_json_document,
    is_json_object,
    json_int,
    json_string,
    set_json_path,
)

CONFIG_COLUMNS = ["id", "source_name", "table_name", "config"]
LOAD_BEHAVIORS = ("full", "incr")

SOURCE = "SourceObjectSettings"
SINK = "SinkObjectSettings"
BEHAVIOR = "DataLoadingBehaviorSettings"
COPY_SOURCE = "CopySourceSettings"

# Environment-variable names allowed as the password setting: an upper-case
# ASCII letter followed by upper-case letters, digits and underscores.
ENV_VAR_NAME = r"^[A-Z][A-Z0-9_]*\z"


def config_doc(column: str = "config") -> Column:
    """Parsed config (variant) for valid objects, NULL otherwise."""
    return F.when(is_json_object(column), F.try_parse_json(F.col(column)))


def key_list(text: Column) -> Column:
    """Comma-separated key names, each trimmed of spaces, empty names dropped, order kept."""
    names = F.transform(F.split(text, ","), lambda n: F.trim(n))
    return F.filter(names, lambda n: n != F.lit(""))


def filter_valid_json(config: DataFrame, column: str = "config") -> DataFrame:
    """Rows whose text is one valid JSON object or array with no repeated key."""
    return config.where(is_json_document(column))


def lookup_config(config: DataFrame, source_name: str, table_name: str | None = None) -> DataFrame:
    """Config rows of one source (and optionally one table), names compared exactly."""
    cond = F.col("source_name") == F.lit(source_name)
    if table_name is not None:
        cond = cond & (F.col("table_name") == F.lit(table_name))
    return config.where(cond)


PARSED_COLUMNS = [
    "id", "is_valid_json", "load_behavior", "source_schema", "source_table", "source_database",
    "file_system", "directory", "file_name", "partition_col", "target_schema", "target_table",
    "stage_schema", "watermark_column", "lookback_days", "primary_key",
]
CONNECTION_COLUMNS = [
    "url", "username", "password_setting", "reader_query", "partition_option",
    "partition_column", "partition_lower", "partition_upper",
]


def config_settings(config: DataFrame) -> DataFrame:
    """Every typed setting of each config row, read from one parse of its JSON.

    Keeps ``source_name`` and ``table_name``; the secret itself is never read,
    only the password setting (an environment-variable name).
    """
    parsed = config.select(
        "id", "source_name", "table_name",
        is_json_object("config").alias("is_valid_json"), config_doc().alias("__doc"),
    )
    doc = F.col("__doc")
    password = json_string(doc, [SOURCE, "password"])
    fields = {
        "load_behavior": json_string(doc, [BEHAVIOR, "dataLoadingBehavior"]),
        "source_schema": json_string(doc, [SOURCE, "schema"]),
        "source_table": json_string(doc, [SOURCE, "table"]),
        "source_database": json_string(doc, [SOURCE, "database"]),
        "file_system": json_string(doc, [SINK, "fileSystem"]),
        "directory": json_string(doc, [SINK, "directory"]),
        "file_name": json_string(doc, [SINK, "fileName"]),
        "partition_col": json_string(doc, [SINK, "partitionColName"]),
        "target_schema": json_string(doc, [SINK, "targetSchema"]),
        "target_table": json_string(doc, [SINK, "targetTable"]),
        "stage_schema": json_string(doc, [SINK, "stageSchema"]),
        "watermark_column": json_string(doc, [BEHAVIOR, "watermarkColumnName"]),
        "lookback_days": json_int(doc, [BEHAVIOR, "watermarkLookbackDays"]),
        "primary_key": key_list(json_string(doc, [BEHAVIOR, "primaryKey"])),
        "url": json_string(doc, [SOURCE, "url"]),
        "username": json_string(doc, [SOURCE, "username"]),
        "password_setting": F.when(password.rlike(ENV_VAR_NAME), password),  # never a plaintext secret
        "reader_query": json_string(doc, [COPY_SOURCE, "sqlReaderQuery"]),
        "partition_option": json_string(doc, [COPY_SOURCE, "partitionOption"]),
        "partition_column": json_string(doc, [COPY_SOURCE, "partitionColumnName"]),
        "partition_lower": json_string(doc, [COPY_SOURCE, "partitionLowerBound"]),
        "partition_upper": json_string(doc, [COPY_SOURCE, "partitionUpperBound"]),
    }
    return parsed.select(
        "id", "source_name", "table_name", "is_valid_json", *[v.alias(k) for k, v in fields.items()]
    )


def parse_config(config: DataFrame) -> DataFrame:
    """Typed settings of every config row; NULLs for invalid configs and wrong types."""
    return config_settings(config).select(*PARSED_COLUMNS)


def connection_settings(config: DataFrame) -> DataFrame:
    """Source connection and read settings of valid configs (secrets are not read)."""
    return config_settings(config).select("id", *CONNECTION_COLUMNS)


def config_key_columns(config: DataFrame) -> DataFrame:
    """One row per key column of every valid ``incr`` config, in declared order (1-based)."""
    parsed = parse_config(config).where(F.col("load_behavior") == "incr")
    return parsed.select("id", F.posexplode("primary_key").alias("pos", "key_column")).select(
        "id", (F.col("pos") + 1).cast("int").alias("position"), "key_column"
    )


def landing_path(parsed: DataFrame) -> Column:
    """fileSystem/directory/schema/table/fileName, NULL when any part is missing."""
    parts = ["file_system", "directory", "source_schema", "source_table", "file_name"]
    present = F.lit(True)
    for p in parts:
        present = present & F.col(p).isNotNull()
    return F.when(present, F.concat_ws("/", *[F.col(p) for p in parts]))


def duplicate_config_entries(config: DataFrame) -> DataFrame:
    """(source, table) pairs registered more than once, with their ids ascending."""
    return (
        config.groupBy("source_name", "table_name")
        .agg(F.count(F.lit(1)).alias("entries"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("entries") > 1)
    )


def conflicting_landing_paths(config: DataFrame) -> DataFrame:
    """Landing paths that two or more valid configs would write, with their ids."""
    parsed = parse_config(config).where("is_valid_json")
    return (
        parsed.select("id", landing_path(parsed).alias("landing_path"))
        .where(F.col("landing_path").isNotNull())
        .groupBy("landing_path")
        .agg(F.count(F.lit(1)).alias("entries"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("entries") >= 2)
    )


def target_conflicts(settings: DataFrame) -> DataFrame:
    """Configs whose target table a smaller id of the same source already writes.

    ``settings`` comes from :func:`config_settings`; configs without a valid document, a
    known load behaviour or a full target name do not count.  ``kept_id`` keeps the target.
    """
    target = ["source_name", "target_schema", "target_table"]
    known = settings.where(F.col("is_valid_json") & F.col("load_behavior").isin(*LOAD_BEHAVIORS))
    rows = known.select("id", "table_name", *target).dropna(subset=target)
    kept = rows.groupBy(*target).agg(F.min("id").alias("kept_id"))
    return rows.join(kept, target).where("id > kept_id").select("id", "source_name", "table_name", "target_schema", "target_table", "kept_id")


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def checked_configs(config: DataFrame, settings: DataFrame | None = None) -> DataFrame:
    """:func:`config_settings` plus ``reason``, the first rule the config breaks (NULL when valid).

    Rules in order: ``invalid_json``, ``unknown_behavior`` (not exactly full
    or incr), ``missing_watermark`` and ``missing_key`` (incr only),
    ``duplicate_table`` (a smaller id has the same source and table) and
    ``duplicate_landing`` (a smaller id passing the first two rules lands on
    the same file).  ``settings`` reuses :func:`config_settings` already stored for this run.
    """
    parsed = settings if settings is not None else config_settings(config)
    behavior = F.col("load_behavior")
    known = F.col("is_valid_json") & F.coalesce(behavior.isin(*LOAD_BEHAVIORS), F.lit(False))
    landing_key = ["file_system", "directory", "file_name", "source_schema", "source_table"]
    has_landing = known
    for k in landing_key:
        has_landing = has_landing & F.col(k).isNotNull()
    # Smallest id per (source, table) and per landing key: aggregations combined
    # map-side, joined back on equality, so NULL parts match nothing and no key
    # group is ever gathered into one task.
    pair = ["source_name", "table_name"]
    first_of_pair = parsed.groupBy(*pair).agg(F.min("id").alias("__first_pair"))
    first_of_landing = (
        parsed.where(has_landing).groupBy(*landing_key).agg(F.min("id").alias("__first_landing"))
    )
    checked = parsed.join(first_of_pair, pair, "left").join(first_of_landing, landing_key, "left")
    reason = (
        F.when(~F.col("is_valid_json"), F.lit("invalid_json"))
        .when(~known, F.lit("unknown_behavior"))
        .when((behavior == "incr") & _blank(F.col("watermark_column")), F.lit("missing_watermark"))
        .when((behavior == "incr") & (F.coalesce(F.size("primary_key"), F.lit(0)) == 0), F.lit("missing_key"))
        .when(F.col("__first_pair") < F.col("id"), F.lit("duplicate_table"))
        .when(has_landing & (F.col("__first_landing") < F.col("id")), F.lit("duplicate_landing"))
    )
    return checked.withColumn("reason", reason).drop("__first_pair", "__first_landing")


def validate_configs(config: DataFrame) -> DataFrame:
    """Verdict per config row and the first rule it breaks (see :func:`checked_configs`)."""
    return checked_configs(config).select(
        "id", "source_name", "table_name", F.col("reason").isNull().alias("is_valid"), "reason"
    )


def mask_config_secrets(config: DataFrame) -> DataFrame:
    """Replace plaintext passwords with JSON null; environment-variable names stay.

    For a valid object, a ``SourceObjectSettings.password`` that is not an
    environment-variable name becomes null and ``had_secret`` is true.
    Configs that are not valid objects give NULL config and NULL flag.
    """
    doc = config_doc()
    path = [SOURCE, "password"]
    raw = F.variant_get(doc, "$['SourceObjectSettings']['password']", "variant")
    present = raw.isNotNull() & ~F.is_variant_null(raw)
    is_name = F.coalesce(json_string(doc, path).rlike(ENV_VAR_NAME), F.lit(False))
    secret = present & ~is_name
    masked = F.to_json(set_json_path(doc, path, F.parse_json(F.lit("null"))))
    return config.select(
        "id",
        F.when(doc.isNull(), F.lit(None).cast("string"))
        .when(secret, masked)
        .otherwise(F.col("config"))
        .alias("config"),
        F.when(doc.isNotNull(), secret).alias("had_secret"),
    )


def modify_json(
    config: DataFrame,
    path: Sequence[str],
    value_json: str,
    condition: Column,
    column: str = "config",
) -> DataFrame:
    """Set one nested value (given as JSON text) in the valid objects matching ``condition``.

    Every other key and value is kept; other rows keep their text unchanged.
    ``condition`` may use :func:`config_doc` to test settings.
    """
    doc = config_doc(column)
    changed = F.to_json(set_json_path(doc, list(path), F.parse_json(F.lit(value_json))))
    hit = doc.isNotNull() & F.coalesce(condition, F.lit(False))
    return config.withColumn(column, F.when(hit, changed).otherwise(F.col(column)))


def set_incremental_lookback(config: DataFrame, days: int) -> DataFrame:
    """Give every ``incr`` config the look-back offset ``days``."""
    behavior = json_string(config_doc(), [BEHAVIOR, "dataLoadingBehavior"])
    return modify_json(
        config, [BEHAVIOR, "watermarkLookbackDays"], str(int(days)), behavior == "incr"
    ).select("id", "config")


def register_tables(config: DataFrame, new_rows: DataFrame, order_column: str = "seq") -> tuple[DataFrame, DataFrame]:
    """(accepted rows with their new ids, rejected rows).

    New rows are taken in ``order_column`` order.  A row whose (source,
    table), compared exactly, is already registered or was accepted earlier
    in the same request is rejected.  Accepted rows get the largest existing
    id plus their 1-based position among the accepted rows.
    """
    pair = ["source_name", "table_name"]
    fresh = new_rows.join(config.select(*pair).distinct(), pair, "left_anti")
    first_in_request = F.row_number().over(Window.partitionBy(*pair).orderBy(order_column))
    fresh = fresh.withColumn("__first", first_in_request)
    accepted = fresh.where(F.col("__first") == 1).drop("__first")
    start = config.agg(F.coalesce(F.max("id"), F.lit(0)).alias("start")).first()["start"]
    accepted = number_rows(accepted, order_column, start).withColumn("id", F.col("position")).drop("position")
    accepted = accepted.select("id", "source_name", "table_name", "config", order_column)
    rejected = new_rows.join(accepted.select(order_column), order_column, "left_anti")
    return accepted.orderBy(order_column).drop(order_column), rejected
