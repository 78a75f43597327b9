"""Configs for source tables that nobody has registered yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.config.control import CONFIG_COLUMNS, config_settings
from quayside.jobs.lake import Lake
from quayside.operators.ordering import number_rows

TABLE = ["source_name", "schema_name", "table_name"]


def profile_unloaded(config: DataFrame, source_rows: DataFrame) -> DataFrame:
    """Source tables that no valid config reads: row_count, repeated_ids, undated_rows and load_behavior.

    Exact repeats count once.  A table can load incrementally if every row has a date and an id of its own.
    """
    loaded = config_settings(config).where("is_valid_json").select("source_name", F.col("source_schema").alias("schema_name"), F.col("source_table").alias("table_name"))
    rows = source_rows.join(loaded, TABLE, "left_anti").select(*TABLE, "row_id", "changed_at", "body").distinct()
    ids = rows.groupBy(*TABLE, "row_id").agg(F.count("*").alias("n"), F.count_if(F.col("changed_at").isNull()).alias("undated"))
    tables = ids.groupBy(*TABLE).agg(F.sum("n").alias("row_count"), F.count_if(F.col("n") > 1).alias("repeated_ids"), F.sum("undated").alias("undated_rows"))
    return tables.withColumn("load_behavior", F.when((F.col("repeated_ids") == 0) & (F.col("undated_rows") == 0), "incr").otherwise("full"))


def onboard_tables(lake: Lake, source_rows: DataFrame) -> DataFrame:
    """Register a config for every source table that has none, and return them with their profiles.

    Ids go on from the greatest in the control table.  Names of tables, files and targets end in the id, so they are not taken yet.
    """
    config = lake.config()
    start = config.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    tables = number_rows(profile_unloaded(config, source_rows).withColumn("place", F.struct(*TABLE)), "place", start)
    name = F.concat_ws("_", "schema_name", "table_name", "position")
    incremental = F.col("load_behavior") == "incr"
    document = F.to_json(F.struct(
        F.struct(F.col("schema_name").alias("schema"), F.col("table_name").alias("table")).alias("SourceObjectSettings"),
        F.struct(
            F.lit("raw").alias("fileSystem"), F.col("source_name").alias("directory"), F.lit("exec_date").alias("partitionColName"), name.alias("fileName"),
            F.lit("onboarded").alias("targetSchema"), name.alias("targetTable"), F.lit("stage").alias("stageSchema"),
        ).alias("SinkObjectSettings"),
        F.struct(
            F.col("load_behavior").alias("dataLoadingBehavior"), F.when(incremental, "row_id").alias("primaryKey"),
            F.when(incremental, "changed_at").alias("watermarkColumnName"), F.when(incremental, 0).alias("watermarkLookbackDays"),
        ).alias("DataLoadingBehaviorSettings"),
    ))
    found = tables.select(F.col("position").alias("id"), *TABLE, "row_count", "repeated_ids", "undated_rows", "load_behavior", document.alias("config"), name.alias("name"))
    lake.store.publish("control.onboarded", found)
    found = lake.store.read("control.onboarded")
    lake.store.append(lake.config_table, found.select("id", "source_name", F.col("name").alias("table_name"), "config").select(*CONFIG_COLUMNS))
    return found.drop("name")
