"""Reports over the control table and the file-copy documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.catalog.erp_core import SOURCE, erp_lake, table
from quayside.jobs.orchestrate import quarantine_configs
from quayside.session import work_dir
from quayside.sinks.tables import TableStore
from quayside.config import control, copy_tasks
from quayside.runlog.state import configured_table_count as _configured_table_count


def parse_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed settings of every table config."""
    return control.parse_config(table(spark, data_dir, "control_config"))


def valid_json_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control rows whose config is one valid JSON object or array."""
    return control.filter_valid_json(table(spark, data_dir, "control_config"))


def one_day_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incremental config given a one-day look-back (offset -1); others unchanged."""
    return control.set_incremental_lookback(table(spark, data_dir, "control_config"), -1)


def copy_task_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per task of every valid file-copy document; invalid documents are set aside."""
    docs = table(spark, data_dir, "copy_task_docs")
    _valid, invalid = copy_tasks.split_copy_documents(docs)
    TableStore(spark, work_dir(spark, "copy-docs")).publish("quarantine.copy_task_docs", invalid)
    return copy_tasks.shred_json_array(docs)


def copy_task_trigger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triggers of every enabled file-copy task."""
    return copy_tasks.copy_task_triggers(table(spark, data_dir, "copy_task_docs"))


def config_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict and first broken rule of every config; failing configs go to the quarantine table."""
    quarantine_configs(erp_lake(spark, data_dir, "config-quarantine", with_orders_target=False))
    return control.validate_configs(table(spark, data_dir, "control_config"))


def masked_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The control table with plaintext passwords removed."""
    return control.mask_config_secrets(table(spark, data_dir, "control_config"))


def incremental_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key columns of every incremental config, in declared order."""
    return control.config_key_columns(table(spark, data_dir, "control_config"))


def duplicate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables registered more than once."""
    return control.duplicate_config_entries(table(spark, data_dir, "control_config"))


def landing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configs whose extracts would land on the same file."""
    return control.conflicting_landing_paths(table(spark, data_dir, "control_config"))


def target_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configs that would write a target table which an earlier config of their source writes."""
    return control.target_conflicts(control.config_settings(table(spark, data_dir, "control_config")))


def erp_core_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The config rows of source erp_core."""
    return control.lookup_config(table(spark, data_dir, "control_config"), SOURCE)


def tables_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of config rows per source."""
    return _configured_table_count(table(spark, data_dir, "control_config"))
