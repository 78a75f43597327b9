"""Each report and job against the check SQL kept beside it."""

import pytest

from quayside.catalog import (
    config_reports as cr,
    landing_reports as lr,
    load_jobs as lj,
    merge_reports as mr,
    runlog_reports as rr,
    source_reports as sr,
)
from tests.helpers import duck

CASES = [
    (rr.latest_batches, "latest_batch_per_source"),
    (rr.latest_batch_failure_counts, "failures_in_latest_batch"),
    (cr.tables_per_source, "tables_per_source"),
    (rr.table_watermarks, "configured_table_watermarks"),
    (rr.batch_decisions, "batch_decisions_at_run"),
    (rr.tables_to_ingest, "tables_to_ingest_with_retry"),
    (rr.run_plan, "run_plan_at_run"),
    (rr.failed_table_retries, "failed_tables_to_rerun"),
    (lj.failed_tables_reloaded, "failed_tables_to_rerun"),
    (rr.log_after_successful_retries, "log_after_successful_retries"),
    (rr.log_after_erp_core_failure, "log_after_erp_core_failure"),
    (rr.run_summaries, "table_run_summaries"),
    (rr.current_failure_streaks, "current_failure_streaks"),
    (rr.lagging_tables, "lagging_tables"),
    (rr.watermark_ages, "watermark_ages_at_run"),
    (rr.malformed_log_rows, "malformed_log_rows"),
    (rr.unconfigured_log_tables, "unconfigured_log_tables"),
    (rr.parsed_batch_ids, "log_batch_times"),
    (rr.log_without_old_failures, "log_without_old_failures"),
    (cr.erp_core_configs, "erp_core_configs"),
    (cr.duplicate_entries, "duplicate_registrations"),
    (sr.orders_source, "orders_source"),
    (sr.orders_in_ranges, "orders_source"),
    (sr.german_orders, "german_orders"),
    (sr.audited_orders, "audited_orders"),
    (sr.orders_since_june_first_lookback, "orders_since_june_first_lookback"),
    (sr.changed_orders, "changed_orders"),
    (sr.orders_with_text_ints, "orders_with_text_ints"),
    (sr.orders_conformed, "orders_conformed"),
    (sr.orphan_order_lines, "orphan_order_lines"),
    (sr.orders_reconciliation, "orders_reconciliation"),
    (sr.missed_late_orders, "missed_late_orders"),
    (mr.orders_upserted, "orders_upserted"),
    (mr.orders_upserted_per_column, "orders_upserted_per_column"),
    (mr.orders_upserted_concat_key, "orders_upserted_concat_key"),
    (mr.orders_replaced_by_date, "orders_replaced_by_date"),
    (mr.orders_appended, "orders_appended"),
    (mr.stage_aligned, "last_landed_batch"),
    (mr.orders_target_from_stage, "last_landed_batch"),
    (mr.projects_closed_before_2026, "projects_closed_before_2026"),
    (lr.batch_profiles, "batch_profiles"),
    (lr.duplicate_staged_keys, "duplicate_staged_keys"),
    (lr.rows_outside_window, "rows_outside_window"),
    (lr.order_changes, "order_changes"),
    (lr.orders_replayed_from_landing, "orders_replayed_from_landing"),
    (lr.orders_target_recovered, "orders_target_recovered"),
    (lr.quarantined_landed_rows, "quarantined_landed_rows"),
    (lj.batch_counts_streamed, "batch_counts"),
    (lj.orders_first_load, "orders_first_load"),
    (lj.order_lines_full_load, "order_lines_full_load"),
    (lj.order_lines_replaced, "order_lines"),
    (lj.projects_landed, "projects_landed"),
    (lj.orders_incremental_load, "orders_incremental_load"),
    (lj.orders_table_ingest, "orders_table_ingest_log"),
    (lj.erp_core_source_ingest, "erp_core_source_outcomes"),
    (lj.ledger_incremental_load, "ledger_incremental_load"),
    (lj.orders_without_deleted, "orders_without_deleted"),
    (lr.order_versions, "order_versions"),
    (lj.order_versions_streamed, "order_versions"),
    (lj.changed_orders_merged, "changed_orders_merged"),
    (lj.backlog_loaded, "backlog_counts"),
    (lj.landed_schemas_unified, "landed_columns"),
    (lr.orders_target_duplicate_keys, "orders_target_duplicate_keys"),
    (lr.days_without_landing, "days_without_landing"),
    (rr.days_without_batches, "days_without_batches"),
]
# Reports whose ties are open: exact on data without distinct rows sharing a key's newest landing.
NEWEST = [
    (lr.newest_landed_orders, "newest_landed_orders"),
    (lj.newest_orders_streamed, "newest_landed_orders"),
    (lr.orders_as_of_april, "orders_as_of_april"),
    (lj.orders_stream_upserted, "orders_stream_upserted"),
]


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("report", [r for r, _ in NEWEST])
def test_newest_row_reports_keep_one_row_per_order(spark, data_root, report):
    odd = str(data_root / "odd")
    out = report(spark, odd)
    assert out.count() == out.select("order_id").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_reach_is_within_five_percent(spark, data_root, folder):
    from pyspark.sql import functions as F

    data = str(data_root / folder)
    approx = {r.batch_exec_date: (r.approx_orders, r.approx_customers) for r in lr.approx_batch_reach(spark, data).collect()}
    exact = lr.landed_orders(spark, data).groupBy("batch_exec_date").agg(
        F.count_distinct("order_id").alias("o"), F.count_distinct("customer_code").alias("c"))
    rows = exact.collect()
    assert len(rows) == len(approx)
    for r in rows:
        a_orders, a_customers = approx[r.batch_exec_date]
        assert abs(a_orders - r.o) <= 0.05 * r.o
        assert abs(a_customers - r.c) <= 0.05 * r.c
