"""Physical plans: filters reach the scan, and no report runs Python per row or pairs all rows."""

import inspect

import pytest

from quayside.catalog import config_reports, landing_reports, merge_reports, runlog_reports, source_reports

MODULES = [config_reports, landing_reports, merge_reports, runlog_reports, source_reports]
READ_ONLY = [
    fn for m in MODULES for name, fn in inspect.getmembers(m, inspect.isfunction)
    if fn.__module__ == m.__name__ and not name.startswith("_")
    and name not in {"landed_orders", "last_landed_batch", "config_verdicts", "copy_task_rows",
                     "quarantined_landed_rows", "orders_target_recovered", "orders_upserted",
                     "orders_target_from_stage"}
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", READ_ONLY, ids=[f.__name__ for f in READ_ONLY])
def test_reports_stay_in_the_jvm_without_cartesian_products(spark, small_dir, report):
    plan = _plan(report(spark, small_dir))
    for bad in FORBIDDEN:
        assert bad not in plan, bad


def test_watermark_reaches_the_parquet_scan(spark, small_dir):
    plan = _plan(source_reports.changed_orders(spark, small_dir))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2026-06-29T02:28:47)]" in plan


def test_source_query_prunes_columns_and_pushes_filter(spark, small_dir):
    plan = _plan(source_reports.german_orders(spark, small_dir))
    assert "EqualTo(ship_country,DE)" in plan
    read_schema = plan.split("ReadSchema: ", 1)[1]
    assert read_schema.startswith("struct<order_id:bigint,customer_code:string,order_date:timestamp_ntz,freight:double,ship_")
    assert "ship_name" not in read_schema and "employee_id" not in read_schema


def test_newest_row_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(landing_reports.newest_landed_orders(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan
