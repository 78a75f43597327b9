import json
import os

from pyspark.sql import functions as F

from quayside.jobs.lake import Lake
from quayside.runlog.health import failure_streaks, table_run_summary
from quayside.runlog.state import (
    failed_table_count,
    last_success_watermark,
    latest_batch,
    record_failure,
    record_success,
)

LOG = "source_name string, table_name string, status string, exec_date string, last_success_exec_date string"
CONFIG = "id bigint, source_name string, table_name string, config string"
B1, B2, B3 = "2024-01-01-00-00-00", "2024-01-02-00-00-00", "2024-01-03-00-00-00"
# A run log with two batches of two sources (made up for the test).
LOG_ROWS = [
    ("s1", "a", "Success", B1, B1), ("s1", "b", "Success", B1, B1), ("s1", "a", "Success", B2, B2),
    ("s1", "b", "Failed", B2, B1), ("s1", "c", "Failed", B2, "-1"), ("s2", "x", "Failed", B1, "-1"),
    ("s2", "x", "Success", B2, B2),
]


def _config(spark, pairs):
    return spark.createDataFrame([(i + 1, s, t, "{}") for i, (s, t) in enumerate(pairs)], CONFIG)


def test_watermarks_and_failure_counts(spark):
    log = spark.createDataFrame(LOG_ROWS, LOG)
    config = _config(spark, [("s1", "a"), ("s1", "b"), ("s1", "c"), ("s2", "x"), ("s2", "new")])
    marks = {(r.source_name, r.table_name): r.watermark for r in last_success_watermark(config, log).collect()}
    assert marks == {("s1", "a"): B2, ("s1", "b"): B1, ("s1", "c"): "-1", ("s2", "x"): B2, ("s2", "new"): "-1"}
    assert {r.watermark for r in last_success_watermark(config, log, first_load=True).collect()} == {"-1"}
    assert {r.source_name: r.latest_exec_date for r in latest_batch(log).collect()} == {"s1": B2, "s2": B2}
    assert {r.source_name: r.failed_count for r in failed_table_count(log).collect()} == {"s1": 2, "s2": 0}


def test_recording_outcomes(spark):
    log = spark.createDataFrame(LOG_ROWS + [LOG_ROWS[3]], LOG)
    outcomes = spark.createDataFrame([("s1", "b", B2), ("s1", "c", B2)], "source_name string, table_name string, exec_date string")
    after = record_success(log, outcomes)
    assert after.count() == 7
    rows = {(r.table_name, r.exec_date): (r.status, r.last_success_exec_date) for r in after.collect() if r.source_name == "s1"}
    assert rows[("b", B2)] == ("Success", B2) and rows[("c", B2)] == ("Success", B2)
    assert record_success(after, outcomes).count() == 7
    failed = record_failure(log, spark.createDataFrame([("s1", "a", B3), ("s9", "z", B3)], "source_name string, table_name string, exec_date string"))
    new = {(r.table_name): r.last_success_exec_date for r in failed.collect() if r.exec_date == B3}
    assert new == {"a": B2, "z": "-1"}


def test_streaks_and_summaries(spark):
    rows = [("s", "t", "Success", B1, B1), ("s", "t", "Failed", B2, B1), ("s", "t", "Failed", B3, B1),
            ("s", "u", "Failed", B1, "-1"), ("s", "u", "Success", B2, B2), ("s", "v", "Failed", B1, "-1"),
            ("s", "v", "Failed", B1, "-1")]
    log = spark.createDataFrame(rows, LOG)
    streaks = {r.table_name: (r.streak, r.since_batch, r.last_batch) for r in failure_streaks(log).collect()}
    assert streaks == {"t": (2, B2, B3), "v": (1, B1, B1)}
    summary = {r.table_name: (r.batches, r.successes, r.failures, r.last_success) for r in table_run_summary(log).collect()}
    assert summary["v"] == (1, 0, 1, None) and summary["t"] == (3, 1, 2, B1)


def _doc(table):
    return json.dumps({
        "SourceObjectSettings": {"schema": "app", "table": table, "password": "APP_PASSWORD"},
        "SinkObjectSettings": {"fileSystem": "raw", "directory": "s", "fileName": table,
                               "partitionColName": "exec_date", "targetSchema": "dest", "targetTable": table},
        "CopySourceSettings": {"partitionOption": "None", "sqlReaderQuery": "None"},
        "DataLoadingBehaviorSettings": {"dataLoadingBehavior": "full"},
    })


def test_recorded_parts_equal_successive_rewrites(spark, scratch):
    from quayside.runlog.state import apply_recorded_parts, record_outcomes

    base = spark.createDataFrame(LOG_ROWS + [LOG_ROWS[3]], LOG)
    part1 = spark.createDataFrame([("s1", "b", "Failed", B2, B1), ("s1", "d", "Success", B2, B2)], LOG)
    part2 = spark.createDataFrame([("s1", "b", "Success", B2, B2), ("s2", "x", "Failed", B3, B2)], LOG)
    rewritten = record_outcomes(record_outcomes(base, part1), part2)
    numbered = part1.withColumn("__part", F.lit(0)).unionByName(part2.withColumn("__part", F.lit(1)))
    assert sorted(apply_recorded_parts(base, numbered).collect()) == sorted(rewritten.collect())
    lake = Lake.at(spark, f"{scratch}/lake")
    lake.store.publish(lake.log_table, base)
    lake.store.append(lake.log_table, part1)
    lake.store.append(lake.log_table, part2)
    assert sorted(lake.log().collect()) == sorted(rewritten.collect())
    assert sorted(lake.compact_log().collect()) == sorted(rewritten.collect())
    assert lake.store.read_parts(lake.log_table)[1] is None


def test_log_plan_does_not_grow_with_its_parts(spark, scratch):
    lake = Lake.at(spark, f"{scratch}/lake")
    lake.store.publish(lake.log_table, spark.createDataFrame(LOG_ROWS, LOG))
    scans = []
    for day in range(1, 13):
        batch = f"2030-01-{day:02d}-00-00-00"
        lake.store.append(lake.log_table, spark.createDataFrame([("s1", "b", "Success", batch, batch)], LOG))
        scans.append(lake.log()._jdf.queryExecution().optimizedPlan().toString().count("Relation ["))
    assert len(set(scans)) == 1
    assert lake.log().where("exec_date >= '2030'").count() == 12
