"""Runs over all jointly delivered tables against loading them one by one in Python."""

import json
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from quayside.catalog import config_reports, load_jobs
from quayside.catalog.erp_core import RUN_BATCH_ID, table
from quayside.config.control import validate_configs
from quayside.functions.batch_ids import BATCH_ID_PY_FORMAT

ROWS = "source_name string, schema_name string, table_name string, row_id long, changed_at timestamp_ntz, body string"
TARGET_ROWS = "source_name string, target_schema string, target_table string, row_id long, changed_at timestamp_ntz, body string, row_extract_dttm string, batch_exec_date string"


def moment(text):
    try:
        return datetime.strptime(text, BATCH_ID_PY_FORMAT)
    except ValueError:
        return None


class Tables:
    """The data set's tables as Python lists, grouped as one load after the other needs them."""

    def __init__(self, spark, data_dir):
        read = lambda name: table(spark, data_dir, name).collect()
        self.log = read("run_log")
        verdicts = {r.id: r.is_valid for r in validate_configs(table(spark, data_dir, "control_config")).collect()}
        taken = {r.id for r in config_reports.target_conflicts(spark, data_dir).collect()}
        self.configs = {}
        for r in sorted(read("control_config"), key=lambda r: r.id):
            good = verdicts[r.id] and r.id not in taken
            self.configs.setdefault((r.source_name, r.table_name), json.loads(r.config) if good else None)
        self.source, self.target = defaultdict(list), defaultdict(list)
        for r in read("source_rows"):
            self.source[r[:3]].append((r.row_id, r.changed_at, r.body))
        for r in read("target_rows"):
            self.target[r.source_name, r.target_schema, r.target_table].append((r.row_id, r.changed_at, r.body))

    def watermark(self, pair):
        return max((r.last_success_exec_date for r in self.log if (r.source_name, r.table_name) == pair), default="-1")

    def batch(self, source):
        latest = max((r.exec_date for r in self.log if r.source_name == source), default=None)
        failed = any(r.status == "Failed" for r in self.log if r.source_name == source and r.exec_date == latest)
        return latest if failed else RUN_BATCH_ID

    def places(self, source, config):
        s, t = config["SourceObjectSettings"], config["SinkObjectSettings"]
        return (source, s["schema"], s["table"]), (source, t["targetSchema"], t["targetTable"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_sources_load_as_if_one_by_one(spark, data_root, folder):
    data_dir = str(data_root / folder)
    known, wanted = Tables(spark, data_dir), {}
    for (source, name), config in known.configs.items():
        if source == "erp_core":
            continue
        mark, batch, size = known.watermark((source, name)), known.batch(source), None
        if config:
            place, target = known.places(source, config)
            rows, old = known.source.get(place, []), known.target.get(target, [])
            how = config["DataLoadingBehaviorSettings"]
            if rows and (how["dataLoadingBehavior"] == "full" or mark == "-1"):
                size = len(rows)
            elif rows and moment(mark):
                since = moment(mark) + timedelta(days=how.get("watermarkLookbackDays") or 0)
                staged = [r for r in rows if r[1] and r[1] >= since] if old else rows
                size = len(staged) + sum(r[0] not in {s[0] for s in staged} for r in old)
        wanted[source, name] = ("Failed", batch, mark, None) if size is None else ("Success", batch, batch, size)
    got = {tuple(r[:2]): tuple(r[2:]) for r in load_jobs.all_sources_ingest(spark, data_dir).collect()}
    core = {k: got.pop(k) for k in list(got) if k[0] == "erp_core"}
    assert got == wanted
    assert all(r[0] == "Success" and r[3] > 0 for r in core.values()) and len(core) == 3


def config(source, name, behavior="incr", target=None):
    doc = {
        "SourceObjectSettings": {"schema": "app", "table": name},
        "SinkObjectSettings": {"fileSystem": "raw", "directory": source, "fileName": name, "targetSchema": "dest", "targetTable": target or name},
        "DataLoadingBehaviorSettings": {"dataLoadingBehavior": behavior, "primaryKey": "row_id", "watermarkColumnName": "changed_at"},
    }
    return json.dumps(doc)
