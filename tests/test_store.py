"""What writers of one table do to each other, and which files a merge leaves alone."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quayside.jobs.lake import Lake
from quayside.jobs.loads import TableSpec, incremental_load
from quayside.sinks.tables import TableStore
from quayside.sources.tables import FileSource

LOG = "source_name string, table_name string, status string, exec_date string, last_success_exec_date string"


@pytest.fixture()
def store(spark, scratch):
    return TableStore(spark, f"{scratch}/tables")


def ids(df):
    return sorted(r[0] for r in df.collect())


def first_to_commit(monkeypatch, store, act):
    """Let ``act`` commit in the moment between the next writer's look at the table and its own commit."""
    look = store._newest_pointer

    def looked(name):
        found = look(name)
        monkeypatch.undo()
        act()
        return found

    def change(name, changed, whole=TableStore._change):
        monkeypatch.setattr(store, "_newest_pointer", looked)
        whole(store, name, changed)

    monkeypatch.setattr(store, "_change", change)


def test_two_appends_at_once_both_stay(spark, store, monkeypatch):
    store.publish("t", spark.range(1))
    first_to_commit(monkeypatch, store, lambda: store.append("t", spark.range(10, 12)))
    store.append("t", spark.range(20, 22))
    assert ids(store.read("t")) == [0, 10, 11, 20, 21]
    numbers = store.read_parts("t")[1].groupBy("id").agg(F.max("__part")).collect()
    assert dict(map(tuple, numbers)) == {10: 0, 11: 0, 20: 1, 21: 1}


def test_rows_appended_during_a_compaction_stay(spark, store, monkeypatch):
    store.publish("t", spark.range(1))
    store.append("t", spark.range(1, 2))
    first_to_commit(monkeypatch, store, lambda: store.append("t", spark.range(5, 6)))
    store.compact("t", lambda base, parts: base.unionByName(parts.drop("__part")))
    assert ids(store.read("t")) == [0, 1, 5]
    assert ids(store.read_parts("t")[0]) == [0, 1]
    store.append("t", spark.range(6, 7))
    assert ids(store.read("t")) == [0, 1, 5, 6]


def test_an_incremental_load_writes_only_what_changed(spark, scratch):
    spec = TableSpec("s", "t", "incr", "app", "t", "raw", "s", "t", "exec_date", "dest", "t", watermark_column="at", primary_key=("id",), lookback_days=-30)
    at = F.lit("2026-01-02 00:00:00").cast("timestamp_ntz")
    spark.range(1000).select("id", at.alias("at"), F.lit("a").alias("v")).write.parquet(f"{scratch}/one")
    changed = F.when(F.col("id") == 990, "b").otherwise("a")
    spark.range(1000).select("id", at.alias("at"), changed.alias("v")).write.parquet(f"{scratch}/two")
    lake = Lake.at(spark, f"{scratch}/lake", {"s": FileSource({"app.t": f"{scratch}/one"})})
    lake.rows_per_range, lake.write_only_changes = 100, True
    incremental_load(lake, spec, "2026-01-03-00-00-00", "-1", extract_time=datetime(2026, 1, 3))
    before = lake.store.parts("s.dest.t")
    lake.sources["s"] = FileSource({"app.t": f"{scratch}/two"})
    for _ in range(2):
        got = incremental_load(lake, spec, "2026-01-04-00-00-00", "2026-01-03-00-00-00", extract_time=datetime(2026, 1, 4))
        assert [tuple(r) for r in got.where("batch_exec_date > '2026-01-03-00-00-00'").select("id", "v").collect()] == [(990, "b")]
        assert got.count() == 1000
        assert sum(before[k] != v for k, v in lake.store.parts("s.dest.t").items()) == 1
