"""Tables that arrive late, skewed, in folders or in changing types."""

import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.catalog import load_jobs
from quayside.catalog.erp_core import LANDED_ORDERS_DDL
from quayside.jobs.schemas import unify_landed
from quayside.operators.history import version_history
from quayside.sinks.tables import TableStore
from quayside.sources.balanced import balanced_bounds, range_conditions, range_sizes, read_in_ranges
from quayside.streaming.history import stream_history
from quayside.streaming.landed import landed_stream

LANDED = "order_id long, v string, n int, row_extract_dttm string, batch_exec_date string"
FIELDS = "source_name string, table_name string, batch_exec_date string, row_id long, fields array<struct<name string, type string, value string>>"


def landings(rng):
    """Made-up landings: (batch, extract time, rows); some batches land twice, with other rows."""
    for batch in range(8):
        for landing in range(rng.choice([1, 1, 2])):
            rows = [(rng.randrange(12) * 50, rng.choice(["a", "b", None]), rng.choice([1, 2]), f"{batch}-{landing}", f"b{batch}") for _ in range(6)]
            yield rows + rows[:1]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_arrival_gives_the_same_history(spark, scratch, seed):
    rng = random.Random(seed)
    files = list(landings(rng))
    whole = spark.createDataFrame([r for rows in files for r in rows], LANDED)
    rng.shuffle(files)
    store, wanted = TableStore(spark, f"{scratch}/tables"), {tuple(r) for r in version_history(whole).collect()}
    # The first file comes once more at the end, under another name.
    for i in range(0, len(files) + 1, 4):
        for rows in (files + files[:1])[i:i + 4]:
            spark.createDataFrame(rows, LANDED).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        history = stream_history(landed_stream(spark, f"{scratch}/landing", LANDED), store, "h", f"{scratch}/checkpoint", rows_per_range=10)
    assert {tuple(r) for r in history.collect()} == wanted
    assert history.count() == len(wanted) and len(store.parts("h")) > 1


def test_batches_of_changing_types_fit_one_target(spark, scratch):
    rows = [
        ("s", "t", "b1", 1, [("Amount", "int", "7"), ("gone", "boolean", "true")]),
        ("s", "t", "b2", 1, [("AMOUNT", "bigint", "9000000000000000001"), ("day", "date", "2026-01-02")]),
        ("s", "t", "b3", 2, [("amount", "decimal(8,3)", "12345.678"), ("day", "timestamp", "2026-01-02 03:04:05"), (None, "string", "x")]),
        ("s", "t", "b3", 2, [("amount", "decimal(8,3)", None), ("day", "timestamp", None)]),
        ("s", "clash", "b1", 1, [("a", "int", "1"), ("b", "string", "x")]), ("s", "clash", "b2", 1, [("a", "date", "2026-01-01")]),
        ("s", "wide", "b1", 1, [("a", "decimal(38,0)", "1")]), ("s", "wide", "b2", 1, [("a", "decimal(2,1)", "1.5")]),
        ("s", "odd", "b1", 1, [("a", "Int", "1"), ("c", None, None), ("d", "decimal(2,5)", "0")]),
    ]
    store = TableStore(spark, scratch)
    store.publish("unified.s.clash", spark.range(3))
    got = {(r.table_name, r.column_name): (r.target_type, r.first_batch, r.value_count) for r in unify_landed(store, spark.createDataFrame(rows, FIELDS)).collect()}
    assert got == {
        ("t", "amount"): ("decimal(22,3)", "b1", 3), ("t", "gone"): ("boolean", "b1", 1), ("t", "day"): ("timestamp", "b2", 2),
        ("clash", "a"): (None, "b1", 2), ("clash", "b"): ("string", "b1", 1), ("wide", "a"): (None, "b1", 2),
        ("odd", "a"): (None, "b1", 1), ("odd", "c"): (None, "b1", 0), ("odd", "d"): (None, "b1", 1),
    }
    target = store.read("unified.s.t")
    assert sorted(map(tuple, target.select("landed_batch", "landed_row_id", "amount", "day", "gone").collect()), key=str) == sorted([
        ("b1", 1, Decimal("7.000"), None, True), ("b2", 1, Decimal("9000000000000000001.000"), datetime(2026, 1, 2), None),
        ("b3", 2, Decimal("12345.678"), datetime(2026, 1, 2, 3, 4, 5), None), ("b3", 2, None, None, None)], key=str)
    assert store.read("unified.s.clash").count() == 3 and not store.exists("unified.s.wide") and not store.exists("unified.s.odd")


def test_ten_times_the_landed_tables_take_as_many_jobs(spark, scratch):
    jobs = []
    for tables in (3, 30):
        store = TableStore(spark, f"{scratch}/{tables}")
        rows = [("s", f"t{i}", "b1", i, [("a", "int", str(i)), (f"c{i % 3}", "date", "2026-01-02")]) for i in range(tables)]
        start = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()
        unify_landed(store, spark.createDataFrame(rows, FIELDS))
        jobs.append(spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs() - start)
        for i in range(tables):
            target = store.read(f"unified.s.t{i}")
            assert target.columns == ["landed_row_id", "landed_batch", "a", f"c{i % 3}"]
        assert tuple(target.first())[:3] == (tables - 1, "b1", tables - 1)
    assert jobs[1] < 1.5 * jobs[0]


def skewed(spark, kind):
    x = F.rand(5)
    return spark.range(60_000).select({
        "even": F.col("id"), "powers": F.floor(1 / (x + 1e-6)), "one": F.lit(7).cast("long"),
        "heavy": F.when(x < 0.4, 500).when(x < 0.5, 501).when(x < 0.53, 900).otherwise(F.col("id") % 1000).cast("long"),
        "negative": -F.floor(F.pow(x * 100, 3)), "few": F.floor(x * 20),
    }[kind].alias("k"))


@pytest.mark.parametrize("kind", ["even", "powers", "one", "heavy", "negative", "few"])
def test_ranges_are_even_whatever_the_skew(spark, kind):
    rows = skewed(spark, kind)
    bounds = balanced_bounds(rows, "k", 32)
    sizes = range_sizes(read_in_ranges(rows, "k", bounds), "k").orderBy("range_no").collect()
    assert [r.range_no for r in sizes] == list(range(1, len(sizes) + 1)) and len(sizes) <= 32
    assert sum(r.row_count for r in sizes) == 60_000
    assert all(a.upper_id < b.lower_id for a, b in zip(sizes, sizes[1:]))
    assert all(r.row_count <= 60_000 / 16 or r.lower_id == r.upper_id for r in sizes)
    held = [rows.where(c).count() for c in range_conditions("k", bounds, "`")]
    assert [n for n in held if n] == [r.row_count for r in sizes]


def test_an_empty_table_has_no_ranges(spark):
    rows = spark.range(0)
    assert range_sizes(read_in_ranges(rows, "id", balanced_bounds(rows, "id", 32)), "id").count() == 0


@pytest.fixture()
def landed_in_files(spark, scratch):
    """A data folder whose landed orders are a folder of two files: order 1 in both batches, order 2 in the first."""
    for order, batch, city in ((1, "2026-01-01-00-00-00", "A"), (2, "2026-01-01-00-00-00", "A"), (1, "2026-01-02-00-00-00", "B")):
        row = spark.range(1).select(*[
            F.lit({"order_id": order, "batch_exec_date": batch, "row_extract_dttm": batch, "ship_city": city}.get(f.name)).cast(f.dataType).alias(f.name)
            for f in StructType.fromDDL(LANDED_ORDERS_DDL)])
        row.write.mode("append").parquet(f"{scratch}/data/landed_orders.parquet")
    return f"{scratch}/data"


def test_batch_counts_of_landed_folder(spark, landed_in_files):
    counts = load_jobs.batch_counts_streamed(spark, landed_in_files)
    assert sorted(map(tuple, counts.collect())) == [("2026-01-01-00-00-00", 2, 2), ("2026-01-02-00-00-00", 1, 1)]


def test_newest_orders_of_landed_folder(spark, landed_in_files):
    newest = load_jobs.newest_orders_streamed(spark, landed_in_files)
    assert sorted(map(tuple, newest.select("order_id", "ship_city").collect())) == [(1, "B"), (2, "A")]


def test_order_versions_of_landed_folder(spark, landed_in_files):
    versions = load_jobs.order_versions_streamed(spark, landed_in_files)
    assert sorted(map(tuple, versions.select("order_id", "ship_city", "is_current").collect())) == [(1, "A", False), (1, "B", True), (2, "A", True)]
