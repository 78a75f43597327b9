from datetime import datetime

from pyspark.sql import functions as F
from quayside.operators.rows import append_rows, delete_where, update_where

KEYED = "k1 int, k2 string, v string"
# Target and stage keys with a composite key, a NULL part and a repeated key (made up for the test).
TARGET = [(1, "a", "t"), (1, "b", "t"), (2, "a", "t"), (2, "b", "t"), (3, "c", "t"), (None, "a", "t")]
STAGE = [(1, "a", "s"), (2, "b", "s"), (None, "a", "s")]


def test_row_edits(spark):
    schema = "k int, ts timestamp_ntz, phase string, budget double"
    df = spark.createDataFrame([(1, datetime(2025, 1, 1), "a", 5.0), (2, None, "b", 6.0), (3, datetime(2027, 1, 1), "c", 7.0)], schema)
    cond = F.col("ts") < F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")
    updated = {r.k: (r.phase, r.budget) for r in update_where(df, cond, {"phase": "closed", "budget": 0.0}).collect()}
    assert updated == {1: ("closed", 0.0), 2: ("b", 6.0), 3: ("c", 7.0)}
    assert sorted(r.k for r in delete_where(df, cond).collect()) == [2, 3]
    assert delete_where(df).count() == 0
    swapped = df.select("budget", "phase", "ts", "k")
    assert append_rows(df, swapped).count() == 6


def test_landing_gaps_lists_missing_days(spark):
    from quayside.operators.landing import landing_gaps

    df = spark.createDataFrame([("2026-01-01-02-00-00",), ("2026-01-04-02-00-00",), ("2026-01-04-03-00-00",), ("1933",)], "batch_exec_date string")
    assert [str(r.missing_day) for r in landing_gaps(df).orderBy("missing_day").collect()] == ["2026-01-02", "2026-01-03"]


def test_jdbc_source_never_echoes_a_plaintext_password():
    import pytest

    from quayside.sources.tables import JdbcSource

    # A made-up plaintext password standing where a variable name belongs.
    source = JdbcSource(url="jdbc:derby:memory:none", password_env="s3cr3t-Value")
    with pytest.raises(ValueError) as err:
        source.secret()
    assert "s3cr3t" not in str(err.value)


def test_ordering_helpers_match_global_windows(spark):
    from pyspark.sql import Window

    from quayside.operators.ordering import number_rows, previous_distinct

    df = spark.range(500).select((F.col("id") * 7 % 211).cast("string").alias("b"), F.col("id"))
    got = {r.b: r.previous for r in previous_distinct(df, "b", partitions=6).collect()}
    distinct = sorted({r.b for r in df.collect()})
    assert got == {b: (distinct[i - 1] if i else None) for i, b in enumerate(distinct)}
    numbered = number_rows(df, "id", start=10, partitions=5)
    want = df.withColumn("position", F.row_number().over(Window.orderBy("id")) + 10)
    assert sorted((r.id, r.position) for r in numbered.collect()) == sorted((r.id, r.position) for r in want.collect())
