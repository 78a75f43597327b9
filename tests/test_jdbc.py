"""JDBC readers: the options sent to the database, checked without connecting."""

import pytest

from quayside.sources.tables import JdbcSource, jdbc_query_reader, jdbc_ranges_reader, jdbc_table_reader


def _options(reader) -> dict:
    text = reader._jreader.extraOptions().toString()
    body = text[text.index("(") + 1:-1]
    return dict(part.split(" -> ", 1) for part in body.split(", ") if " -> " in part)


@pytest.fixture()
def source(monkeypatch):
    # A made-up password in a made-up variable, for the test only.
    monkeypatch.setenv("QUAYSIDE_TEST_PASSWORD", "not-a-real-secret")
    return JdbcSource(url="jdbc:postgresql://db.example.invalid/erp", user="svc", password_env="QUAYSIDE_TEST_PASSWORD")


def test_table_reader_quotes_names_and_reads_the_secret(spark, source):
    opts = _options(jdbc_table_reader(spark, source, "sales", 'Order "Details"'))
    assert opts["dbtable"] == '"sales"."Order ""Details"""'
    assert opts["url"] == "jdbc:postgresql://db.example.invalid/erp"
    assert opts["user"] == "svc" and opts["password"] == "not-a-real-secret"
    assert opts["prefertimestampntz"] == "true"


def test_query_and_range_readers(spark, source):
    assert _options(jdbc_query_reader(spark, source, "SELECT 1"))["query"] == "SELECT 1"
    opts = _options(jdbc_ranges_reader(spark, source, "sales", "orders", "order_id", 1000000, 2000000, 16))
    assert (opts["partitioncolumn"], opts["lowerbound"], opts["upperbound"], opts["numpartitions"]) == (
        "order_id", "1000000", "2000000", "16")


def test_missing_variable_fails_without_naming_a_secret(spark, monkeypatch):
    monkeypatch.delenv("QUAYSIDE_ABSENT", raising=False)
    with pytest.raises(KeyError):
        jdbc_table_reader(spark, JdbcSource(url="jdbc:x:", password_env="QUAYSIDE_ABSENT"), None, "t")
