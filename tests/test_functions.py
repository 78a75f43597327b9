import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.functions.batch_ids import format_batch_id, is_batch_id, parse_batch_id
from quayside.functions.json_text import is_json_array, is_json_document, is_json_object


def _strict_json(text):
    """Python strict parser answer: one RFC 8259 object or array, no repeated key."""
    if text is None:
        return False

    def no_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    def reject_constant(_):
        raise ValueError("not JSON")

    try:
        value = json.loads(text, object_pairs_hook=no_dupes, parse_constant=reject_constant)
    except (ValueError, RecursionError):
        return False
    stripped = text.strip(" \t\n\r")
    return isinstance(value, (dict, list)) and stripped[:1] in ("{", "[")


SAMPLES = [
    '{"a":1}', "[1]", "1", "{a:1}", "{'a':1}", '{"a":1} x', "{},{}", '{"a":1,"a":2}', "", None,
    ' {"a":1} ', '{"a":NaN}', '{"a":01}', '{"a":1,}', "[1,]", '{"a":"x\ty"}', '{"a":1}/*c*/',
    '{"a":{"b":1,"b":2}}', '[{"a":1,"a":1}]', '{"a":-0.5e3}', '{"a":"\\u00e9"}', '{"a":.5}',
    '{"a":+1}', '{"a":1}\n', "\t[ ]\r\n", '{"a":true,"b":null}', '{"a":Infinity}', '{"a":"\\x"}',
    "[1 2]", '{"a":1 "b":2}', '"str"', "null", '{"a":1}}', "[[1]]]", '{"A":1,"a":2}', '{"":1}',
    '\xa0{"a":1}', "{},0],[", '{"a":[1,{"b":2}]}', "[]", "{}", "[{}]", '{"a":"]"}', '{"a":"},{"}',
    '{"a":1,"\\u0061":2}', '{"a":1e400}', '\ufeff{"a":1}', '{"a":"\\ud800"}', "[" * 600 + "]" * 600,
    '{"a":-}', '{"a":1.}', '{"a":1e}', '{"a":tru}', '{"a":"\x1f"}', '{"a" :1 }', "[\xa0]",
]


def test_json_validity_matches_strict_parser_on_edge_cases(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(SAMPLES)], "i int, s string")
    got = {r.i: r.v for r in df.select("i", is_json_document("s").alias("v")).collect()}
    for i, s in enumerate(SAMPLES):
        assert got[i] == _strict_json(s), s


def test_object_and_array_checks_split_documents(spark):
    df = spark.createDataFrame([('{"a":1}',), ("[1]",), ("1",)], "s string")
    got = [(r.o, r.a) for r in df.select(is_json_object("s").alias("o"), is_json_array("s").alias("a")).collect()]
    assert got == [(True, False), (False, True), (False, False)]


_PIECES = ['{', '}', '[', ']', '"a"', '"b"', ':', ',', '1', 'true', 'null', ' ', "'", 'x', '"', '0.5', '-', 'e']


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from(_PIECES), min_size=1, max_size=12))
def test_json_validity_on_random_token_soup(spark, pieces):
    text = "".join(pieces)
    got = spark.createDataFrame([(text,)], "s string").select(is_json_document("s")).first()[0]
    assert got == _strict_json(text), text


def test_batch_id_parsing(spark):
    values = ["2019-05-17-11-25-51", "-1", None, "1933", "2026-02-30-01-00-00", "2026-06-30-24-00-00",
              "2026-6-3-1-1-1", "2026-06-30-02-00-05x", "2026-06-30-23-59-59", "2026-06-30-13-55-00"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", parse_batch_id("v").alias("t"), is_batch_id("v").alias("ok")).collect()
    parsed = {r.v: (str(r.t) if r.t else None, r.ok) for r in got}
    assert parsed["2019-05-17-11-25-51"] == ("2019-05-17 11:25:51", True)
    assert parsed["2026-06-30-13-55-00"] == ("2026-06-30 13:55:00", True)
    for bad in ["-1", "1933", "2026-02-30-01-00-00", "2026-06-30-24-00-00", "2026-6-3-1-1-1", "2026-06-30-02-00-05x"]:
        assert parsed[bad] == (None, False), bad
    assert [r.ok for r in got if r.v is None] == [False]


def test_batch_id_round_trip(spark):
    rng = random.Random(7)
    ids = [f"20{rng.randint(10, 40)}-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}-"
           f"{rng.randint(0, 23):02d}-{rng.randint(0, 59):02d}-{rng.randint(0, 59):02d}" for _ in range(50)]
    df = spark.createDataFrame([(i,) for i in ids], "v string")
    back = [r[0] for r in df.select(format_batch_id(parse_batch_id("v"))).collect()]
    assert back == ids


def test_batch_ids_sort_like_times(spark):
    df = spark.createDataFrame([("2026-01-01-00-30-00",), ("2026-01-01-13-55-00",), ("2026-01-01-01-00-00",)], "v string")
    by_text = [r.v for r in df.orderBy("v").collect()]
    by_time = [r.v for r in df.orderBy(parse_batch_id("v")).collect()]
    assert by_text == by_time


def test_batch_id_with_a_line_feed_is_not_one(spark):
    from quayside.functions.batch_ids import is_batch_id

    row = spark.createDataFrame([("2026-01-01-02-00-00\n", "2026-01-01-02-00-00")], "a string, b string").select(is_batch_id("a"), is_batch_id("b"))
    assert tuple(row.first()) == (False, True)
