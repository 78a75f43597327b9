"""Control-table operators against plain-Python readings of the same JSON."""

import json

import pytest

from quayside.config import control

ENV_NAME = __import__("re").compile(r"^[A-Z][A-Z0-9_]*$")


def _load(text):
    """The document as Python data when it is a valid object or array, else None."""
    if text is None:
        return None

    def no_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    def reject(_):
        raise ValueError("constant")

    try:
        value = json.loads(text, object_pairs_hook=no_dupes, parse_constant=reject)
    except ValueError:
        return None
    return value if isinstance(value, (dict, list)) else None


def _obj(text):
    v = _load(text)
    return v if isinstance(v, dict) else None


def _get(doc, *path, kind=str):
    for p in path:
        if not isinstance(doc, dict) or p not in doc:
            return None
        doc = doc[p]
    if kind is int:
        return doc if isinstance(doc, int) and not isinstance(doc, bool) and -2**31 <= doc < 2**31 else None
    return doc if isinstance(doc, kind) else None


def _keys(text):
    if text is None:
        return None
    return [n.strip(" ") for n in text.split(",") if n.strip(" ") != ""]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def config_rows(request, spark, data_root):
    df = spark.read.parquet(f"{data_root / request.param}/control_config.parquet")
    return df, df.collect()


def test_filter_valid_json(config_rows):
    df, rows = config_rows
    want = sorted(r.id for r in rows if _load(r.config) is not None)
    assert sorted(r.id for r in control.filter_valid_json(df).collect()) == want


def test_parse_config(config_rows):
    df, rows = config_rows
    got = {r.id: r for r in control.parse_config(df).collect()}
    for r in rows:
        doc = _obj(r.config)
        g = got[r.id]
        assert g.is_valid_json == (doc is not None)
        beh = "DataLoadingBehaviorSettings"
        assert g.load_behavior == _get(doc, beh, "dataLoadingBehavior")
        assert g.source_table == _get(doc, "SourceObjectSettings", "table")
        assert g.file_name == _get(doc, "SinkObjectSettings", "fileName")
        assert g.lookback_days == _get(doc, beh, "watermarkLookbackDays", kind=int)
        assert g.primary_key == _keys(_get(doc, beh, "primaryKey"))


def test_validate_configs(config_rows):
    df, rows = config_rows
    got = {r.id: r.reason for r in control.validate_configs(df).collect()}
    seen_pairs, landings = {}, {}
    for r in sorted(rows, key=lambda r: r.id):
        doc = _obj(r.config)
        beh = _get(doc, "DataLoadingBehaviorSettings", "dataLoadingBehavior")
        wm = _get(doc, "DataLoadingBehaviorSettings", "watermarkColumnName")
        keys = _keys(_get(doc, "DataLoadingBehaviorSettings", "primaryKey")) or []
        parts = (_get(doc, "SinkObjectSettings", "fileSystem"), _get(doc, "SinkObjectSettings", "directory"),
                 _get(doc, "SinkObjectSettings", "fileName"), _get(doc, "SourceObjectSettings", "schema"),
                 _get(doc, "SourceObjectSettings", "table"))
        pair = (r.source_name, r.table_name)
        if doc is None:
            want = "invalid_json"
        elif beh not in ("full", "incr"):
            want = "unknown_behavior"
        elif beh == "incr" and (wm is None or wm.strip(" ") == ""):
            want = "missing_watermark"
        elif beh == "incr" and not keys:
            want = "missing_key"
        elif pair in seen_pairs:
            want = "duplicate_table"
        elif None not in parts and parts in landings:
            want = "duplicate_landing"
        else:
            want = None
        if None not in pair:
            seen_pairs.setdefault(pair, r.id)
        if doc is not None and beh in ("full", "incr") and None not in parts:
            landings.setdefault(parts, r.id)
        assert got[r.id] == want, (r.id, r.config)


def test_mask_config_secrets(config_rows):
    df, rows = config_rows
    got = {r.id: r for r in control.mask_config_secrets(df).collect()}
    for r in rows:
        doc = _obj(r.config)
        g = got[r.id]
        if doc is None:
            assert g.config is None and g.had_secret is None
            continue
        pw = doc.get("SourceObjectSettings", {}).get("password") if isinstance(doc.get("SourceObjectSettings"), dict) else None
        secret = pw is not None and not (isinstance(pw, str) and ENV_NAME.match(pw))
        assert g.had_secret == secret
        out = json.loads(g.config)
        if secret:
            doc["SourceObjectSettings"]["password"] = None
        assert out == doc


def test_modify_json_sets_lookback_and_keeps_the_rest(config_rows):
    df, rows = config_rows
    got = {r.id: r.config for r in control.set_incremental_lookback(df, -1).collect()}
    for r in rows:
        doc = _obj(r.config)
        if doc is not None and _get(doc, "DataLoadingBehaviorSettings", "dataLoadingBehavior") == "incr":
            doc["DataLoadingBehaviorSettings"]["watermarkLookbackDays"] = -1
            assert json.loads(got[r.id]) == doc
        else:
            assert got[r.id] == r.config


def test_key_columns_and_conflicts(config_rows):
    df, rows = config_rows
    want = []
    paths = {}
    for r in rows:
        doc = _obj(r.config)
        if _get(doc, "DataLoadingBehaviorSettings", "dataLoadingBehavior") == "incr":
            for i, k in enumerate(_keys(_get(doc, "DataLoadingBehaviorSettings", "primaryKey")) or []):
                want.append((r.id, i + 1, k))
        parts = [_get(doc, "SinkObjectSettings", "fileSystem"), _get(doc, "SinkObjectSettings", "directory"),
                 _get(doc, "SourceObjectSettings", "schema"), _get(doc, "SourceObjectSettings", "table"),
                 _get(doc, "SinkObjectSettings", "fileName")]
        if doc is not None and None not in parts:
            paths.setdefault("/".join(parts), []).append(r.id)
    got = sorted((r.id, r.position, r.key_column) for r in control.config_key_columns(df).collect())
    assert got == sorted(want)
    conflicts = {r.landing_path: list(r.ids) for r in control.conflicting_landing_paths(df).collect()}
    assert conflicts == {p: sorted(ids) for p, ids in paths.items() if len(ids) >= 2}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def copy_docs(request, spark, data_root):
    df = spark.read.parquet(f"{data_root / request.param}/copy_task_docs.parquet")
    return df, df.collect()


def _flag(v):
    if v is True or v == 1 and not isinstance(v, bool) and isinstance(v, int):
        return True
    if v is False or v == 0 and not isinstance(v, bool) and isinstance(v, int):
        return False
    return None


def test_register_tables_numbers_accepted_rows(spark):
    config = spark.createDataFrame([(5, "s", "a", "{}"), (9, "s", "b", "{}")], "id bigint, source_name string, table_name string, config string")
    new = spark.createDataFrame([(1, "t", "a", "{}"), (2, "s", "a", "{}"), (3, "t", "b", "{}"), (4, "t", "a", "{}")],
                                "seq int, source_name string, table_name string, config string")
    accepted, rejected = control.register_tables(config, new)
    assert [(r.id, r.source_name, r.table_name) for r in accepted.collect()] == [(10, "t", "a"), (11, "t", "b")]
    assert sorted(r.seq for r in rejected.collect()) == [2, 4]


def test_absent_behaviour_and_odd_passwords(spark):
    import json

    from quayside.config.control import config_settings, mask_config_secrets, validate_configs

    # Passwords made up for the test.
    settings = [{"SourceObjectSettings": {"password": p}, "DataLoadingBehaviorSettings": b} for p, b in [
        ("ERP_PASSWORD", {}), ("HUNTER2\n", {"dataLoadingBehavior": None}), ("hunter2", {"dataLoadingBehavior": 1})]]
    config = spark.createDataFrame([(i, "s", f"t{i}", json.dumps(c)) for i, c in enumerate(settings)], "id long, source_name string, table_name string, config string")
    assert {r.reason for r in validate_configs(config).collect()} == {"unknown_behavior"}
    assert [r.had_secret for r in mask_config_secrets(config).orderBy("id").collect()] == [False, True, True]
    assert [r.password_setting for r in config_settings(config).orderBy("id").collect()] == ["ERP_PASSWORD", None, None]


def test_second_config_of_a_target_is_rejected(spark):
    def config(schema="dest", table="t", behavior="full"):
        sink = {"targetSchema": schema, "targetTable": table}
        return json.dumps({"SinkObjectSettings": sink, "DataLoadingBehaviorSettings": {"dataLoadingBehavior": behavior}})

    rows = [
        (1, "a", "bad", config(behavior="Full")), (2, "a", "first", config()), (3, "a", "second", config(behavior="incr")),
        (4, "b", "other source", config()), (5, "a", "other case", config(table="T")), (6, "a", "no table", config(table=None)),
        (7, None, "no source", config()), (8, None, "no source either", config()), (9, "a", "not JSON", "{"),
    ]
    df = spark.createDataFrame(rows, "id bigint, source_name string, table_name string, config string")
    got = control.target_conflicts(control.config_settings(df)).collect()
    assert [tuple(r) for r in got] == [(3, "a", "second", "dest", "t", 2)]
