"""Run-log reports against plain-Python versions on random small logs."""

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.runlog.health import failure_streaks
from quayside.runlog.state import failed_table_count, last_success_watermark, latest_batch

LOG = "source_name string, table_name string, status string, exec_date string, last_success_exec_date string"
BATCHES = ["2024-01-01-00-00-00", "2024-01-02-00-00-00", "2024-01-03-00-00-00", "2024-01-04-00-00-00"]
entry = st.tuples(
    st.sampled_from(["s1", "s2"]), st.sampled_from(["a", "b", "c"]), st.sampled_from(["Success", "Failed"]),
    st.sampled_from(BATCHES), st.sampled_from(["-1"] + BATCHES + ["1933"]),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(entry, min_size=1, max_size=12))
def test_log_state_matches_brute_force(spark, rows):
    log = spark.createDataFrame(rows, LOG)
    latest = defaultdict(str)
    for s, _, _, e, _ in rows:
        latest[s] = max(latest[s], e)
    assert {r.source_name: r.latest_exec_date for r in latest_batch(log).collect()} == dict(latest)
    fails = {s: sum(1 for r in rows if r[0] == s and r[3] == e and r[2] == "Failed") for s, e in latest.items()}
    assert {r.source_name: r.failed_count for r in failed_table_count(log).collect()} == fails

    config = spark.createDataFrame([(1, "s1", "a", "{}"), (2, "s1", "z", "{}"), (3, "s2", "c", "{}")],
                                   "id bigint, source_name string, table_name string, config string")
    marks = {(r.source_name, r.table_name): r.watermark for r in last_success_watermark(config, log).collect()}
    for pair in [("s1", "a"), ("s1", "z"), ("s2", "c")]:
        stored = [r[4] for r in rows if (r[0], r[1]) == pair]
        assert marks[pair] == (max(stored) if stored else "-1")

    streaks = {(r.source_name, r.table_name): (r.streak, r.since_batch, r.last_batch) for r in failure_streaks(log).collect()}
    want = {}
    for pair in {(r[0], r[1]) for r in rows}:
        batches = sorted({r[3] for r in rows if (r[0], r[1]) == pair}, reverse=True)
        run = []
        for b in batches:
            statuses = {r[2] for r in rows if (r[0], r[1]) == pair and r[3] == b}
            if "Failed" in statuses and "Success" not in statuses:
                run.append(b)
            else:
                break
        if run:
            want[pair] = (len(run), run[-1], run[0])
    assert streaks == want


config_entry = st.tuples(st.sampled_from(["s1", "s2", "s3"]), st.sampled_from(["a", "b", "c"]))
