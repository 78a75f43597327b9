"""Landing replays and newest-row reduction against step-by-step Python versions."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from quayside.operators.landing import apply_batches_after, replay_batches

SCHEMA = "order_id long, v int, row_extract_dttm string, batch_exec_date string"
BATCHES = ["2024-01-01-02-00-00", "2024-01-02-02-00-00", "2024-01-03-02-00-00"]
LANDINGS = ["x1", "x2"]
landed_row = st.tuples(st.integers(1, 4), st.integers(0, 3), st.sampled_from(LANDINGS), st.sampled_from(BATCHES))


def _sequential_upserts(target, landed):
    """Apply each batch's last landing as delete-by-key then insert, in batch order."""
    state = list(target)
    for batch in sorted({r[3] for r in landed}):
        rows = [r for r in landed if r[3] == batch]
        last = max(r[2] for r in rows)
        rows = [r for r in rows if r[2] == last]
        keys = {r[0] for r in rows}
        state = [r for r in state if r[0] not in keys] + rows
    return Counter(state)


@settings(max_examples=25, deadline=None)
@given(st.lists(landed_row, max_size=12), st.lists(st.tuples(st.integers(1, 6), st.integers(0, 3)), max_size=5))
def test_replays_equal_sequential_upserts(spark, landed_rows, target_rows):
    landed = spark.createDataFrame(landed_rows, SCHEMA)
    assert Counter(tuple(r) for r in replay_batches(landed).collect()) == _sequential_upserts([], landed_rows)
    target = [(k, v, "x0", "2023-12-31-02-00-00") for k, v in target_rows]
    got = apply_batches_after(spark.createDataFrame(target, SCHEMA), landed, "2023-12-31-02-00-00")
    assert Counter(tuple(r) for r in got.collect()) == _sequential_upserts(target, landed_rows)
