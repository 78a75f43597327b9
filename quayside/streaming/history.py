"""The change history of landed rows, kept up to date from the landing stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.history import versions_of
from quayside.operators.landing import BATCH, EXTRACT
from quayside.sinks.ranges import RANGE, choose_layout, range_of, touched_ranges
from quayside.sinks.tables import TableStore
from quayside.streaming.landed import run_available


def stream_history(stream: DataFrame, store: TableStore, name: str, checkpoint: str, key: str = "order_id", rows_per_range: int = 1_000_000) -> DataFrame:
    """Keep in ``name`` every version of every row, with the batches between which it was valid.

    Beside the history, ``{name}.states`` keeps what each batch's last landing held, so an
    older batch that arrives late splits or joins stored versions, and a second landing replaces the first.  A
    micro-batch rewrites the key ranges it touches, of the history in one step.  Neither the order
    of files nor a file delivered twice changes the result: every step can run again.
    """
    states, landings = f"{name}.states", f"{name}.landings"
    values = [c for c in stream.columns if c not in (key, BATCH, EXTRACT)]

    def apply(batch: DataFrame, _epoch: int) -> None:
        arrived = batch.groupBy(key, BATCH, EXTRACT).agg(F.max(F.struct(*values)).alias("state"))
        store.publish(f"{name}.arrived", arrived)
        arrived = store.read(f"{name}.arrived")
        last = arrived.groupBy(BATCH).agg(F.max(EXTRACT).alias("last"))
        if store.exists(states):
            known = store.read(landings)
            again = known.withColumnRenamed("last", "before").join(last, BATCH).where("last > before").select(BATCH)
            last = known.unionByName(last).groupBy(BATCH).agg(F.max("last").alias("last"))
            replaced = store.read(states).join(again, BATCH, "left_semi")
            layout = store.layout(states)
            touched = touched_ranges(store, states, arrived.select(key).union(replaced.select(key)))
            arrived = store.read_some(states, touched).unionByName(arrived)
        else:
            layout, touched = choose_layout(arrived, key, rows_per_range), None
        current = arrived.join(last, BATCH).where(F.col(EXTRACT) == F.col("last")).groupBy(key, BATCH, EXTRACT).agg(F.max("state").alias("state"))
        store.publish(f"{name}.current", current)
        current = store.read(f"{name}.current")
        store.replace_parts(states, current.withColumn(RANGE, range_of(layout)), RANGE, touched, layout)
        store.replace_parts(name, versions_of(current, key).withColumn(RANGE, range_of(layout)), RANGE, touched, layout)
        # Last: a run that stops before this finds the replaced landings again.
        store.publish(landings, last)

    run_available(stream.writeStream.foreachBatch(apply), checkpoint)
    return store.read(name)
