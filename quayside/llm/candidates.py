"""Long passages that stand in several documents, found without comparing documents.

Every text is reduced to marks: hashes picked by its own content, so that a long
passage has the same marks wherever it stands.  Only texts that share a mark with
another are searched any further; all others leave as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.slices import text_slices
from quayside.llm.storage import written, written_for_now

#: Copies have the same sum.
TEXT_SUM = "md5(cast(coalesce(text, '') AS binary))"
#: Tells apart different texts under one id.
VARIANT = "cast(conv(substring(text_sum, 1, 6), 16, 10) AS int)"
#: Documents without an id come after all others.
NO_ID = 2**63 - 1


def with_shared_marks(docs: DataFrame, marks: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], within: bool, slice_bytes: int) -> DataFrame:
    """Every row as doc_id, text, row (all other columns), variant, copy and shared.

    ``marks`` returns the marks of some texts and the number of the text that each belongs
    to.  ``shared`` holds a text's marks that also occur in another text or, with
    ``within``, twice in this one; it is null where there are none.  ``copy`` tells that the
    same text also has a smaller id; such rows share no marks.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=slice_bytes):
            found, text = marks(batch.column("text"))
            order = np.lexsort((found, text))
            found, text = found[order], text[order]
            new = np.ones(len(found), bool)
            new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
            again = np.diff(np.flatnonzero(new), append=len(new)) > 1
            ends = np.searchsorted(text[new], np.arange(batch.num_rows + 1))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x)) for x in (found[new].view(np.int64), again)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_sum"), *lists], names=["doc_id", "text_sum", "marks", "again"])

    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text", F.expr(TEXT_SUM).alias("text_sum"), rest.alias("row"))
    found = docs.select("doc_id", "text", "text_sum").mapInArrow(collect, "doc_id long, text_sum string, marks array<long>, again array<boolean>")
    with written_for_now(found, "marks") as rows:
        # Written before the texts are joined to it, so that marks and texts never take room together.
        known = written(_known_texts(rows, within), "shared-marks")
    copy = F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False))
    return docs.join(known, "text_sum", "left").select(
        "doc_id", "text", "row", "variant", copy.alias("copy"), F.when(~copy, F.col("shared")).alias("shared")
    )


def _known_texts(rows: DataFrame, within: bool) -> DataFrame:
    """Texts that have copies or shared marks: text_sum, variant, their smallest id and the marks."""
    # One row stands for all copies of a text.
    firsts = rows.groupBy("text_sum").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    alone = firsts.join(rows, "text_sum").where("doc_id = first_id").dropDuplicates(["text_sum", "doc_id"])
    each = alone.select("doc_id", F.expr(VARIANT).alias("variant"), F.explode(F.arrays_zip("marks", "again")).alias("m")).select("doc_id", "variant", F.col("m.marks").alias("mark"), "m.again")
    common = each.groupBy("mark").agg(F.count("*").alias("texts"), F.max("again").alias("again"))
    common = common.where((F.col("texts") > 1) | F.col("again") if within else F.col("texts") > 1)
    shared = each.join(common.select("mark"), "mark").groupBy("doc_id", "variant").agg(F.collect_list("mark").alias("shared"))
    known = firsts.withColumn("variant", F.expr(VARIANT)).join(shared.withColumnRenamed("doc_id", "first_id"), ["first_id", "variant"], "left")
    return known.where("shared IS NOT NULL OR first_id < last_id").select("text_sum", "first_id", "variant", "shared")


def without_spans(marked: DataFrame, spans: DataFrame, units: Callable[[bytes], int], least: int) -> DataFrame:
    """The rows of ``marked`` with ``kept`` (bytes left of the text) and n_spans (cuts made).

    ``spans`` has doc_id, variant, start and end in bytes, overlapping or not.  Copies with
    ``least`` units of text or more are cut as a whole.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, cuts = [], []
            for text, copy, spans in zip(*(batch.column(c).to_pylist() for c in ("text", "copy", "spans"))):
                data, pieces, at, n = (text or "").encode(), [], 0, 0
                if copy and units(data) >= least:
                    spans = [{"start": 0, "end": len(data)}]
                for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                    if start > at or not n:
                        pieces.append(data[at:start])
                        n += 1
                    at = max(at, end)
                kept.append(b"".join([*pieces, data[at:]]))
                cuts.append(n)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(kept, pa.binary()), pa.array(cuts, pa.int64())], names=["row", "kept", "n_spans"])

    by_text = written(spans.groupBy("doc_id", "variant").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "spans")
    searched = F.col("copy") | F.col("shared").isNotNull()
    touched = marked.where(searched).select("doc_id", "variant", "text", "copy", "row").join(by_text, ["doc_id", "variant"], "left")
    schema = marked.select("row", F.lit(b"").alias("kept"), F.lit(0).cast("long").alias("n_spans")).schema
    untouched = marked.where(~searched).select("row", F.coalesce("text", F.lit("")).cast("binary").alias("kept"), F.lit(0).cast("long").alias("n_spans"))
    return untouched.unionAll(touched.select("row", "text", "copy", "spans").mapInArrow(cut, schema))
