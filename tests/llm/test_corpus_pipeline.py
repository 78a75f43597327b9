"""The corpus pipeline and its stages on small made-up documents, odd ones included."""

import numpy as np
import pytest

import corpus_pipeline
from quayside.llm.language_mixture import identify_languages, sample_limits

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"
LETTERS = {"en": "abcdefgh", "de": "mnopqrst"}


def prose(seed, n, lang="en"):
    """Made-up words; each language has letters of its own."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list(LETTERS[lang]), rng.integers(3, 8))) for _ in range(n))


def rows(*texts, lang="en"):
    return [(i, t, lang, None, None if t is None else len(t), f"own {i}") for i, t in texts]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(0, prose(90, 30)), (1, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def run(stage, spark, folder, some):
    got = stage(spark, spark.createDataFrame(some, SCHEMA), folder)
    assert got.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    return sorted(map(tuple, got.collect()), key=str)


def test_languages_fill_missing_labels_and_leave_other_columns(spark, folder):
    learn = rows(*[(i, prose(i, 50)) for i in range(30)]) + rows(*[(i, prose(i, 50, "de")) for i in range(30, 60)], lang="de")
    some = learn + rows((100, prose(100, 40, "de")), (None, prose(101, 40)), (102, "12 34"), (103, None), (104, ""), (100, prose(100, 40, "de")), lang=None)
    got = run(corpus_pipeline.identify_languages, spark, folder, some)
    labelled = [(*r[:2], "de" if r[0] == 100 else "en", *r[3:]) for r in some if r[2] is None and r[0] in (100, None)]
    assert got == sorted(learn + labelled, key=str)


def test_one_near_duplicate_stays_also_under_one_id(spark, folder):
    text = prose(1, 200)
    near, other = text + " more", prose(2, 200)
    some = rows((1, text), (2, near), (3, text), (5, other), (5, other + " more"), (5, prose(3, 100)), (7, None), (8, ""), (8, " "), (None, near), (None, prose(4, 50)), (9, "x"), (9, "x"))
    got = run(corpus_pipeline.drop_near_duplicates, spark, folder, some)
    assert sorted(str(r[0]) for r in got) == sorted(map(str, [1, 5, 5, 7, 8, 8, None, 9]))
    assert sum(r[1] in (other, other + " more") for r in got) == 1


def test_repeated_passages_go(spark, folder):
    passage, start, end = prose(5, 60), prose(6, 20), prose(7, 20)
    some = rows((1, passage), (2, f"{start} {passage} {end}"), (3, passage), (None, f"{end} {passage}"), (4, None), (5, ""), (6, "a b"), (6, "a b"))
    got = {(r[0], " ".join(r[1].split())) for r in run(corpus_pipeline.cut_repeated_passages, spark, folder, some)}
    assert got == {(1, passage), (2, f"{start} {end}"), (None, end), (6, "a b")}


def test_leaked_documents_go_with_and_without_an_id(spark, folder):
    leak, clean = f"{prose(8, 9)} {prose(90, 30).upper()} {prose(9, 9)}", prose(10, 60)
    some = rows((1, leak), (None, leak), (None, clean), (2, clean), (2, clean), (3, None), (4, ""))
    assert run(corpus_pipeline.drop_benchmark_leaks, spark, folder, some) == sorted([r for r in some if r[1] != leak], key=str)


def test_all_stages_take_an_empty_table(spark, folder):
    docs = none = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
    assert docs.count() == 0


def test_whole_run_packs_what_is_left(spark, folder, tmp_path):
    copy = prose(1, 80)
    some = rows(*[(i, prose(i, 80)) for i in range(20)], (20, copy), (21, f"{prose(3, 9)} {prose(90, 30)}"), (22, None))
    spark.createDataFrame(some, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(20))


def test_every_language_keeps_a_sample_at_any_size():
    counts = {"small": 10, "large": 3 * 10**9, "huge": 10**12}
    limits = sample_limits(counts, 1000)
    assert limits["small"] == 1 << 62
    assert all(abs(counts[lang] * limits[lang] / 2**62 - 1000) < 1 for lang in ("large", "huge"))


def test_a_text_in_two_languages_has_both(spark):
    learn = rows(*[(i, prose(i, 50)) for i in range(40)]) + rows(*[(i, prose(i, 50, "de")) for i in range(40, 80)], lang="de")
    mixed = rows((100, prose(1, 60) + " " + prose(2, 40, "de")), lang=None)
    got = identify_languages(spark.createDataFrame(learn + mixed, SCHEMA)).where("doc_id = 100").first()
    assert got.languages == ["en", "de"] and abs(got.score - 0.6) < 0.05
