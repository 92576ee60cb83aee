"""Every pipeline stage on small odd tables, made up for the test."""

import random

import pytest

import corpus_pipeline
from cardledger.llm import quality

#: Columns of the documents table, then some that clash with names used inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, words string, document string, part int"
COMMON = quality.COMMON_WORDS["en"].split()


def prose(seed, n=160):
    r = random.Random(seed)
    weights = [1 / (i + 1) for i in range(50)]
    word = lambda: r.choices(COMMON, weights)[0] if r.random() < 0.38 else "".join(r.choices("abdeilnorst", k=6))
    return " ".join(word() for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", f"site{k}", len(t or ""), "r", None, "d", k) for k, (i, t) in enumerate(rows)], SCHEMA)


def stage(spark, name, docs):
    """Sorted ids and texts that the stage leaves."""
    found = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert found.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_quality_rules_keep_plain_prose(spark):
    good = [(1, prose(1)), (1, prose(1)), (2, prose(2)), (None, prose(3))]
    bad = [(1, "too short"), (2, None), (3, ""), (4, "spam " * 300), (5, prose(4).replace(" ", "$$ "))]
    assert stage(spark, "quality rules", frame(spark, good + bad)) == sorted(good, key=str)


def test_quality_verdict_is_computed_once(spark):
    judged = corpus_pipeline.quality_rules(spark, frame(spark, [(1, prose(1))]).repartition(1), "")
    # As a filter, the verdict would repeat its steps, and planning took minutes.
    assert "Filter" not in judged._jdf.queryExecution().optimizedPlan().toString()


def test_shared_lines_go_from_all_documents_but_the_first(spark):
    rows = [(i, f"{prose(i, 30)}\nAll about our cookies") for i in range(1, 8)] + [(8, None), (9, "")]
    cut = [(i, t if i in (1, 8, 9) else t.split("\n")[0]) for i, t in rows]
    assert stage(spark, "line dedup", frame(spark, rows)) == sorted(cut, key=str)


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    a, b, c = prose(1), prose(2), prose(3)
    rows = [(5, a), (5, a), (4, a + " again"), (4, b), (7, b + " again"), (7, c), (8, None), (9, None), (10, ""), (None, prose(4))]
    kept = [(4, a + " again"), (4, b), (7, c), (8, None), (9, None), (10, ""), (None, prose(4))]
    assert stage(spark, "n-gram Jaccard join", frame(spark, rows)) == sorted(kept, key=str)


def test_personal_data_is_masked(spark):
    rows = [(1, "Write to jo@example.com or 192.0.2.7."), (1, "Nothing here"), (2, None), (None, "")]
    masked = [(1, "Write to <email> or <ip>."), *rows[1:]]
    assert stage(spark, "personal data", frame(spark, rows)) == sorted(masked, key=str)


def test_packing_places_every_piece_without_gaps(spark):
    rows = [(1, prose(1, 3_000)), (2, "short"), (3, None), (4, "")]
    pieces = dict(corpus_pipeline.STAGES)["best-fit packing"](spark, frame(spark, rows), "").collect()
    assert {r.doc_id for r in pieces} == {1, 2, 3, 4}
    ends = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_empty_table(spark, name):
    assert dict(corpus_pipeline.STAGES)[name](spark, frame(spark, []), "").count() == 0


def test_all_stages_in_order(spark, tmp_path):
    rows = [(i, f"{prose(i)}\nMail jo{i}@example.com") for i in range(1, 9)] + [(9, prose(1)), (10, "junk"), (11, None)]
    frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(1, 9))
