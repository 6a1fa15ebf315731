"""Stages of the corpus pipeline on rows that lack ids or repeat."""

import pytest

from corpus_pipeline import STAGES, cut_repeated_passages, drop_near_duplicates
from tests.llm.helpers import ODD_TEXTS, corpus

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXTS = corpus(21, 5, 150)


def documents(spark, rows):
    return spark.createDataFrame([(i, t, None, "made up", None if t is None else len(t)) for i, t in rows], SCHEMA)


def test_one_of_each_repeated_row_stays(spark):
    first, second, third, other, lost = TEXTS
    rows = [(1, first), (1, first), (2, second), (None, third), (None, third), (3, other), (None, other), (4, lost), (4, first + " x")]
    kept = drop_near_duplicates(spark, documents(spark, rows), "").collect()
    assert sorted(r.text for r in kept) == sorted([r for r in (first, second, third, other, lost)])
    assert {r.doc_id for r in kept if r.text in (first, second, other)} == {1, 2, 3}


def test_repeated_rows_leave_the_repeat_stage(spark):
    docs = documents(spark, [(1, TEXTS[0]), (1, TEXTS[0]), (2, TEXTS[1]), (2, TEXTS[2]), (None, TEXTS[3]), (None, TEXTS[3])])
    found = cut_repeated_passages(spark, drop_near_duplicates(spark, docs, ""), "").collect()
    assert sorted((str(r.doc_id), r.text) for r in found) == sorted([("1", TEXTS[0]), ("2", TEXTS[1]), ("2", TEXTS[2]), ("None", TEXTS[3])])


@pytest.mark.parametrize("name", [name for name, _ in STAGES])
def test_every_stage_takes_odd_rows_and_an_empty_table(spark, small, name):
    rows = [(None, None), (None, "no id"), (7, None), (7, None), (8, TEXTS[0]), (8, TEXTS[0]), *enumerate(ODD_TEXTS, 20)]
    docs = documents(spark, rows)
    stage = dict(STAGES)[name]
    found = stage(spark, docs, small)
    if name != "packing":
        assert found.columns == docs.columns
    ids = {r.doc_id for r in found.collect()}
    assert ids >= {7, 8} | set(range(20, 24)) if name != "repeated_passages" else ids >= {7, *range(20, 24)}
    assert stage(spark, docs.limit(0), small).count() == 0
