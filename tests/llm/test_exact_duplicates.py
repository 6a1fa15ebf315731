import hashlib
import random
import re

import pytest

from statframe.llm.exact_duplicates import exact_duplicates
from tests.llm.helpers import ODD_TEXTS, corpus

SCHEMA = "doc_id long, text string, row int, digest string"


def brute(rows):
    """Group all rows by their text without white space in a dictionary."""
    groups = {}
    for key, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((key, text or ""))
    found = []
    for bare, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0]))[0]
        digest = hashlib.sha256(bare.encode()).hexdigest()
        found += [(key, keep, len(members), key == keep, digest) for key, _ in members]
    return sorted(found, key=str)


def with_copies(seed):
    """A third of the rows are copies of one text, the others have none, one or several copies."""
    rng = random.Random(seed)
    texts = corpus(seed, 60, 12)
    texts += [texts[0]] * 60 + [rng.choice(texts) for _ in range(40)]
    texts = [t.replace(" ", rng.choice([" ", "  ", "\n", "\t \r"]), rng.randint(0, 3)) for t in texts]
    texts += [*ODD_TEXTS, *ODD_TEXTS, "non breaking", "nonbreaking", "wide　space", "widespace"]
    rng.shuffle(texts)
    return [(i, t, -1, "other") for i, t in enumerate(texts)]


@pytest.mark.parametrize("runs", [1, 3, 37])
def test_same_groups_as_a_dictionary(spark, runs):
    rows = with_copies(runs)
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(11), runs=runs)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == brute(rows)


def test_copies_that_span_batches(spark):
    rows = with_copies(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        found = exact_duplicates(spark.createDataFrame(rows, SCHEMA).coalesce(1), runs=2).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found), key=str) == brute(rows)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "ab"), (None, "c"), (None, "c"), (2, "d"), (3, "d ")]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).drop("text_sha256")
    expected = [(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False), (None, None, 2, True), (None, None, 2, False)]
    expected += [(2, 3, 2, False), (3, 3, 2, True)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_empty_table_and_text_ids(spark):
    docs = spark.createDataFrame([("b", "x"), ("a", "x")], "name string, body string")
    assert exact_duplicates(docs.limit(0), "name", "body").count() == 0
    assert {tuple(r)[:4] for r in exact_duplicates(docs, "name", "body").collect()} == {("a", "a", 2, True), ("b", "a", 2, False)}
