import pytest

from statframe.functions import (
    clean_words,
    first_word,
    flag_in,
    join_text,
    match_flags,
    missing_level,
    padded_label,
    prefix_label,
    replace_value,
    sentinel_to_null,
    to_double,
)


def test_casts_and_sentinels(spark):
    df = spark.createDataFrame([("-1",), ("n/a",), ("80000",), ("",), (None,), ("-1.0",)], "income string")
    got = [r[0] for r in df.select(sentinel_to_null("income")).collect()]
    assert got == [None, None, 80000.0, None, None, -1.0]
    assert [r[0] for r in df.select(to_double("income")).collect()] == [-1.0, None, 80000.0, None, None, -1.0]


def test_missing_level_and_flags(spark):
    df = spark.createDataFrame([("student",), (None,), ("Student",), ("retired",), (" retired",)], "job string")
    out = df.select(missing_level("job").alias("j"), flag_in("job", ["student", "retired"]).alias("f"),
                    flag_in("job", ["student"], null_as=None).alias("g")).collect()
    assert [r.j for r in out] == ["student", "missing", "Student", "retired", " retired"]
    assert [r.f for r in out] == [1, 0, 0, 1, 0]
    assert [r.g for r in out] == [1, None, 0, 0, 0]


def test_match_flags_exact_and_contains(spark):
    df = spark.createDataFrame([("asian",), ("asian, white",), (None,), ("hispanic / latin",)], "e string")
    exact = match_flags("e", ["asian", "hispanic / latin"], "eth_")
    assert list(exact) == ["eth_asian", "eth_hispaniclatin"]
    rows = df.select(*[c.alias(n) for n, c in exact.items()]).collect()
    assert [tuple(r) for r in rows] == [(1, 0), (0, 0), (0, 0), (0, 1)]
    contains = match_flags("e", ["asian"], "eth_", mode="contains")
    assert [r[0] for r in df.select(contains["eth_asian"]).collect()] == [1, 1, 0, 0]


def test_match_flags_rejects_colliding_names():
    with pytest.raises(ValueError):
        match_flags("e", ["a b", "ab"], "x_")


def test_labels(spark):
    df = spark.createDataFrame([(6, 1), (None, 100), (4, 7)], "cyl int, fold int")
    out = df.select(prefix_label("cyl_", "cyl").alias("c"), padded_label("Fold", "fold").alias("f")).collect()
    assert [r.c for r in out] == ["cyl_6", None, "cyl_4"]
    assert [r.f for r in out] == ["Fold01", "Fold100", "Fold07"]
    d = spark.createDataFrame([(6.0,)], "cyl double")
    assert d.select(prefix_label("cyl_", "cyl")).first()[0] == "cyl_6.0"


def test_join_text_skips_null_keeps_empty(spark):
    df = spark.createDataFrame([("a", None, "", "b"), (None, None, None, None)], "e0 string, e1 string, e2 string, e3 string")
    out = [r[0] for r in df.select(join_text(["e0", "e1", "e2", "e3"])).collect()]
    assert out == ["a  b", ""]


def test_first_word(spark):
    df = spark.createDataFrame([("catholicism and very serious",), ("missing",), (" atheism",), ("judaism",), ("é-x",)], "r string")
    assert [r[0] for r in df.select(first_word("r")).collect()] == ["catholicism", "missing", "", "judaism", ""]


def test_clean_words_rules(spark):
    # made-up essay text with markup, entities, a pipe, an apostrophe, accents, digits and emoji
    text = "I'm <b>bold</b>&nbsp;café|42 😀\nnext a<b"
    out = spark.createDataFrame([(text,)], "t string").select(clean_words("t")).first()[0]
    # each match is one space: "<b>", "</b>", "&nbsp;", "é", "4", "2", " ", the emoji, "\n" and the lone "<"
    assert out == "I'm  bold  caf |     next a b"


def test_replace_value(spark):
    df = spark.createDataFrame([("missing",), (None,), ("x",)], "v string")
    assert [r[0] for r in df.select(replace_value("v", "missing", "")).collect()] == ["", None, "x"]


def test_only_plain_numbers_become_numbers(spark):
    texts = ["68.0", "68", " 5 ", "-1.5e2", ".5", "nan", "Infinity", "68d", "", "-1", "1 2", "12\n", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [tuple(r) for r in df.select(to_double("t"), sentinel_to_null("t")).collect()]
    assert [a for a, _ in found] == [68.0, 68.0, 5.0, -150.0, 0.5, None, None, None, None, -1.0, None, 12.0, None]
    assert found[9][1] is None and found[0][1] == 68.0
