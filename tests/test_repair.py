from statframe.operators.repair import fill_from_group, first_delivery


def test_gaps_take_the_most_frequent_value_of_their_group(spark):
    rows = [(1, "a", 4, 2.5), (2, "a", 4, None), (3, "a", 6, 3.5), (4, "a", None, 3.5), (5, "A", None, 1.0), (6, "b", 8, None), (7, "b", 6, None), (8, "b", None, None), (9, None, None, 1.0)]
    df = spark.createDataFrame(rows, "id int, model string, cyl int, disp double")
    found = fill_from_group(df, "model", ["cyl", "disp"])
    assert found.schema == df.schema
    expected = {2: ("a", 4, 3.5), 4: ("a", 4, 3.5), 5: ("A", None, 1.0), 8: ("b", 6, None), 9: (None, None, 1.0)}
    got = {r.id: tuple(r)[1:] for r in found.collect()}
    assert len(got) == len(rows) and {key: got[key] for key in expected} == expected


def test_first_delivery_is_taken_whole(spark):
    rows = [(1, 20, "a", 5.0), (1, 10, "b", None), (1, 10, "c", 7.0), (2, 30, "a", 1.0), (2, 30, "a", 1.0)]
    df = spark.createDataFrame(rows, "id int, at int, file string, x double")
    assert sorted(tuple(r) for r in first_delivery(df, "id", ["at", "file"]).collect()) == [(1, 10, "b", None), (2, 30, "a", 1.0)]
