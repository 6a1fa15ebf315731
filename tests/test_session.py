from collections import Counter

from statframe.operators.joins import full_join_keys
from statframe.session import checkpoint_root, spread, work_dir
from statframe.sources.files import materialize


def test_spread_only_small_inputs(spark):
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    many = spark.range(100).repartition(spark.sparkContext.defaultParallelism * 2)
    assert spread(many) is many
    assert sorted(r.id for r in spread(one).collect()) == list(range(100))


def test_work_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_full_join_pairs_up_equal_keys(spark):
    small = spark.createDataFrame([(1.0, 2.0), (1.0, 2.0), (3.0, 4.0), (None, 1.0)], "a double, b double")
    large = spark.createDataFrame([(1.0, 2.0), (5.0, 6.0), (None, 1.0)], "a double, b double")
    found = Counter(tuple(r) for r in full_join_keys(small, large, ["a", "b"]).collect())
    assert found == Counter(tuple(r) for r in small.join(large, ["a", "b"], "full").collect())
    assert found[(1.0, 2.0)] == 2


def test_materialize_replaces_a_named_table(spark):
    first = materialize(spark.range(3), "kept_table")
    second = materialize(spark.range(5), "kept_table")
    assert spark.table("kept_table").count() == 5
    assert spark.catalog.isCached("kept_table")
    first.unpersist()
    second.unpersist()
