import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from statframe.plans import modelling
from statframe.plans.profiles import clean, training_rows
from statframe.session import read_table

# Runs in a process of its own, which knows nothing but the stored model and the rows.
SCORER = """
import json, sys
from pyspark.sql import SparkSession
from statframe.plans.modelling import score_members
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[3]).getOrCreate()
rows = score_members(spark.read.parquet(sys.argv[1]), sys.argv[2], ["profile_id"]).collect()
print(json.dumps([list(r) for r in rows]))
"""


@pytest.fixture(scope="module")
def stored(spark, small, tmp_path_factory):
    return modelling.save_not_working_model(spark, small, f"{tmp_path_factory.mktemp('model')}/stored")


def test_stored_model_scores_like_the_fitted_one(spark, small, stored):
    rows = modelling.model_input(spark, small)
    complete = rows.dropna(subset=modelling.MODEL_TERMS)
    fit = modelling.logistic_fit(complete, modelling.LABEL, modelling.MODEL_TERMS)
    expected = dict(modelling.logistic_scores(fit, complete, ["profile_id"]).select("profile_id", "probability").collect())
    train = training_rows(spark, small).select("profile_id")
    raw = read_table(spark, small, "profiles").join(train, "profile_id", "left_semi").dropDuplicates(["profile_id"])
    found = {r.profile_id: r for r in modelling.score_members(raw, stored, ["profile_id"]).collect()}
    assert len(found) == train.distinct().count()
    for key, row in found.items():
        if key in expected:
            assert row.probability == pytest.approx(expected[key], abs=1e-6)
            assert row.prediction == int(row.probability > 0.5)
        else:
            assert row.probability is None and row.prediction is None


def test_another_session_scores_from_storage_alone(spark, small, stored, tmp_path):
    raw = read_table(spark, small, "profiles").where("age between 20 and 60 and sex is not null").orderBy("profile_id").limit(1)
    changes = {1: {}, 2: {}, 3: {"age": None}, 4: {"drinks": "Socially, of course"}, 5: {"sex": None}}
    rows = None
    for key, change in changes.items():
        row = raw.withColumns({"profile_id": F.lit(key).cast("long"), **{c: F.lit(v).cast(raw.schema[c].dataType) for c, v in change.items()}})
        rows = row if rows is None else rows.unionByName(row)
    rows.write.parquet(f"{tmp_path}/members")
    known = clean(read_table(spark, small, "profiles")).where("sex = 'missing'").count()
    command = [sys.executable, "-c", SCORER, f"{tmp_path}/members", stored, f"{tmp_path}/checkpoint"]
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run(command, capture_output=True, text=True, check=True, cwd=root, env={**os.environ, "PYTHONPATH": root})
    found = {key: (probability, prediction) for key, probability, prediction in json.loads(done.stdout.splitlines()[-1])}
    assert found[1] == found[2] and 0 < found[1][0] < 1
    assert found[3] == found[4] == (None, None)
    assert known or found[5] == (None, None)
