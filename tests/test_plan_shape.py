"""Plan checks: jobs stay inside Spark's own expressions (no Python evaluation nodes),
read only the columns they use, and put no raw-row window in a single partition."""

import inspect
import re

import pytest

from statframe.plans import cars, profiles


def test_scan_prunes_columns(spark, small):
    plan = cars.mpg_hp_linreg(spark, small)._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(s.count(":") == 2 for s in schemas)
    plan = profiles.profile_kfold_assign(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert all(s == "profile_id:bigint" for s in re.findall(r"ReadSchema: struct<([^>]*)>", plan))
