"""Full outer join that returns the key columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def full_join_keys(small: DataFrame, large: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer equi-join on ``keys``, returning them; equal keys pair up as often as they occur.

    NULL never matches.  Written as a left join and the rows left over, which lets Spark
    broadcast a small ``small`` side; a full join would shuffle ``large``.
    """
    keys = list(keys)
    small, large = small.select(*keys), large.select(*keys)
    matched = large.join(small.distinct(), keys, "left_semi").distinct()
    return large.join(small, keys, "left").unionByName(small.join(matched, keys, "left_anti"))
