import math
from collections import Counter

import pytest

from statframe.operators.drift import input_drift

SCHEMA = "kind string, size int"


def direct(old, new, number):
    values = sorted(x for x in old if x is not None) if number else []
    cuts = {next(v for i, v in enumerate(values, 1) if 10 * i >= j * len(values)) for j in range(1, 10)} if values else set()
    band = (lambda x: x if x is None else sum(cut < x for cut in cuts)) if number else (lambda x: x)
    was, now = Counter(map(band, old)), Counter(map(band, new))
    k = len(was | now)
    shares = [((was[b] + 0.5) / (len(old) + 0.5 * k), (now[b] + 0.5) / (len(new) + 0.5 * k)) for b in was | now]
    return k, sum((n - o) * math.log(n / o) for o, n in shares), 0 if number else sum(n for b, n in now.items() if b not in was)


@pytest.mark.parametrize("new", [[("a", 3), ("A", 99), (None, None), ("d", 7), ("d", -5)], [(None, None)], []])
@pytest.mark.parametrize("old", [[("a", i % 13) for i in range(30)] + [("b", None), ("b ", 4)], [("a", None)], []])
def test_drift_equals_the_definition(spark, old, new):
    found = {r.input: r for r in input_drift(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA), ["kind"], ["size"]).collect()}
    assert len(found) == (2 if old or new else 0)
    for slot, name in enumerate(["kind", "size"]):
        if name in found:
            expected = direct([r[slot] for r in old], [r[slot] for r in new], name == "size")
            assert (found[name].bands, found[name].psi, found[name].unseen) == pytest.approx(expected)
            assert found[name].psi >= 0
