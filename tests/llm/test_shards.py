from collections import Counter

from statframe.llm.shards import shuffle_into_shards
from tests.llm.helpers import ODD_TEXTS, corpus


def test_keeps_all_rows_in_even_gapless_shards_and_mixes_them(spark):
    texts = [*ODD_TEXTS, *corpus(1, 193, 20), "same", "same"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "a", "x"), (5, "b", "y"), (5, "b", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Slot string")
    found = shuffle_into_shards(docs, shards=7, bucket_bytes=4000).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((i, t) for i, t, _ in rows)
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    order = [r.doc_id or 0 for r in sorted(found, key=lambda r: (r.shard, r.slot))]
    assert sum(a < b for a, b in zip(order, order[1:], strict=False)) in range(70, 136)
    again = shuffle_into_shards(docs.repartition(3), shards=7, bucket_bytes=4000).collect()
    assert Counter((r.doc_id, r.shard, r.slot) for r in again) == Counter((r.doc_id, r.shard, r.slot) for r in found)


def test_empty_table(spark):
    assert shuffle_into_shards(spark.createDataFrame([], "doc_id long, text string"), shards=4).count() == 0
