import hashlib
import random

from statframe.llm.conversation_trie import conversation_trie
from tests.llm.helpers import corpus

SCHEMA = "conv long, turn long, role string, text string, depth int, a string"


def brute(rows, others=()):
    """All nodes by listing every prefix of every conversation."""
    talks = {c: [] for c in others}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members = {}
    for conv, turns in talks.items():
        turns = tuple((role, text) for *_, role, text in sorted(turns))
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((conv, len(turns) == depth))
    found = {}
    for node in sorted(members, key=len, reverse=True):
        convs, children = [c for c, _ in members[node]], [n for n in found if n[:-1] == node and n]
        saved = (len(convs) - 1) * len(node[-1][1]) if node else 0
        ends = ",".join(str(c) for c, last in sorted(members[node]) if last)
        parent = min(c for c, _ in members[node[:-1]]) if node else None
        leaves, below = (sum(found[n][k] for n in children) for k in (5, 6))
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found[node] = (min(convs), len(node), parent, len(convs), len(children), leaves or 1, saved + below, digest)
    return sorted(found.values(), key=str)


def check(spark, rows, others=()):
    listed = spark.createDataFrame([(c,) for c in others], "conv long") if others else None
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA), listed)
    assert sorted(map(tuple, found.collect()), key=str) == brute(rows, others)


def test_same_nodes_as_listing_all_prefixes(spark):
    """Made-up conversations: many share their first turns, some are equal, some stop early."""
    rng = random.Random(3)
    texts = [*corpus(2, 3, 4), None, ""]
    rows = []
    for conv in [*range(-5, 60), *range(995, 1010)]:
        for turn in range(rng.choice([1, 2, 3, 5])):
            role = rng.choice(["user", "user", "assistant", None])
            rows.append((conv, None if turn == 0 and rng.random() < 0.3 else turn, role, rng.choice(texts), -1, "other"))
    rows += rows[:20] + [(None, 0, "user", "lost", 0, "")]
    rng.shuffle(rows)
    check(spark, rows, others=[1, 70, 71])


def test_totals_cross_many_bands(spark):
    """Made-up conversations of up to 300 turns that part at various depths."""
    rows = []
    for conv, (length, own) in enumerate([(300, 300), (290, 17), (20, 16), (33, 32), (300, 256), (300, 299), (16, 16), (300, 300)]):
        rows += [(conv, turn, "user", f"turn {turn}" if turn < own else f"{conv} {turn}", 0, "") for turn in range(length)]
    check(spark, rows)


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
