import random
import re

from statframe.llm.components import connected_components
from statframe.llm.near_duplicates import near_duplicates
from tests.llm.helpers import ODD_TEXTS, corpus


def brute(texts):
    """Component of each row by comparing every pair of shingle sets."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return [(len(s), r) for s, r in zip(sets, root, strict=True)]


def near_copies():
    rng = random.Random(4)
    texts = []
    for base in corpus(3, 6):
        for edits in (0, 0, 1, 1, 2, 2, 3, 4):
            words = base.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    return texts + ["a b c", "A b  c", "a b d", "a b c d e", "a b c d e f", *ODD_TEXTS, *ODD_TEXTS]


def test_same_groups_as_comparing_all_pairs(spark):
    texts = near_copies()
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == brute(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (9, "a b c")], "doc_id long, text string")
    found = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert found == [(7, 1, 7, True), (7, 1, 7, True), (9, 1, 7, False), (None, 1, None, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(200, 201), (201, 202), (202, 200), (5, 5)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 120)} | {i: 200 for i in (200, 201, 202)}
