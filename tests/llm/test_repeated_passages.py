import hashlib
import random
from collections import Counter

import pytest

from corpus_pipeline import cut_repeated_passages
from statframe.llm.repeated_passages import remove_repeated_passages
from statframe.llm.run_length_index import repeated_starts
from tests.llm.helpers import ODD_TEXTS, corpus


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in data for i in range(len(b) - length + 1))
    out = []
    for b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for i, x in enumerate(gone) if x and not (i and gone[i - 1]))
        kept = bytes(x for x, y in zip(b, gone, strict=True) if not y)
        out.append((len(b), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def passages():
    rng, base = random.Random(6), corpus(5, 12, 150)
    shared = corpus(8, 3, 90)
    texts = [a[: rng.randint(0, 300)] + s + a[300:] for a in base for s in (rng.choice(shared),)]
    texts += [base[0], base[0], base[1][100:600], "é" * 900, "ab" * 500, shared[0] + " x " + shared[0], *ODD_TEXTS[:-1]]
    return texts


@pytest.mark.parametrize("part_bytes", [2_000_000, 900])
def test_removes_exactly_the_repeated_bytes(spark, part_bytes):
    texts = passages()
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, rest string")
    found = {r.doc_id: r for r in remove_repeated_passages(docs, part_bytes=part_bytes).collect()}
    want = brute(texts, 400)
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for _, r in sorted(found.items())] == want
    assert all(found[i].text == t for i, t in enumerate(texts) if not want[i][1])


def brute_words(texts, words):
    """Texts as lists of words, without runs of ``words`` words that occur more than once."""
    data = [(t or "").split() for t in texts]
    seen = Counter(tuple(d[i : i + words]) for d in data for i in range(len(d) - words + 1))
    out = []
    for d in data:
        gone = {i + j for i in range(len(d) - words + 1) if seen[tuple(d[i : i + words])] > 1 for j in range(words)}
        out.append([w for i, w in enumerate(d) if i not in gone])
    return out


@pytest.mark.parametrize("part_bytes", [2_000_000, 900])
def test_removes_exactly_the_repeated_runs_of_words(spark, part_bytes):
    texts = passages()[:15] + ["a b c " * 30, "short words " + "x y " * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = remove_repeated_passages(docs, length=100_000, part_bytes=part_bytes, words=20).orderBy("doc_id").collect()
    assert [r.text.split() for r in found] == brute_words(texts, 20)


def test_pipeline_cuts_short_passages_of_51_words_and_long_ones_of_few(spark):
    rng = random.Random(12)
    # made-up passages: 51 and 50 words of under 400 bytes, and 450 bytes without a space
    repeat, shorter = (" ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n)) for n in (51, 50))
    unspaced = "".join(rng.choices("ijklmnop", k=450))
    others = [f"{text} {i}" for i, text in enumerate(corpus(32, 6, 45))]  # surroundings that occur once
    texts = [f"{o} {p}\n" for o, p in zip(others, [repeat, shorter, unspaced] * 2, strict=True)] + [repeat + "\n"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    found = {r.doc_id: r for r in cut_repeated_passages(spark, docs, "").collect()}
    assert sorted(found) == [0, 1, 2, 3, 4, 5]
    for i, r in found.items():
        assert r.text.split() == (texts[i] if i % 3 == 1 else others[i]).split() and r.n_chars == len(r.text)


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    text = corpus(9, 1, 200)[0]
    docs = spark.createDataFrame([(None, text, 1), (3, text, 2), (3, text, 2)], "doc_id long, text string, N_bytes int")
    assert [r.text for r in remove_repeated_passages(docs).collect()] == [""] * 3
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_index_agrees_with_counting():
    rng = random.Random(1)
    for _ in range(100):
        length = rng.choice([1, 3, 6])
        strings = [bytes(rng.choices(b"ab", k=rng.randint(length, 20))) for _ in range(rng.randint(1, 8))]
        every = [s[i : i + length] for s in strings for i in range(len(s) - length + 1)]
        counts = Counter(every)
        found, group = repeated_starts(strings, length)
        assert found.tolist() == [counts[x] > 1 for x in every]
        assert len(set(zip(every, group.tolist(), strict=True))) == len(counts) == len(set(group.tolist()))
