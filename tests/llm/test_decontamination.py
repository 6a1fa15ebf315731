import math
import random
from collections import Counter

from statframe.llm.decontamination import benchmark_matches
from tests.llm.helpers import ODD_TEXTS, corpus, sentence


def test_finds_whole_and_slightly_changed_items_only(spark):
    rng = random.Random(8)
    items = [(i, sentence(rng, rng.randint(12, 40))) for i in range(30)] + [(90, "tri wo rd"), (91, None), (92, "...")]
    docs, want = [], set()
    for i, text in enumerate(corpus(9, 60, 80)):
        words = text.split()
        if i % 2 == 0:
            item, leak = items[i // 2]
            part = leak.split()
            if i % 4 == 0 and len(part) > 30:
                part[0] = "changed"
            words[rng.randrange(70) : 0] = []
            at = rng.randrange(70)
            words = words[:at] + [w.upper() + "," if i % 6 == 0 else w for w in part] + words[at:]
            want.add((i, item, at))
        if i % 2 == 1:
            part = items[i // 2][1].split()
            words[5:5] = part[: len(part) // 3]  # a third of an item is no leak
        docs.append((i, " ".join(words), "x"))
    docs += [(100 + i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(200, "ab Tri wo RD.", "x"), (None, items[0][1], "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for item_block in (20_000, 7):
        found = benchmark_matches(table, benchmark, item_block=item_block).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {w[:2] for w in want} | {(200, 90), (None, 0)}
        places = {(r.doc_id, r.item_id, r.first_word) for r in found if r.similarity > 0.999}
        assert {w for w in want if w[0] % 4} <= places


def test_documents_shorter_than_the_item(spark):
    item = sentence(random.Random(21), 40)
    words = item.split()
    texts = [words[1:], words[:-4], words[2:-2], words[:20], words[:3]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = benchmark_matches(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).orderBy("doc_id").collect()
    assert [(r.doc_id, r.first_word, r.n_words) for r in found] == [(0, 0, 39), (1, 0, 36), (2, 0, 36)]
    assert [round(r.similarity, 6) for r in found] == [round(n / 36, 6) for n in (35, 32, 32)]


def test_edited_items_equal_brute_force(spark):
    def shingles(words):
        return {tuple(words[i : i + 5]) for i in range(max(0, len(words) - 4))}

    rng = random.Random(22)
    items = [sentence(rng, rng.choice([25, 40, 80])).split() for _ in range(60)]
    for item in items[1::3]:
        item[:12] = items[0][:12]  # a beginning that many items share
    texts = []
    for i in range(600):
        part = [*items[i % 60]]
        for _ in range(rng.randint(1, 3)):
            part[rng.randrange(len(part))] = "edited"
        texts.append([*sentence(rng, rng.randint(0, 30)).split(), *part, *sentence(rng, rng.randint(0, 30)).split()])

    sets = [shingles(item) for item in items]
    counts = Counter(s for x in sets for s in x)

    def weight(found):
        return sum(1 + math.log(len(items)) - math.log(counts.get(s, 1)) for s in found)

    want = {}
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            if not sets[j] & shingles(text):
                continue
            windows = [shingles(text[a : a + len(item)]) for a in range(max(1, len(text) - len(item) + 1))]
            best = max(weight(w & sets[j]) / weight(w | sets[j]) for w in windows)
            if best >= 0.75 - 1e-9:
                want[i, j] = round(best, 6)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    assert len(want) > 200
    assert {(r.doc_id, r.item_id): round(r.similarity, 6) for r in benchmark_matches(docs, benchmark).collect()} == want


def test_empty_sides(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert benchmark_matches(docs, items).count() == 1
    assert benchmark_matches(docs, items.limit(0)).count() == 0
    assert benchmark_matches(docs.limit(0), items).count() == 0
