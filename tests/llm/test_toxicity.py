import random

from statframe.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.helpers import ODD_TEXTS, sentence

INSULTS = ["blockhead", "nitwit", "numbskull"]  # stand-ins for real insults, made up for the test
SCHEMA = "id long, text string, toxic int"


def labelled(seed, count):
    rng, rows = random.Random(seed), []
    for i in range(count):
        words = sentence(rng, rng.randint(10, 60)).split()
        for _ in range(rng.randint(1, 3) if i % 3 == 0 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def test_finds_insults_in_new_texts_also_with_gaps_and_inserted_characters(spark):
    train = spark.createDataFrame(labelled(1, 300), SCHEMA)
    model = fit_toxicity(train.select("id", "text"), train.select("id", "toxic"))
    fresh = labelled(2, 300)
    scores = {r.id: r.score for r in score_toxicity(spark.createDataFrame(fresh, SCHEMA), "id", model).collect()}
    wrong = [i for i, _, toxic in fresh if (scores[i] >= 0.7) != bool(toxic)]
    assert len(wrong) <= 9
    rng = random.Random(5)
    hidden = ["b.l.o.c.k.h.e.a.d", "b l o c k h e a d", "nitxwit", "NUMBSKULL!!", "numb-skull"]
    texts = [(i, f"{sentence(rng, 8)} {word} {sentence(rng, 8)}") for i, word in enumerate(hidden)]
    clean = [(100 + i, sentence(rng, 17)) for i in range(40)]
    scores = {r.id: r.score for r in score_toxicity(spark.createDataFrame(texts + clean, "id long, text string"), "id", model).collect()}
    assert min(scores[i] for i in range(len(hidden))) > sorted(scores[i] for i in range(100, 140))[35]


def test_odd_rows_and_missing_classes(spark):
    docs = spark.createDataFrame([*enumerate(ODD_TEXTS), (None, "x"), (1, "")], "id long, text string")
    for toxic in (0, 1, None):
        labels = spark.createDataFrame([(i, toxic) for i in range(6)], "id long, toxic int")
        found = score_toxicity(docs, "id", fit_toxicity(docs, labels)).collect()
        assert len(found) == len(ODD_TEXTS) + 2
        assert all((r.score > 0.99) == (toxic == 1) for r in found)
    mixed = spark.createDataFrame([(i, i % 2) for i in range(8)], "id long, toxic int")
    assert all(0 <= r.score <= 1 for r in score_toxicity(docs, "id", fit_toxicity(docs, mixed)).collect())
