import random
from collections import Counter

from pyspark.sql import functions as F

from statframe.llm.arrow import id_remainder
from statframe.llm.language_id import fit_profiles, identify_language, ngram_blocks
from tests.llm.helpers import ODD_TEXTS, sentence

POOLS = {"xx": "the ing and of th er on", "yy": "der ung sch ein keit ä ü", "zz": "ción los que ñ ar ó de"}


def rows(seed, count):
    rng = random.Random(seed)
    return [(i, sentence(rng, 30, POOLS[lang]), lang) for i, lang in enumerate(sorted(POOLS) * count)]


def test_learns_languages_it_can_tell_on_new_texts(spark):
    schema = "doc_id long, text string, lang string"
    profiles = fit_profiles(spark.createDataFrame(rows(1, 20), schema))
    fresh = spark.createDataFrame(rows(2, 20), schema)
    found = identify_language(fresh, "doc_id", profiles).join(fresh, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 59
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_rows_and_clashing_columns(spark):
    data = [(i, t, "xx", 5.0) for i, t in enumerate(ODD_TEXTS)] + [(None, "the ing", None, None), (1, "", "xx", 5.0)]
    docs = spark.createDataFrame(data, "doc_id long, text string, lang string, score double")
    found = identify_language(docs, "doc_id", fit_profiles(docs)).collect()
    assert len(found) == len(data)
    assert {r.lang_pred for r in found if r.doc_id in (0, 1, 2)} == {"und"}
    letter = spark.createDataFrame([(1, "ö"), (2, "7 !"), (3, " x")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in identify_language(letter, "doc_id", fit_profiles(docs)).collect()}
    assert found == {1: "xx", 2: "und", 3: "xx"}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert identify_language(docs, "doc_id", fit_profiles(docs)).first().lang_pred == "und"
    assert identify_language(docs.limit(0), "doc_id", fit_profiles(docs.limit(0))).count() == 0


def test_folds_follow_the_checksum_of_the_id(spark):
    import zlib

    found = spark.range(50).select("id", id_remainder(F.col("id"), 5).alias("r")).collect()
    assert all(r.r == zlib.crc32(str(r.id).encode()) % 5 for r in found)


def test_blocks_of_many_letters_are_halved_and_count_every_trigram():
    rng = random.Random(3)
    texts = ["".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(50)) for _ in range(40)] + [None, "", "abc"]
    found, place = [], 0
    for start, size, grams, counts in ngram_blocks(texts, most=5000):
        assert start == place and counts.shape == (size, len(grams)) and (counts.size <= 5000 or size == 1)
        place += size
        found += [{"".join(map(chr, g)): n for g, n in zip(grams, row, strict=True) if n} for row in counts]
    assert place == len(texts)
    for text, counted in zip(texts, found, strict=True):
        # a character without a letter is 0; trigrams have a letter in the middle or on both sides
        padded = f"\0{text or ''}\0\0"
        grams = [padded[i : i + 3] for i in range(len(padded) - 2)]
        assert counted == Counter(g for g in grams if g[1] != "\0" or (g[0] != "\0" and g[2] != "\0"))
