import os
import random
import zlib

import numpy as np
import pytest

from statframe.llm.packing import complete_bins, load_encoding, pack_documents
from tests.llm.helpers import ODD_TEXTS, corpus


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def reference_ids(tokenizer, texts):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(tokenizer)
    return [[*x.ids, 2] for x in found.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_same_ids_as_the_tokenizer_file(tokenizer):
    texts = [*ODD_TEXTS[1:], "It's  <|endoftext|> 12345 --- they'LL\r\n\n  x", "Ġ Ċ é́​", *corpus(2, 5)]
    encoding = load_encoding(tokenizer)
    assert [[*encoding.encode(t, allowed_special="all"), 2] for t in texts] == reference_ids(tokenizer, texts)


def test_every_token_has_one_place(spark, tokenizer):
    texts = [*ODD_TEXTS, "one <|endoftext|><|endoftext|>  two", *corpus(3, 40, 90), corpus(4, 1, 3000)[0], "same", "same"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    found = pack_documents(docs, tokenizer, with_ids=True).orderBy("doc_id", "piece").collect()
    ids = {}
    for r in found:
        assert r.start == len(ids.setdefault(r.doc_id, [])) and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes())
        assert len(reference := r.ids) == 1024 or r.piece == 0, len(reference)
        ids[r.doc_id] += r.ids
    assert [ids[i] for i in range(len(texts))] == reference_ids(tokenizer, texts)
    ends = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024
    assert len(ends) <= -(-sum(map(len, ids.values())) // 1024) + 1


def test_empty_table(spark, tokenizer):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer).count() == 0


def test_search_reaches_known_optima():
    rng = random.Random(3)
    for _ in range(20):
        counts = np.zeros(101, dtype=np.int64)
        for _ in range(30):  # full sequences cut at random places
            cuts = sorted(rng.sample(range(1, 100), rng.randint(0, 4)))
            for a, b in zip([0, *cuts], [*cuts, 100], strict=True):
                counts[b - a] += 1
        packing = complete_bins(counts, 100)
        placed = np.zeros(101, dtype=np.int64)
        for times, filling in packing:
            assert sum(size * n for size, n in filling) <= 100
            for size, n in filling:
                placed[size] += times * n
        assert (placed == counts).all()
        assert sum(times for times, _ in packing) <= 31


@pytest.mark.parametrize("copies", [1, 1_000_000])
def test_fillings_with_a_gap_can_be_the_best(copies):
    counts = np.zeros(1025, dtype=np.int64)
    counts[400], counts[300] = 2 * copies, 4 * copies
    packing = complete_bins(counts, 1024)
    assert sum(times for times, _ in packing) == 2 * copies


def test_small_cases_equal_trying_everything():
    def fewest(pieces, rooms):
        """Place the first piece in every open sequence it fits, and in a new one."""
        if not pieces:
            return len(rooms)
        size, rest = pieces[0], pieces[1:]
        found = [fewest(rest, (*rooms, 20 - size))]
        found += [fewest(rest, (*rooms[:i], room - size, *rooms[i + 1 :])) for i, room in enumerate(rooms) if room >= size]
        return min(found)

    rng = random.Random(5)
    for _ in range(60):
        pieces = sorted(rng.choices(range(4, 13), k=7), reverse=True)
        packing = complete_bins(np.bincount(pieces, minlength=21), 20)
        assert sum(times for times, _ in packing) == fewest(pieces, ())
