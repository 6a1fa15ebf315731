"""Remove passages that occur more than once in a corpus, exactly to the byte.

A byte goes if it lies in a 400-byte string that also starts somewhere else.  Every such
string holds an anchor, its 32-byte piece with the smallest hash, at the same place in each
copy.  The starts that share an anchor form a stretch, and at least 216 of the bytes around
the anchor are common to all of them: the hash of those bytes brings equal strings together.

Stretches without a partner are done, and equal ones need no closer look.  The rest, where
copies begin, end or differ, are written out and indexed group by group with a run-length
Burrows-Wheeler transform, which tells for each start whether its string occurs again.
Groups with very many different stretches are indexed in parts; equal strings of different
parts then meet by hash.

Passages can also be judged by their number of words.  Each word is then written as a
four-byte code, and the same search runs over the codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from statframe.llm.run_length_index import repeated_starts
from statframe.llm.shingles import byte_blocks, mix, word_bounds, word_hashes
from statframe.llm.skew import join_hot_keys
from statframe.session import cut_lineage
from statframe.sources.files import save_and_reload

LENGTH, ANCHOR = 400, 32
INDEX_BYTES = 500_000  # of small groups are indexed together; an index takes about 110 times as much memory
PART_BYTES = 2_000_000  # of a group's different stretches go into one index at most
CODE = 4  # bytes that stand for a word

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


Encoder = Callable[[pa.Array], pa.Array]  # turns texts into the bytes that are compared


def as_written(texts: pa.Array) -> pa.Array:
    return texts


class RangeHash:
    """Hashes of any ranges of a block of bytes from running sums."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _BASE)]))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * powers[:n])])
        self.inverse = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _INVERSE)]))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    n = len(values)
    rows = np.concatenate([values, np.full(-n % width, values.max(), dtype=values.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share an anchor, in a block of texts.

    Returns (text, first start, last start, hash of the bytes common to all, hash of all bytes);
    starts are places in the block.  A run is cut where the anchor's larger side changes.
    """
    n = len(data)
    if n < length:
        return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64),) * 2
    hashed = _BYTES[data].astype(np.uint32)
    for step in (1 << i for i in range(anchor.bit_length() - 1)):
        hashed = hashed[:-step] * np.uint32(0x9E3779B1) + (hashed[step:] ^ (hashed[step:] >> np.uint32(15)))
    place = np.arange(len(hashed), dtype=np.uint64)
    least = sliding_minimum((hashed.astype(np.uint64) << np.uint64(32)) | place, length - anchor + 1)
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)  # anchor of each start, the first of equal ones

    starts = np.arange(len(at))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(at)]
    inside = starts + length <= offsets[text + 1]
    half = (length - anchor) // 2
    right = at - starts <= half
    new = np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1]) | (right[1:] != right[:-1])])
    new |= np.concatenate([[True], inside[1:] != inside[:-1]])
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [len(at)]]) - 1
    first, last = first[inside[first]], last[inside[first]]
    at, right = at[first], right[first]
    ranges = RangeHash(data)
    common = ranges(np.where(right, at, at - half), np.where(right, at + anchor + half, at + anchor))
    common ^= right.astype(np.uint64)
    return text[first], first, last, common, ranges(first, last + length)


def find_stretches(docs: DataFrame, length: int, anchor: int, encode: Encoder) -> DataFrame:
    """(id, first, last, common, whole) for each stretch of each text; places are bytes of the text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in byte_blocks(encode(batch.column(1)), 1_000_000):
                text, first, last, common, whole = stretches(data, offsets, length, anchor)
                columns = [batch.column(0).take(pa.array(text + start))]
                columns += [pa.array((x - offsets[text]).astype(np.int32)) for x in (first, last)]
                columns += [pa.array(x.view(np.int64)) for x in (common, whole)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "first", "last", "common", "whole"])

    return docs.select("id", "text").mapInArrow(rows, "id long, first int, last int, common long, whole long")


def cut_out(docs: DataFrame, wanted: DataFrame, length: int, encode: Encoder) -> DataFrame:
    """Bytes of the wanted stretches, read from their texts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], [], [], []]
            texts = encode(batch.column("text")).cast(pa.binary()).to_pylist()
            for i, text, parts in zip(batch.column("id").to_pylist(), texts, batch.column("parts").to_pylist(), strict=True):
                for part in parts:
                    values = (i, part["first"], part["common"], part["whole"], part["part"], text[part["first"] : part["last"] + length])
                    for column, value in zip(out, values, strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, k) for x, k in zip(out, kinds, strict=True)], names=["id", "first", "common", "whole", "part", "bytes"]
            )

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
    parts = wanted.groupBy("id").agg(F.collect_list(F.struct("first", "last", "common", "whole", "part")).alias("parts"))
    joined = docs.select("id", "text").join(parts, "id")
    return joined.mapInArrow(rows, "id long, first int, common long, whole long, part int, bytes binary")


def index_groups(stretches: DataFrame, length: int) -> DataFrame:
    """Index the stretches of each group together: one row per run of starts.

    Returns (id, first, last, found): runs whose strings occur again in the same part.  Groups of
    several parts add a row for each different string, with its hash in ``string``, for the next step.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            keys = np.stack([batch.column("common").to_numpy(), batch.column("part").to_numpy()])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                group = batch.slice(start, end - start)
                same = waiting and all(waiting[-1].column(c)[-1] == group.column(c)[0] for c in ("common", "part"))
                if size > INDEX_BYTES and not same:
                    yield indexed(waiting)
                    waiting, size = [], 0
                waiting.append(group)
                size += group.column("bytes").nbytes
        if waiting:
            yield indexed(waiting)

    def indexed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        strings = table.column("bytes").to_pylist()
        found, group = repeated_starts(strings, length)
        counts = np.fromiter((len(s) - length + 1 for s in strings), dtype=np.int64, count=len(strings))
        row = np.repeat(np.arange(len(strings)), counts)
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        new = np.concatenate([[True], (row[1:] != row[:-1]) | (found[1:] != found[:-1])])
        begin = np.flatnonzero(new)
        end = np.concatenate([begin[1:], [len(row)]]) - 1
        begin, end = begin[found[begin]], end[found[begin]]
        # for the other parts: every string of this one once
        once = np.zeros(len(row), dtype=bool)
        once[np.unique(group, return_index=True)[1]] = True
        single = np.flatnonzero(once & (table.column("part").to_numpy()[row] >= 0))
        digests = [hashlib.blake2b(strings[r][p : p + length], digest_size=8).digest() for r, p in zip(row[single], place[single], strict=True)]
        digests = pa.array([None] * len(begin) + [int.from_bytes(d, "little", signed=True) for d in digests], pa.int64())
        begin, end = np.concatenate([begin, single]), np.concatenate([end, single])
        first = table.column("first").to_numpy()[row[begin]]
        columns = [table.column("id").combine_chunks().take(pa.array(row[begin]))]
        columns += [pa.array((first + place[x]).astype(np.int32)) for x in (begin, end)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(found[begin]), digests], names=["id", "first", "last", "found", "string"])

    together = stretches.repartition("common", "part").sortWithinPartitions("common", "part")
    return together.mapInArrow(rows, "id long, first int, last int, found boolean, string long")


def repeated_spans(docs: DataFrame, length: int, part_bytes: int = PART_BYTES, encode: Encoder = as_written) -> DataFrame:
    """(id, first, last): runs of starts whose ``length``-byte strings also start elsewhere in ``docs`` (id, text).

    Groups whose different stretches have more than ``part_bytes`` are indexed in parts.
    """
    found = save_and_reload(find_stretches(docs, length, ANCHOR, encode), "text-stretches")
    groups = cut_lineage(found.groupBy("common").agg(F.count("*").alias("rows")).where("rows > 1"))
    shared = save_and_reload(join_hot_keys(found, groups, ["common"], "rows").drop("rows"), "shared-stretches")

    kinds = shared.groupBy("common", "whole").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "first", "last")).alias("one")
    )
    kinds = save_and_reload(kinds, "stretch-kinds")
    copied = kinds.where("copies > 1").select("common", "whole", "copies")
    equal = join_hot_keys(shared, copied, ["common", "whole"], "copies").select("id", "first", "last")

    size = F.col("one.last") - F.col("one.first") + length
    several = cut_lineage(kinds.groupBy("common").agg(F.count("*").alias("kinds"), F.sum(size).alias("bytes")).where("kinds > 1"))
    parts = F.ceil(F.col("bytes") / part_bytes)
    part = F.when(parts > 1, F.pmod(F.xxhash64("whole"), parts)).otherwise(-1).cast("int")
    wanted = join_hot_keys(kinds, several, ["common"], "kinds").select("common", "whole", "one.*", part.alias("part"))
    compared = save_and_reload(index_groups(cut_out(docs, wanted, length, encode), length), "indexed-starts")

    parted = compared.where("string is not null")
    again = cut_lineage(parted.groupBy("string").agg(F.count("*").alias("starts")).where("starts > 1"))
    across = join_hot_keys(parted.where("not found"), again, ["string"], "starts").select("id", "first", "last")
    return equal.union(compared.where("found").select("id", "first", "last")).union(across)


def word_codes(texts: pa.Array) -> pa.Array:
    """A code of ``CODE`` bytes for each word in place of the texts."""
    coded: list[bytes] = []
    for _, data, offsets in byte_blocks(texts):
        hashes, bounds = word_hashes(data, offsets)
        codes = hashes.astype("<u4").tobytes()
        coded += [codes[CODE * a : CODE * b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.array(coded, pa.binary())


def repeated_word_runs(docs: DataFrame, words: int, part_bytes: int = PART_BYTES) -> DataFrame:
    """(id, first, last): the first words of runs of ``words`` words that also occur elsewhere in ``docs`` (id, text)."""
    spans = repeated_spans(docs, CODE * words, part_bytes, word_codes)
    # strings that start inside a code aren't runs of whole words
    whole = spans.select("id", F.ceil(F.col("first") / CODE).cast("int").alias("first"), F.floor(F.col("last") / CODE).cast("int").alias("last"))
    return whole.where("first <= last")


def remove_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, part_bytes: int = PART_BYTES, words: int | None = None
) -> DataFrame:
    """All columns of ``docs``, ``text`` without repeated passages, and what was removed.

    Adds n_bytes, n_removed, n_spans (runs of removed bytes) and kept_sha256, which describe the
    UTF-8 bytes; input columns of these names give way.  Every copy of a passage goes, also
    those inside one text.  Where a cut splits a character, the text loses the character.  A
    NULL text has no bytes and stays NULL, repeated rows are copies of each other, and an empty
    table gives an empty result.  Keys are integers; rows with the same key should be equal.

    With ``words`` (at least 16), runs of so many words that occur elsewhere go as well, however
    few bytes they have; white space between words and the case of A-Z don't count there.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    kept = [f for f in docs.schema.fields if f.name.lower() not in added]
    text_name = docs.select(docs[text]).columns[0]
    # rows without a key still take part, under the hash of their text
    identity = F.coalesce(docs[key].cast("long"), F.xxhash64(docs[text]))
    rows = docs.select(identity.alias("id"), docs[text].alias("text"), F.struct(*[docs[f.name] for f in kept if f.name != text_name]).alias("rest"))
    spans = repeated_spans(rows.select("id", "text"), length, part_bytes).withColumn("by_word", F.lit(False))
    if words:
        spans = spans.union(repeated_word_runs(rows.select("id", "text"), words, part_bytes).withColumn("by_word", F.lit(True)))
    spans = spans.distinct().groupBy("id").agg(F.collect_list(F.struct("first", "last", "by_word")).alias("spans"))
    spans = save_and_reload(spans, "repeated-spans")

    def byte_ranges(data: bytes | None, found: list[dict]) -> list[tuple[int, int]]:
        ranges = [(s["first"], s["last"] + length) for s in found if not s["by_word"]]
        if len(ranges) < len(found):
            body = np.frombuffer(data, dtype=np.uint8)
            starts, ends = word_bounds(body, np.array([0, len(body)]))
            ranges += [(int(starts[s["first"]]), int(ends[s["last"] + words - 1])) for s in found if s["by_word"]]
        return sorted(ranges)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], [], []]
            for data, found in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist(), strict=True):
                runs: list[list[int]] = []
                for span in byte_ranges(data, found or []):
                    if runs and span[0] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], span[1])
                    else:
                        runs.append([*span])
                body, edges = data or b"", [0, *[x for run in runs for x in run], None]
                left = b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                removed = len(body) - len(left)
                rest = left.decode("utf-8", "ignore") if removed else body.decode("utf-8", "replace")
                values = (None if data is None else rest, len(body), removed, len(runs), hashlib.sha256(left).hexdigest())
                for column, value in zip(out, values, strict=True):
                    column.append(value)
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
            columns = [pa.array(x, k) for x, k in zip(out, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("rest"), *columns], names=["rest", "text", *added])

    joined = rows.join(spans, "id", "left").select("rest", "text", "spans")
    schema = StructType([StructField("rest", joined.schema["rest"].dataType), StructField("text", StringType())])
    schema = schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept_sha256", "string")
    result = joined.mapInArrow(cut, schema)
    return result.select(
        *[F.col("text").alias(f.name) if f.name == text_name else F.col(f"rest.`{f.name}`") for f in kept], *added
    )
