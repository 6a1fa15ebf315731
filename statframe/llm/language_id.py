"""Language identification with hyperdimensional n-gram profiles.

Every letter has a random vector of +1 and -1.  A three-letter sequence is *bound* into one
vector: the product of its letters' vectors, each rotated by its place.  A text *bundles*
(adds) the vectors of its sequences, a language bundles its texts, and a text gets the
language whose profile has the largest cosine with it.

Bundling is linear, so a block of texts takes one matrix product of sequence counts and
sequence vectors.  Profiles are sums, so training is one aggregation over all labelled
texts; only one vector per language reaches the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.llm.arrow import code_points, text_blocks

DIMENSIONS = 1024
SEED = 17
UNDETERMINED = "und"
MOST_COUNTS = 8_000_000  # texts times trigrams counted together


@dataclass(frozen=True)
class LanguageProfiles:
    """One unit vector per language, in the order of ``languages``."""

    languages: list[str]
    vectors: np.ndarray
    seed: int = SEED


@lru_cache(maxsize=100_000)
def _letter_vector(code: int, dimensions: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, code]).integers(0, 2, dimensions, dtype=np.int8) * 2 - 1


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point: itself if it is a letter, else 0."""
    return np.fromiter((i if chr(i).isalpha() else 0 for i in range(0x110000)), dtype=np.uint32, count=0x110000)


def ngram_blocks(texts: list[str | None], most: int = MOST_COUNTS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, texts, trigrams, counts) for runs of texts.

    Scripts with many letters have many trigrams.  A run is halved until its table of
    counts holds ``most`` numbers or one text, so memory stays bounded and time grows with the text.
    """
    waiting = list(text_blocks(texts))[::-1]
    while waiting:
        start, run = waiting.pop()
        grams, row, column = ngrams(run)
        if len(run) * len(grams) > most and len(run) > 1:
            half = len(run) // 2
            waiting += [(start + half, run[half:]), (start, run[:half])]
            continue
        counts = np.bincount(row * len(grams) + column, minlength=len(run) * len(grams))
        yield start, len(run), grams, counts.reshape(len(run), len(grams)).astype(np.float32)


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter trigrams of a run of texts: the distinct ones as 3 code points, and (text, trigram) of each occurrence.

    Case is folded and anything but a letter counts as one kind of gap.  Trigrams have a letter
    in the middle or on both sides, so that every text with a letter has one.
    """
    codes, starts = code_points([" " + t.lower() for t in texts], gap=2)
    codes = _letters()[codes]
    seen = np.zeros(0x110000, dtype=bool)
    seen[codes] = True
    alphabet = np.flatnonzero(seen)
    place = np.zeros(0x110000, dtype=np.int64)
    place[alphabet] = np.arange(len(alphabet))
    local, width = place[codes], len(alphabet)
    letter = codes > 0
    kept = np.flatnonzero(letter[1:-1] | (letter[:-2] & letter[2:]))
    keys = (local[kept] * width + local[kept + 1]) * width + local[kept + 2]
    if width**3 <= 4 * len(codes) + 1_000_000:  # a small alphabet: count without sorting
        distinct = np.flatnonzero(np.bincount(keys, minlength=width**3))
        number = np.zeros(width**3, dtype=np.int64)
        number[distinct] = np.arange(len(distinct))
        column = number[keys]
    else:
        distinct, column = np.unique(keys, return_inverse=True)
    row = np.searchsorted(starts, kept + 1, side="right") - 1  # a gap before a text belongs to it
    grams = alphabet[np.stack([distinct // width**2, distinct // width % width, distinct % width], axis=1)]
    return grams, row, column


def bind(grams: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """Vectors of trigrams: the product of the letters' vectors, rotated by 0, 1 and 2 places."""
    alphabet, inverse = np.unique(grams, return_inverse=True)
    inverse = inverse.reshape(grams.shape)
    letters = np.stack([_letter_vector(int(c), dimensions, seed) for c in alphabet])
    out = letters[inverse[:, 0]]
    for shift in (1, 2):
        out = out * np.roll(letters, shift, axis=1)[inverse[:, shift]]
    return out.astype(np.float32)


def bundle(grams: np.ndarray, counts: np.ndarray, dimensions: int, seed: int, most_cells: int = 8_000_000) -> np.ndarray:
    """Sum of the trigrams' vectors for each row of ``counts``."""
    out, step = np.zeros((len(counts), dimensions), dtype=np.float32), max(1, most_cells // dimensions)
    for i in range(0, len(grams), step):
        out += counts[:, i : i + step] @ bind(grams[i : i + step], dimensions, seed)
    return out


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zero rows stay zero."""
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, length, out=np.zeros_like(rows), where=length > 0)


def fit_profiles(
    docs: DataFrame, text: str = "text", language: str = "lang", dimensions: int = DIMENSIONS, seed: int = SEED
) -> LanguageProfiles:
    """Learn one profile per language from all rows with a text and a language.

    Each text counts alike, whatever its length.  Rows with a NULL text or language and texts
    without letters teach nothing; repeated rows count each time.  Without any row to learn
    from, there are no profiles and every text stays undetermined.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), dtype=object)
            for start, size, grams, counts in ngram_blocks(batch.column(0).to_pylist()):
                of, counts = names[start : start + size], unit(counts)
                known = sorted(set(of))
                added = bundle(grams, np.stack([counts[of == name].sum(axis=0) for name in known]), dimensions, seed)
                for name, vector in zip(known, added.astype(np.float64), strict=True):
                    sums[name] = sums.get(name, 0) + vector
        for name, vector in sums.items():
            yield pa.RecordBatch.from_pydict({"name": [name], "vector": pa.array([vector], pa.list_(pa.float64()))})

    rows = docs.select(docs[text].alias("t"), docs[language].alias("l")).dropna()
    sums = rows.mapInArrow(partial, "name string, vector array<double>")
    summed = (
        sums.select("name", F.posexplode("vector").alias("place", "value"))
        .groupBy("name", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("name")
        .agg(F.expr("transform(array_sort(collect_list(struct(place, value))), x -> x.value)").alias("vector"))
    )
    found = sorted((r["name"], r["vector"]) for r in summed.collect())
    found = [(name, v) for name, v in found if np.any(v)]
    if not found:
        return LanguageProfiles([], np.zeros((0, dimensions), dtype=np.float32), seed)
    vectors = np.array([v for _, v in found])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if len(found) > 1:  # what all languages share (spaces, common endings) tells nothing about one of them
        vectors -= vectors.mean(axis=0)
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    return LanguageProfiles([name for name, _ in found], vectors.astype(np.float32), seed)


def identify_language(docs: DataFrame, key: str, profiles: LanguageProfiles, text: str = "text") -> DataFrame:
    """(key, lang_pred, score) for each row: the language of the whole text and its cosine, 0 to 1.

    A NULL or empty text, or one without letters, is ``und`` with score 0.  Equal cosines go to
    the alphabetically first language.  Repeated rows and NULL keys are kept as they are.
    """
    languages, vectors, seed = profiles.languages, profiles.vectors, profiles.seed

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for _, size, grams, counts in ngram_blocks(batch.column(1).to_pylist()):
                found = unit(bundle(grams, counts, vectors.shape[1], seed))
                cosines = found @ vectors.T if languages else np.zeros((size, 1))
                known = found.any(axis=1) & bool(languages)
                best = cosines.argmax(axis=1)
                names += [languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
                scores += np.where(known, cosines.max(axis=1).clip(0, 1), 0.0).astype(float).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[key, "lang_pred", "score"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key], docs[text]).mapInArrow(score, f"`{key}` {kind}, lang_pred string, score double")
