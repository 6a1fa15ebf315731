"""Toxic documents by a support vector machine with a subsequence string kernel.

The kernel compares two words by the three-letter subsequences they share.  Letters needn't be
neighbours: a gap costs a factor per letter, so ``i-d-i-o-t``, ``idxiot`` and ``i d i o t`` stay
close to the plain word.  A document is toxic if one of its sentences is, and a sentence is as
toxic as its strongest word.

Training takes a bounded sample of labelled documents.  Labels say which documents are toxic,
not where; so each round takes the most telling word of each toxic document for its evidence,
and fits again.  Nyström landmarks (the most frequent words of both kinds) stand for the kernel's feature space.
As the kernel is a sum over subsequences, the fitted machine is one weight for each of them,
and scoring a text is a series of table look-ups.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.llm.arrow import code_points, text_blocks

SPAN = 5  # letters from the first to the last of a subsequence, at most this many steps
DECAY = 0.7  # for each letter skipped
ALPHABET = 64  # 0 a gap, 1 to 26 a to z, 27 to 62 classes of other letters, 63 the start of a word
SAMPLE = 2000  # labelled documents of each class, at most
LANDMARKS = 200
ORDINARY_WORDS = 6000
CLUES = 12
BLOCK = 300_000  # characters scored at a time
ROUNDS = 2

_STEPS = [(one, two) for two in range(2, SPAN + 1) for one in range(1, two)]


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for every subsequence, and the logistic curve over a document's ``evidence``."""

    weights: np.ndarray
    curve: np.ndarray


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """For each code point the symbol of its lower-case letter, 0 for anything else."""
    table = np.zeros(0x110000, dtype=np.uint8)
    for code in range(0x30000):
        if (letter := chr(code)).isalpha():
            low = ord(letter.lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low % 36
    return table


def words_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of a block of texts, the number of each one's word (-1 between words), and each word's text.

    White space ends a word, other characters are gaps in it.  Single letters in a row are one word.
    The place before a word belongs to it and marks its start.
    """
    codes, starts = code_points([" " + text for text in texts], gap=SPAN + 1)
    symbols = _symbols()[codes]
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13)) | (codes == 0xA0)
    inside = np.concatenate([[False], ~blank, [False]])
    begin = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    end = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    single = end - begin == 1
    joined = np.concatenate([[False], single[1:] & single[:-1] & (begin[1:] == end[:-1] + 1)])[: len(begin)]
    number = np.cumsum(~joined) - 1
    word = np.full(len(codes), -1, dtype=np.int32)
    for_each = np.repeat(number, end - begin)
    word[~blank] = for_each
    symbols[begin[~joined] - 1] = ALPHABET - 1
    word[begin[~joined] - 1] = number[~joined]
    text = np.searchsorted(starts, begin[~joined], side="right") - 1
    return symbols, word, text


def _subsequences(symbols: np.ndarray, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(word, subsequence, weight) for all places, one pair of steps at a time."""
    wide = symbols.astype(np.int32)
    for one, two in _STEPS:
        n = len(symbols) - two
        kept = np.flatnonzero(
            (word[:n] == word[two:]) & (word[:n] >= 0) & (symbols[:n] > 0) & (symbols[one : n + one] > 0) & (symbols[two:] > 0)
        )
        key = (wide[kept] * ALPHABET + wide[kept + one]) * ALPHABET + wide[kept + two]
        yield word[kept], key, DECAY ** (two - 2)


def word_scores(symbols: np.ndarray, word: np.ndarray, count: int, weights: np.ndarray) -> np.ndarray:
    """Decision value of each word: the weights of its subsequences over its length in feature space."""
    total, norm = np.zeros(count), np.zeros(count)
    for at, key, weight in _subsequences(symbols, word):
        total += weight * np.bincount(at, weights=weights[key], minlength=count)
        norm += weight**2 * np.bincount(at, minlength=count)
    return total / np.sqrt(np.maximum(norm, 1.0)) + weights[0]  # no subsequence has number 0: it holds the bias


def products(words: list[str], subsequences: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Unit vectors of words times ``table``, which has a row for each of the given subsequences."""
    place = np.full(ALPHABET**3, -1, dtype=np.int32)
    place[subsequences] = np.arange(len(subsequences))
    symbols, word, text = words_of(words)
    out, norm = np.zeros((len(words), table.shape[1]), dtype=np.float32), np.zeros(len(words))
    for at, key, weight in _subsequences(symbols, word):
        norm += weight**2 * np.bincount(text[at], minlength=len(words))
        row = place[key]
        at, row = text[at[row >= 0]], row[row >= 0]
        if len(at):
            first = np.flatnonzero(np.diff(at, prepend=-1))
            out[at[first]] += np.float32(weight) * np.add.reduceat(table[row], first, axis=0)
    return out / np.sqrt(np.maximum(norm, 1.0))[:, None].astype(np.float32)


def vectors_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All subsequences of a few words, and the words' unit vectors over them as columns."""
    symbols, word, text = words_of(words)
    parts = list(_subsequences(symbols, word))
    found = np.unique(np.concatenate([key for _, key, _ in parts]))
    out, norm = np.zeros((len(found), len(words)), dtype=np.float32), np.zeros(len(words))
    for at, key, weight in parts:
        np.add.at(out, (np.searchsorted(found, key), text[at]), weight)
        norm += weight**2 * np.bincount(text[at], minlength=len(words))
    return found, out / np.sqrt(np.maximum(norm, 1.0)).astype(np.float32)


def fit_machine(toxic: list[str], clean: list[str], ridge: float = 1e-3) -> np.ndarray:
    """Weights of all subsequences from a linear support vector machine on Nyström features."""
    counts = [Counter(toxic), Counter(clean)]
    chosen = [word for c in counts for word, _ in sorted(c.items(), key=lambda x: (-x[1], x[0]))[: LANDMARKS // 2]]
    subsequences, landmarks = vectors_of(chosen)
    values, vectors = np.linalg.eigh(products(chosen, subsequences, landmarks).astype(np.float64))
    kept = values > 1e-4
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    words = [*counts[0], *counts[1]]
    x = np.concatenate([products(words[i : i + 1000], subsequences, landmarks) for i in range(0, len(words), 1000)]) @ whiten
    x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
    y = np.concatenate([np.ones(len(counts[0])), -np.ones(len(counts[1]))])
    cost = 0.5 * np.concatenate([np.array([*c.values()]) / c.total() for c in counts])
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(w))
    penalty[-1, -1] = 1e-9
    for _ in range(30):  # Newton steps on the squared hinge loss
        active = y * (x @ w) < 1
        weighted = x[active] * cost[active, None]
        new = np.linalg.solve(weighted.T @ x[active] + penalty, weighted.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    weights = np.zeros(ALPHABET**3, dtype=np.float32)
    weights[subsequences] = landmarks @ (whiten @ w[:-1])
    weights[0] = w[-1]
    return weights


def evidence(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """Per text: its strongest word's value, how many words are on the toxic side, their share, and 1.

    One toxic word tells more in a short text: in a long one it can be chance.
    """
    out = np.zeros((len(texts), 4))
    out[:, 0], out[:, 3] = -1.5, 1
    for start, block in text_blocks(texts, BLOCK):
        symbols, word, text = words_of(block)
        scores = word_scores(symbols, word, len(text), weights)
        strongest = out[start : start + len(block), 0]
        np.maximum.at(strongest, text, scores)
        hits = np.bincount(text, weights=np.clip(scores + 0.5, 0, 1), minlength=len(block))
        out[start : start + len(block), 1] = np.log1p(hits)
        out[start : start + len(block), 2] = np.log((hits + 0.1) / (np.bincount(text, minlength=len(block)) + 10))
    out[:, 0] = out[:, 0].clip(-1.5, 1.5)
    return out


def telling_words(texts: list[str], weights: np.ndarray, least: float, strongest: bool) -> list[str]:
    """Words with a value of ``least`` or more and, if asked, each text's strongest word in any case."""
    found = []
    for _, block in text_blocks(texts, BLOCK):
        symbols, word, text = words_of(block)
        scores = word_scores(symbols, word, len(text), weights)
        chosen = scores >= least
        if strongest:
            order = np.lexsort([scores, text])
            chosen[order[np.flatnonzero(np.diff(text[order], append=-1))]] = True
        codes, _ = code_points([" " + t for t in block], gap=SPAN + 1)
        places = np.flatnonzero(word >= 0)
        numbers = np.flatnonzero(chosen)
        for a, b in zip(*np.searchsorted(word[places], [numbers, numbers + 1]), strict=True):
            found.append("".join(map(chr, codes[places[a] + 1 : places[b - 1] + 1])))
    return found


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, seed: int = 7) -> ToxicityModel:
    """Learn from documents (id, text) and labels (id, toxic 0 or 1).

    At most ``sample`` labelled documents of each class are used, drawn by a seeded hash of the
    id.  NULL labels, ids and texts teach nothing.  If either class is missing, nothing can be
    learnt, and every document scores as the class that there is (0 without labels).
    """
    usable = labels.select("id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)").dropna()
    order = F.xxhash64(F.lit(seed), "id")
    chosen = [usable.where(F.col("toxic") == t).orderBy(order, "id").limit(sample) for t in (1, 0)]
    # twice ``sample`` short rows
    rows = docs.join(F.broadcast(chosen[0].union(chosen[1])), "id").select("id", "text", "toxic").dropna().collect()
    rows = sorted({r["text"]: r for r in sorted(rows, key=lambda r: r["id"])}.values(), key=lambda r: r["id"])
    toxic, clean = ([r["text"] for r in rows if r["toxic"] == t] for t in (1, 0))
    return train(toxic, clean, seed)


def train(toxic: list[str], clean: list[str], seed: int) -> ToxicityModel:
    """Fit on the texts of toxic and clean documents.

    The curve is fitted to values that each half of the texts gets from a machine trained on
    the other half, as a machine's own examples look better than new texts do.
    """
    if not toxic or not clean:
        return ToxicityModel(np.zeros(ALPHABET**3, dtype=np.float32), np.array([0, 0, 0, 30.0 if toxic else -30.0]))
    weights = train_machine(toxic, clean, seed)
    halves = [(toxic[i::2], clean[i::2]) for i in (0, 1)]
    if not all(part for half in halves for part in half):
        halves = [(toxic, clean)] * 2
    values = []
    for half, other in (halves, halves[::-1]):
        learnt = train_machine(*other, seed)
        values.append([evidence(texts, learnt) for texts in half])
    return ToxicityModel(weights, fit_curve(*(np.concatenate(part) for part in zip(*values, strict=True))))


def train_machine(toxic: list[str], clean: list[str], seed: int) -> np.ndarray:
    """Weights of the subsequences, from toxic and clean texts."""
    rng = np.random.default_rng(seed)
    seen = [Counter(word for text in texts for word in {*text.lower().split()}) for texts in (toxic, clean)]

    def telling(word: str) -> float:
        return np.log((seen[0][word] + 0.1) / len(toxic)) - np.log((seen[1][word] + 1) / len(clean))

    chosen = []
    for words in (sorted({*text.lower().split()}) for text in toxic):
        ranked = sorted(((telling(word), word) for word in words), reverse=True)
        near = [word for value, word in ranked if value >= ranked[0][0] - 0.5]
        chosen += near if len(near) <= CLUES else near[:1]  # many equal ones are no evidence
    ordinary = [str(w) for w in rng.permutation(sorted(seen[1]))[:ORDINARY_WORDS]]
    ordinary += [w for w, n in seen[1].most_common(ORDINARY_WORDS) if n > 1]
    weights = np.zeros(ALPHABET**3, dtype=np.float32)
    for _ in range(ROUNDS if chosen and ordinary else 0):
        weights = fit_machine(chosen, ordinary)
        chosen = telling_words(toxic, weights, 0.5, strongest=True)
        ordinary += telling_words(clean, weights, -0.5, strongest=False)  # as often as they occur
    return weights


def fit_curve(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Logistic regression between the evidence of toxic and of clean documents.

    The rarer class weighs more, halfway to equal shares.
    """
    x, y = np.concatenate([toxic, clean]), np.concatenate([np.ones(len(toxic)), np.zeros(len(clean))])
    cost = np.where(y > 0, np.sqrt(len(clean) / len(toxic)), 1.0)
    w, ridge = np.zeros(x.shape[1]), 1e-5 * len(x) * np.diag([1, 1, 1, 0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ w).clip(-30, 30)))
        curvature = (x * (cost * p * (1 - p))[:, None]).T @ x + ridge + 1e-6 * np.eye(len(w))
        w = w + np.linalg.solve(curvature, x.T @ (cost * (y - p)) - ridge @ w)
    return w


def score_toxicity(docs: DataFrame, key: str, model: ToxicityModel, text: str = "text") -> DataFrame:
    """(key, score) for each row: how likely the whole text is toxic, 0 to 1.

    NULL and empty texts score like a text without any telling word.  Repeated rows and NULL keys
    are kept as they are; an empty table gives an empty result.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            scores = 1 / (1 + np.exp(-(evidence(texts, model.weights) @ model.curve).clip(-30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=[key, "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key], docs[text]).mapInArrow(score, f"`{key}` {kind}, score double")
