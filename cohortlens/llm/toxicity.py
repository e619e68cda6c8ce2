"""Toxicity scores from a weighted lexicon.

Texts are folded first: accents and case go, letters of other alphabets and
digits that look like Latin letters become those letters.  An Aho-Corasick
automaton then finds every lexicon entry at the start of a word.  Exceptions
are whole words and phrases of two or three words that cancel the entries they
contain.  The summed weights, plain and normalised by length, give the score.

The lexicon is learned from labelled documents: word beginnings are chosen one
by one by how many toxic documents each explains that earlier ones left.
"""

from __future__ import annotations

import heapq
import math
import pickle
import unicodedata
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.text import code_points, slices, texts_of
from cohortlens.session import ship_to_workers

# Labelled documents of each class that the lexicon is learned from.
TRAINING_DOCS = 3000

# Word beginnings that may enter the lexicon, and how many times more often they must
# occur in toxic documents.  An entry must add so many toxic documents to those that
# earlier ones explain.  Whole words that so many toxic documents have and no clean one
# enter in any case.
ENTRY_LENGTHS = range(3, 13)
MIN_RATIO = 12.0
MIN_NEW_DOCS = 4
CERTAIN_DOCS = 20

# Words of an exception phrase.
PHRASE_WORDS = (2, 3)

_SLICE_CHARS = 400_000

# Planes with letters, among them the mathematical alphabets.
_FOLDED_CODES = 0x20000

# Characters that stand for a Latin letter: digits and signs, then Cyrillic and Greek.
LOOK_ALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
    "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k",
    "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}


@lru_cache(maxsize=1)
def _folding() -> np.ndarray:
    """A byte for each code point of the first two planes: a folded letter, 1 for a letter
    that folds to none, or a space.  The letters i and l count as one, as 1 may be either."""
    table = np.full(_FOLDED_CODES, 32, np.uint8)
    for code in range(_FOLDED_CODES):
        char = chr(code)
        if 0xD800 <= code < 0xE000 or not (char.isalnum() or char in LOOK_ALIKES):
            continue
        base = unicodedata.normalize("NFKD", char.lower())[:1]
        base = LOOK_ALIKES.get(base, base)
        base = "i" if base == "l" else base
        table[code] = ord(base) if "a" <= base <= "z" else 1 if char.isalpha() else 32
    return table


def fold(texts: list[str]) -> list[str]:
    """Each text in folded letters, with a space in front."""
    codes, starts = code_points(texts)
    table = _folding()
    folded = table[np.minimum(codes, _FOLDED_CODES - 1)].tobytes().decode("latin-1")
    return [" " + folded[a:b] for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]


def _beginnings(folded: str) -> set[str]:
    words = set(folded.split())
    return {w[:n] for w in words for n in ENTRY_LENGTHS if n <= len(w)} | {w + " " for w in words if len(w) <= 12}


class ToxicityModel:
    """Lexicon weights (exceptions have weight 0) and the coefficients of the score."""

    def __init__(self, weights: dict[str, float], coefficients: list[float]):
        self.weights, self.coefficients = weights, coefficients
        self._automaton = None

    def __getstate__(self):
        return {"weights": self.weights, "coefficients": self.coefficients, "_automaton": None}

    def weight(self, folded: str) -> float:
        """Summed weights of the entries found.  Of those that begin at the same place the
        longest alone counts, and none counts that begins within an exception."""
        if not self.weights:
            return 0.0
        if self._automaton is None:
            import ahocorasick

            self._automaton = ahocorasick.Automaton()
            for entry, value in self.weights.items():
                self._automaton.add_word(" " + entry, (len(entry), value))
            self._automaton.make_automaton()
        found: dict[int, tuple[int, float]] = {}
        for end, entry in self._automaton.iter(folded + " "):
            start = end - entry[0]
            if start not in found or found[start] < entry:
                found[start] = entry
        total, spared = 0.0, 0
        for start, (length, value) in sorted(found.items()):
            if not value:
                spared = max(spared, start + length)
            elif start >= spared:
                total += value
        return total

    @staticmethod
    def features(weight: float, length: int) -> tuple[float, float, float, float]:
        return 1.0, float(weight > 0), math.log1p(weight), 100 * weight / (100 + length)

    def scores(self, texts: list[str]) -> list[float]:
        out = []
        for part in slices(texts, _SLICE_CHARS):
            for folded in fold(texts[part]):
                x = self.features(self.weight(folded), len(folded))
                z = sum(a * b for a, b in zip(self.coefficients, x))
                out.append(1 / (1 + math.exp(-max(-30.0, min(30.0, z)))))
        return out


def learn_lexicon(toxic: list[str], clean: list[str]) -> dict[str, float]:
    """Weights of the chosen word beginnings over folded texts, and exceptions at 0."""
    entries = [_beginnings(t) for t in toxic]
    counts = Counter(e for found in entries for e in found)
    wanted = {e for e, n in counts.items() if n >= MIN_NEW_DOCS}
    benign = Counter(e for t in clean for e in _beginnings(t) & wanted)
    share = len(toxic) / max(1, len(clean))
    odds = lambda e: (counts[e] + 0.5) / (benign[e] * share + 0.5)
    holders: dict[str, list[int]] = defaultdict(list)
    for i, found in enumerate(entries):
        for e in found & wanted:
            if odds(e) >= MIN_RATIO or not benign[e]:
                holders[e].append(i)
    weights: dict[str, float] = {}
    left = set(range(len(toxic)))
    gains = {e: len(docs) for e, docs in holders.items()}
    certain = [e for e in gains if e.endswith(" ") and gains[e] >= CERTAIN_DOCS and not benign[e]]
    while gains:
        best = max(gains, key=lambda e: (gains[e] - 2 * benign[e], len(e), e))
        new = left.intersection(holders[best])
        if gains[best] - 2 * benign[best] < MIN_NEW_DOCS:
            break
        if len(new) < gains[best]:
            gains[best] = len(new)
            continue
        weights[best] = math.log(odds(best))
        left -= new
        del gains[best]
    weights.update((e, math.log(odds(e))) for e in certain)
    for phrase, n in benign.items():
        if phrase not in weights and n >= MIN_NEW_DOCS and odds(phrase) < 1 and any(phrase.startswith(e) for e in weights):
            weights[phrase] = 0.0
    return weights | dict.fromkeys(exception_phrases(toxic, clean, {e for e, w in weights.items() if w}), 0.0)


def exception_phrases(toxic: list[str], clean: list[str], entries: set[str]) -> list[str]:
    """Phrases around a word of the lexicon that speak for a clean text."""
    lengths = range(min(ENTRY_LENGTHS), max(ENTRY_LENGTHS) + 2)
    listed = lru_cache(maxsize=None)(lambda word: any((word + " ")[:n] in entries for n in lengths))

    def phrases(folded: str) -> set[str]:
        words = folded.split()
        return {
            " ".join(words[start : start + size]) + " "
            for i, word in enumerate(words)
            if listed(word)
            for size in PHRASE_WORDS
            for start in range(max(0, i - size + 1), min(i, len(words) - size) + 1)
        }

    benign = Counter(p for text in clean for p in phrases(text))
    common = {p for p, n in benign.items() if n >= MIN_NEW_DOCS}
    harmful = Counter(p for text in toxic for p in phrases(text) & common) if common else {}
    share = len(toxic) / max(1, len(clean))
    return sorted(p for p in common if harmful.get(p, 0) < benign[p] * share)


def without_near_copies(folded: list[str]) -> list[int]:
    """Indexes of texts that share none of their four lowest phrase hashes with an earlier
    one, so that the words of a text with many near copies don't pass for a pattern."""
    seen: set[int] = set()
    kept = []
    for i, text in enumerate(folded):
        words = text.split()
        phrases = {zlib.crc32(" ".join(p).encode("latin-1")) for p in zip(words, words[1:], words[2:])}
        lowest = heapq.nsmallest(4, phrases)
        if seen.isdisjoint(lowest):
            kept.append(i)
        seen.update(lowest)
    return kept


def _fit(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> list[float]:
    """Ridge logistic regression by Newton steps."""
    beta = np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        gradient = features.T @ (weights * (labels - p)) - 0.01 * beta
        hessian = (features * (weights * p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(len(beta))
        step = np.linalg.solve(hessian, gradient)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return beta.tolist()


def train_toxicity(
    docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS
) -> ToxicityModel:
    """Learn from the documents of ``docs`` that ``labels`` (``doc_id``, ``toxic``) marks.

    About ``training_docs`` of each class are used, chosen by a hash of ``doc_id``; near
    copies count once.  Null labels and texts are left out.  Without documents of both
    classes the model gives every text the share of toxic labels.
    """
    labels = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    totals = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    place = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("toxicity")), F.lit(1_000_000))
    share = F.when(F.col("toxic") == 1, training_docs / max(1, totals.get(1, 0))).otherwise(
        training_docs / max(1, totals.get(0, 0))
    )
    chosen = labels.where(place < share * 1_000_000)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
    sample = rows.select("text", "toxic").toPandas().drop_duplicates("text").sort_values("text")
    folded = fold(sample["text"].tolist())
    distinct = without_near_copies(folded)
    folded = [folded[i] for i in distinct]
    truth = sample["toxic"].to_numpy(float)[distinct]
    toxic = [t for t, y in zip(folded, truth) if y]
    clean = [t for t, y in zip(folded, truth) if not y]
    base = (totals.get(1, 0) + 0.5) / (sum(totals.values()) + 1)
    if not toxic or not clean:
        return ToxicityModel({}, [math.log(base / (1 - base)), 0.0, 0.0, 0.0])
    model = ToxicityModel(learn_lexicon(toxic, clean), [])
    x = np.array([model.features(model.weight(t), len(t)) for t in folded])
    balance = np.where(truth == 1, base / len(toxic), (1 - base) / len(clean)) * len(truth)
    model.coefficients = _fit(x, truth, balance)
    return model


@lru_cache(maxsize=2)
def _loaded(pickled: bytes) -> ToxicityModel:
    return pickle.loads(pickled)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with the score of each text (0 to 1) in column ``name``; a null text is
    scored as an empty one."""
    ship_to_workers(docs.sparkSession)
    pickled = pickle.dumps(model)

    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(_loaded(pickled).scores(texts_of(texts)), dtype=float)

    return docs.withColumn(name, score(F.col(text_column)))
