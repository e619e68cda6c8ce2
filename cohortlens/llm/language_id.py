"""Language identification by cross-parsing entropy.

A suffix automaton of labelled text per language reads a text and cuts it into
the longest phrases that occur in the labelled text.  The language that needs
the fewest phrases, normalised by the length of the labelled text, wins.

The automata run over many pieces of text side by side: a table gives the next
state for every state and character, and one array step moves all pieces by a
character.  Texts are cut into pieces of equal length, each of which begins a
new phrase.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.text import code_points, slices, texts_of
from cohortlens.session import ship_to_workers

# Labelled characters per language that its automaton holds, and the longest excerpt
# that one document gives to them.
TRAINING_CHARS = 24_000
EXCERPT_CHARS = 600

UNDETERMINED = "und"

# Letters that get a symbol of their own; the others share one.
ALPHABET = 60
_GAP, _OTHER, _END = 0, 1, 2

PIECE_CHARS = 256
_SLICE_CHARS = 1_500_000
_BREAK = 1 << 30


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``symbols``."""
    edges: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for c in symbols:
        state = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in edges[p]:
            edges[p][c] = state
            p = link[p]
        if p >= 0:
            q = edges[p][c]
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                copy = len(edges)
                edges.append(dict(edges[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and edges[p].get(c) == q:
                    edges[p][c] = copy
                    p = link[p]
                link[q] = link[state] = copy
        last = state
    return edges


class LanguageModel:
    """Automata of all languages in one transition table."""

    def __init__(self, texts: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in texts]
        letters = Counter(c for _, text in texts for c in text.lower() if c.isalpha())
        self.symbol = np.full(sys.maxunicode + 1, _GAP, np.uint8)
        letter = np.fromiter(map(str.isalpha, map(chr, range(len(self.symbol)))), bool, len(self.symbol))
        self.symbol[letter] = _OTHER
        for number, (char, _) in enumerate(letters.most_common(ALPHABET), _END + 1):
            for form in (char, char.upper()):
                if len(form) == 1:
                    self.symbol[ord(form)] = number
        self.width = ALPHABET + _END + 1
        tables, self.roots, self.scale = [], [], []
        start = 0
        for _, text in texts:
            codes = self.symbol[code_points([text])[0]]
            edges = suffix_automaton(codes.tolist())
            table = np.empty((len(edges), self.width), np.int32)
            first = np.array([edges[0].get(c, 0) for c in range(self.width)], np.int32)
            table[:] = (first + start) | _BREAK
            for state, out in enumerate(edges):
                table[state, list(out)] = np.fromiter(out.values(), np.int32, len(out)) + start
            table[:, _END] = start
            tables.append(table)
            self.roots.append(start)
            self.scale.append(np.log2(max(2, len(text))))
            start += len(edges)
        self.table = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32)

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases (languages x texts) that each text is cut into, and its letters."""
        codes, starts = code_points(texts)
        symbols = self.symbol[codes]
        lengths = np.diff(starts)
        pieces = -(-lengths // PIECE_CHARS)
        first = np.concatenate([[0], np.cumsum(pieces)])
        grid = np.full(int(first[-1]) * PIECE_CHARS, _END, np.uint8)
        grid[np.arange(len(symbols)) + np.repeat(first[:-1] * PIECE_CHARS - starts[:-1], lengths)] = symbols
        columns = np.ascontiguousarray(grid.reshape(-1, PIECE_CHARS).T)
        state = np.repeat(np.array(self.roots, np.int32)[:, None], columns.shape[1], axis=1)
        breaks = np.zeros(state.shape, np.int32)
        for column in columns:
            moved = self.table[state * self.width + column]
            breaks += moved >> 30
            state = moved & (_BREAK - 1)
        sums = lambda values, at: np.diff(np.concatenate([np.zeros((len(values), 1), np.int64), np.cumsum(values, axis=1)], axis=1)[:, at])
        return sums(breaks, first) + pieces, sums((symbols != _GAP)[None], starts)[0]

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The language of each text and how sure it is: the posterior under code lengths
        of each phrase, per phrase of the best language up to ten."""
        names, scores = [], []
        for part in slices(texts, _SLICE_CHARS):
            phrases, letters = self.phrases(texts[part])
            bits = phrases * np.array(self.scale)[:, None]
            best = bits.argmin(axis=0)
            fewest = np.maximum(bits.min(axis=0), 1)
            odds = np.exp2(-np.minimum(10 * (bits / fewest - 1) * np.minimum(1, phrases.min(axis=0) / 10), 60))
            sure = 1 / odds.sum(axis=0)
            names += [self.languages[b] if n else UNDETERMINED for b, n in zip(best, letters)]
            scores += [float(s) if n else 0.0 for s, n in zip(sure, letters)]
        return names, scores


@lru_cache(maxsize=2)
def load_model(texts: tuple[tuple[str, str], ...]) -> LanguageModel:
    """One set of automata per worker process."""
    return LanguageModel(texts)


def language_samples(labelled: DataFrame, training_chars: int = TRAINING_CHARS) -> tuple[tuple[str, str], ...]:
    """``training_chars`` characters of text for each language of ``labelled``
    (``doc_id``, ``text``, ``lang``): excerpts of documents chosen by a hash of their id.

    Null texts and languages are left out.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg(F.sum(F.least(F.length("text"), F.lit(EXCERPT_CHARS))).alias("chars"))
    share = F.lit(2_000_000.0 * training_chars) / F.greatest(F.col("chars"), F.lit(1))
    place = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("language")), F.lit(1_000_000))
    chosen = labelled.join(F.broadcast(sizes), "lang").where(place <= share)
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - EXCERPT_CHARS) / 2)).cast("int")
    rows = chosen.select("lang", place.alias("place"), F.substring("text", middle, F.lit(EXCERPT_CHARS)).alias("text"))
    excerpts: dict[str, list[str]] = {}
    for row in sorted(rows.distinct().collect()):
        excerpts.setdefault(row["lang"], []).append(row["text"])
    return tuple((lang, " ".join(parts)[:training_chars]) for lang, parts in sorted(excerpts.items()))


def identify_language(docs: DataFrame, samples: tuple[tuple[str, str], ...], text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1).

    A null text and one without letters is ``und`` with score 0, as is every text if there
    are no samples.
    """
    ship_to_workers(docs.sparkSession)
    schema = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    @F.pandas_udf(schema)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            texts = texts_of(texts)
            found = load_model(samples).predict(texts) if samples else ([UNDETERMINED] * len(texts), [0.0] * len(texts))
            yield pd.DataFrame({"lang_pred": pd.Series(found[0], dtype=object), "score": pd.Series(found[1], dtype=float)})

    kept = [docs[f"`{c}`"] for c in docs.columns if c not in schema.names]
    return docs.select(*kept, predict(F.col(text_column)).alias("language")).select(
        *[f"`{c}`" for c in docs.columns if c not in schema.names], "language.*"
    )
