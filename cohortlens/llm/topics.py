"""Topics of texts, learned from their words.

The tokens of a text add up to a short profile: every token has a random
direction, and rare tokens weigh more than frequent ones.  Texts about the same
things use the same rare words, so their profiles point the same way.  Rounds of
k-means over the profiles of all texts find the topics.

Profiles hold whole numbers, so that sums do not depend on how rows are spread
and a repeated run finds the same topics.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text import texts_of
from cohortlens.llm.tokens import load_tokenizer, tokenizer_path
from cohortlens.session import ship_to_workers

TOPICS = 12
ROUNDS = 6

# Texts among which the first centres are chosen; the rounds cover all texts.
STARTING_TEXTS = 1000

_WIDTH = 32
_VOCABULARY = 1 << 16


@lru_cache(maxsize=1)
def _directions() -> np.ndarray:
    """A direction for each token id.  Ids ascend from frequent to rare tokens, so that they
    serve as weights."""
    drawn = np.random.default_rng(0).standard_normal((_VOCABULARY, _WIDTH), np.float32)
    return drawn * (np.arange(_VOCABULARY, dtype=np.float32)[:, None] / _VOCABULARY)


def profile(ids: np.ndarray) -> bytes | None:
    """The profile of a text with these token ids; none for a text without tokens."""
    ids = np.sort(ids)
    distinct = ids[np.diff(ids, prepend=ids[:1] + 1) != 0]
    summed = _directions().take(distinct % _VOCABULARY, axis=0).sum(axis=0)
    length = float(np.sqrt(summed @ summed))
    return np.rint(summed * (127 / length)).astype(np.int8).tobytes() if length else None


def count_words(docs: DataFrame, text_column: str = "text", tokenizer: str | None = None) -> Column:
    """A struct of each text's ``tokens``, with one for its end, and its profile ``words``."""
    ship_to_workers(docs.sparkSession)
    path = tokenizer or tokenizer_path()

    @F.pandas_udf("tokens long, words binary")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode_all = load_tokenizer(path).encode_all
        for texts in batches:
            rows = []
            for encoded in encode_all(texts_of(texts)):
                ids = np.frombuffer(encoded, "<u4")
                rows.append((len(ids) + 1, profile(ids)))
            yield pd.DataFrame(rows, columns=["tokens", "words"])

    return count(F.col(text_column))


def nearest(profiles: pd.Series, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The profiles as rows, and the centre that each points to most."""
    rows = np.frombuffer(b"".join(profiles), np.int8).reshape(-1, _WIDTH).astype(np.int64)
    return rows, (rows @ centres.T).argmax(axis=1)


def _directed(sums: np.ndarray) -> np.ndarray:
    return sums / np.maximum(np.sqrt((sums**2).sum(axis=1, keepdims=True)), 1e-9)


def topic_centres(profiles: DataFrame, topics: int = TOPICS, rounds: int = ROUNDS) -> np.ndarray:
    """Directions of up to ``topics`` topics; ``profiles`` has a column ``words`` without nulls."""
    start = profiles.distinct().orderBy(F.xxhash64("words"), "words").limit(STARTING_TEXTS).collect()
    if not start:
        return np.zeros((1, _WIDTH))
    rows = _directed(np.array([np.frombuffer(r["words"], np.int8) for r in start], float))
    chosen, likeness = [0], rows @ rows[0]
    while len(chosen) < min(topics, len(rows)):
        chosen.append(int(likeness.argmin()))
        likeness = np.maximum(likeness, rows @ rows[chosen[-1]])
    centres = rows[chosen]
    for _ in range(rounds):

        def add(batches: Iterator[pd.DataFrame], centres: np.ndarray = centres) -> Iterator[pd.DataFrame]:
            sums = np.zeros(centres.shape, np.int64)
            for batch in filter(len, batches):
                found, topic = nearest(batch["words"], centres)
                np.add.at(sums, topic, found)
            yield pd.DataFrame({"place": np.arange(sums.size), "n": sums.ravel()})

        added = profiles.mapInPandas(add, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
        sums = np.zeros(centres.size)
        sums[added["place"]] = added["n"]
        sums = sums.reshape(centres.shape)
        centres = np.where(sums.any(axis=1, keepdims=True), _directed(sums), centres)
    return centres


def topic_of(docs: DataFrame, column: str) -> Column:
    """The topic of each profile in ``column`` of ``docs``, learned from all of them; null for none."""
    centres = topic_centres(docs.select(F.col(column).alias("words")).where("words is not null"))

    @F.pandas_udf("string")
    def name(profiles: pd.Series) -> pd.Series:
        named = profiles.astype(object).where(profiles.notna(), None)
        known = named[profiles.notna()]
        if len(known):
            named[known.index] = [f"topic {t + 1}" for t in nearest(known, centres)[1]]
        return named

    return name(F.col(column))
