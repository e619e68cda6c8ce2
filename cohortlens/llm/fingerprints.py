"""Similarity digests of texts from improbable features.

A feature is a window of 64 bytes.  Its entropy is compared with the entropies
of all windows of the corpus: the rarer, the more it tells.  In every run of 64
windows the rarest one gains a point, and windows with enough points are
selected.  Their hashes go into chained Bloom filters of 256 bytes.  Two digests
are alike as far as their filters share more bits than chance explains.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.text import mix64, slices, texts_of
from cohortlens.session import ship_to_workers

WINDOW = 64
LEVELS = 1000

# Points from which a window is selected, features per filter, and bits set by each.
MIN_POINTS = 16
FILTER_FEATURES = 160
FILTER_BITS = 2048
BITS_PER_FEATURE = 5

_SLICE_CHARS = 500_000
_CACHE_BYTES = 1 << 16


def _layout(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``texts`` with a window of zeros before, between and after
    them, and where the windows of each text start and end.

    A text shorter than a window has one, filled up with zeros; an empty text has none.
    """
    encoded = [t.encode() for t in texts]
    gap = bytes(WINDOW)
    data = np.frombuffer(gap + gap.join([*encoded, gap]), np.uint8)
    lengths = np.array([len(e) for e in encoded], np.int64)
    starts = WINDOW + np.concatenate([[0], np.cumsum(lengths + WINDOW)[:-1]]).astype(np.int64)[: len(texts)]
    return data, starts, starts + np.where(lengths > 0, np.maximum(lengths - WINDOW, 0) + 1, 0)


@lru_cache(maxsize=1)
def _steps() -> np.ndarray:
    """By how much one more equal byte raises the sum of c log2 c, in 1/65536."""
    counts = np.arange(WINDOW + 2, dtype=float)
    terms = counts * np.log2(np.maximum(counts, 1))
    return np.round(np.diff(terms) * 65536).astype(np.int64)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy (0 to 1000) of the window that starts at each byte.

    The entropy changes with each byte by how often the byte that leaves and the one that
    enters occur in between; those counts come from comparing the data with itself shifted.
    """
    following = np.zeros(len(data), np.uint8)
    preceding = np.zeros(len(data), np.uint8)
    for at in range(0, len(data), _CACHE_BYTES):
        part = data[at : at + _CACHE_BYTES + WINDOW - 1]
        after, before = following[at : at + len(part)], preceding[at : at + len(part)]
        size = min(_CACHE_BYTES, len(part))
        for shift in range(1, WINDOW):
            width = min(size, len(part) - shift)
            if width > 0:
                equal = (part[:width] == part[shift : shift + width]).view(np.uint8)
                after[:width] += equal
                before[shift : shift + width] += equal
    steps = _steps()
    first = steps.cumsum()[np.bincount(data[:WINDOW]) - 1][np.bincount(data[:WINDOW]) > 0].sum()
    change = steps[preceding[WINDOW:]] - steps[following[:-WINDOW]]
    total = first + np.concatenate([[0], np.cumsum(change)])
    return np.clip(LEVELS - total * LEVELS // (65536 * WINDOW * 6), 0, LEVELS).astype(np.int64)


def entropy_histogram(docs: DataFrame, text_column: str = "text") -> list[int]:
    """How many windows of all texts have each entropy level."""
    ship_to_workers(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(LEVELS + 1, np.int64)
        for batch in batches:
            texts = texts_of(batch["text"])
            for part in slices(texts, _SLICE_CHARS):
                data, starts, ends = _layout(texts[part])
                inside = np.zeros(len(data) + 1, np.int8)
                np.add.at(inside, starts, 1)
                np.add.at(inside, ends, -1)
                levels = entropy_levels(data)
                totals += np.bincount(levels[inside.cumsum()[: len(levels)] > 0], minlength=LEVELS + 1)
        yield pd.DataFrame({"level": np.arange(LEVELS + 1), "n": totals})

    counted = docs.select(F.col(text_column).alias("text")).mapInPandas(count, "level int, n long")
    sums = {r["level"]: r["n"] for r in counted.groupBy("level").agg(F.sum("n").alias("n")).collect()}
    return [sums.get(level, 0) for level in range(LEVELS + 1)]


def rarity_ranks(histogram: list[int]) -> np.ndarray:
    """The rank of each entropy level, the rarest first."""
    ranks = np.empty(LEVELS + 1, np.int64)
    ranks[np.argsort(histogram, kind="stable")] = np.arange(LEVELS + 1)
    return ranks


def digests(texts: list[str], ranks: np.ndarray) -> list[str]:
    """The fingerprint of each text; that of an empty text is empty."""
    data, starts, ends = _layout(texts)
    levels = entropy_levels(data)
    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends, -1)
    valid = inside.cumsum()[: len(levels)] > 0
    worst = LEVELS + 1
    place = np.int64(len(data) + 1)
    rarest = np.where(valid, ranks[levels], worst) * place + np.arange(len(levels))
    for reach in (1, 2, 4, 8, 16, 32):
        rarest = np.minimum(rarest[:-reach], rarest[reach:])
    won = rarest[rarest < worst * place] % place
    chosen = np.flatnonzero(np.bincount(won, minlength=len(data)) >= MIN_POINTS)
    words = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[chosen].copy().view("<u8")
    feature = np.zeros(len(chosen), np.uint64)
    for i in range(WINDOW // 8):
        feature = mix64(feature ^ words[:, i])
    owner = np.searchsorted(starts, chosen, "right") - 1
    counts = np.bincount(owner, minlength=len(texts))
    filters = -(-counts // FILTER_FEATURES)
    first = np.concatenate([[0], np.cumsum(filters)])
    order = np.arange(len(chosen)) - np.repeat(np.cumsum(counts) - counts, counts)
    bits = np.zeros((int(first[-1]), FILTER_BITS), bool)
    row = first[owner] + order // FILTER_FEATURES
    for i in range(BITS_PER_FEATURE):
        bits[row, ((feature >> np.uint64(11 * i)) % np.uint64(FILTER_BITS)).astype(np.int64)] = True
    packed = np.packbits(bits, axis=1)
    return [base64.b64encode(packed[a:b].tobytes()).decode() for a, b in zip(first[:-1], first[1:])]


def likeness(left: str, right: str) -> float:
    """How alike two fingerprints are, from 0 to 1.

    Each filter of the shorter chain is held against its best match in the other: the
    shared bits beyond those expected by chance, as a share of the most possible.
    """
    if left == right:
        return 1.0
    if not left or not right:
        return 0.0
    a, b = (np.frombuffer(base64.b64decode(x), np.uint8).reshape(-1, FILTER_BITS // 8) for x in (left, right))
    a, b = (a, b) if len(a) <= len(b) else (b, a)
    ones_a, ones_b = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b))
    best = []
    for row, ones in zip(a, ones_a):
        shared = np.bitwise_count(row & b).sum(axis=1, dtype=np.int64)
        chance, most = ones * ones_b / FILTER_BITS, np.minimum(ones, ones_b)
        best.append(float(((shared - chance) / np.maximum(most - chance, 1)).max()))
    return min(1.0, max(0.0, sum(best) / len(best)))


def compare_texts(texts: DataFrame, histogram: list[int], column: str, others: dict[str, str]) -> DataFrame:
    """``texts`` with the fingerprints of its text columns and their likeness.

    ``others`` names the text columns that are held against ``column``, and for each the
    column that gets the likeness.  The fingerprint of a column ``c`` is in
    ``c_fingerprint``.  Text columns are dropped; null texts count as empty ones.
    """
    ship_to_workers(texts.sparkSession)
    ranks = rarity_ranks(histogram)
    columns = [column, *others]
    names = [*(f"{c}_fingerprint" for c in columns), *others.values()]
    types = [T.StringType()] * len(columns) + [T.DoubleType()] * len(others)
    schema = T.StructType([T.StructField(n, t) for n, t in zip(names, types)])

    @F.pandas_udf(schema)
    def compare(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            given = [texts_of(c) for c in batch]
            distinct = list(dict.fromkeys(t for c in given for t in c))
            known: dict[str, str] = {}
            for part in slices(distinct, _SLICE_CHARS):
                known.update(zip(distinct[part], digests(distinct[part], ranks)))
            found = [[known[t] for t in c] for c in given]
            near = [[likeness(a, b) for a, b in zip(found[0], other)] for other in found[1:]]
            series = [pd.Series(x, dtype=object) for x in found] + [pd.Series(x, dtype=float) for x in near]
            yield pd.DataFrame(dict(zip(names, series)))

    kept = [f"`{c}`" for c in texts.columns if c not in columns]
    return texts.select(*kept, compare(*columns).alias("_compared")).select(*kept, "_compared.*")
