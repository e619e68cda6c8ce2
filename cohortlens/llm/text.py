"""Array views of batches of texts, shared by the operators that scan characters."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import SparkSession

# Rows of documents that go to a Python worker at once.
BATCH_ROWS = 2_000

_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def short_batches(spark: SparkSession) -> None:
    """Let the session hand at most ``BATCH_ROWS`` rows to Python at once.

    Rows of texts are long, and a batch is held several times over, in the worker and in the
    executor beside it.  A lower setting stays as it is.
    """
    if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))


def texts_of(column) -> list[str]:
    """The texts of a pandas column, with nulls as empty texts."""
    return [t if isinstance(t, str) else "" for t in column]


def slices(texts: Sequence[str], max_chars: int) -> Iterator[slice]:
    """Consecutive slices of ``texts`` of about ``max_chars`` characters, so that
    array work on a batch takes bounded memory.  A longer text is a slice of its own."""
    start = held = 0
    for i, text in enumerate(texts):
        if i > start and held + len(text) > max_chars:
            yield slice(start, i)
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points of ``texts`` in one array, and where each text starts in it
    (one entry more than there are texts)."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=starts[1:])
    return codes, starts


def mix64(values: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each unsigned 64-bit value (the splitmix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x += np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x
