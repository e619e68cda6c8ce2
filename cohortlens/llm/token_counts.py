"""Token counts that follow edits without encoding a document again.

Each document keeps a segment tree over its white-space delimited chunks: a
leaf holds the tokens of a chunk, an inner node the sum of its two children.
An edit re-encodes only the chunks that it touches or adjoins, which is all
the context that their tokens depend on, and updates the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.text import texts_of
from cohortlens.llm.tokens import WordTokenizer, chunks_of, load_tokenizer, tokenizer_path
from cohortlens.session import ship_to_workers

# What masking replaces: e-mail addresses, network addresses and long digit groups.
_PERSONAL = re.compile(
    r"(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)|(?P<ip>\b\d{1,3}(?:\.\d{1,3}){3}\b)|(?P<number>\+?\b\d[\d -]{7,}\d\b)"
)

Edit = tuple[int, int, str]


def masking_edits(text: str) -> list[Edit]:
    """Edits (start, end, replacement) that mask personal data in ``text``."""
    return [(m.start(), m.end(), f"[{m.lastgroup}]") for m in _PERSONAL.finditer(text)]


def apply_edits(text: str, edits: list[Edit]) -> str:
    """``text`` with non-overlapping edits in ascending order applied."""
    parts, at = [], 0
    for start, end, new in edits:
        parts += [text[at:start], new]
        at = end
    return "".join([*parts, text[at:]])


class TokenTree:
    """Token counts of one text."""

    def __init__(self, text: str, tokenizer: WordTokenizer):
        self.text, self.tokenizer = text, tokenizer
        chunks = chunks_of(text)
        self.starts: list[int] | None = None
        self.chunks = chunks
        leaves = np.fromiter((len(ids) >> 2 for ids in tokenizer.chunk_ids(chunks)), np.int64, len(chunks))
        self.levels = [leaves]
        while len(leaves) > 1:
            leaves = np.add.reduceat(leaves, np.arange(0, len(leaves), 2))
            self.levels.append(leaves)
        self.encoded_chars = 0

    @property
    def total(self) -> int:
        return int(self.levels[-1][0]) if len(self.levels[-1]) else 0

    def _locate(self) -> None:
        """Where each chunk starts and ends in the text."""
        self.starts, at = [], 0
        for chunk in self.chunks:
            at = self.text.index(chunk, at)
            self.starts.append(at)
            at += len(chunk)
        self.ends = [s + len(c) for s, c in zip(self.starts, self.chunks)]

    def _set(self, leaf: int, value: int) -> None:
        self.levels[0][leaf] = value
        for below, level in zip(self.levels, self.levels[1:]):
            leaf >>= 1
            level[leaf] = below[2 * leaf : 2 * leaf + 2].sum()

    def edit(self, edits: list[Edit]) -> int:
        """Apply non-overlapping edits in ascending order and return the new total."""
        if not edits:
            return self.total
        if not self.chunks:
            return len(self.tokenizer.encode(apply_edits(self.text, edits))) >> 2
        if self.starts is None:
            self._locate()
        groups: list[tuple[int, int, list[Edit]]] = []
        for change in edits:
            first = int(np.searchsorted(self.ends, change[0]))
            last = int(np.searchsorted(self.starts, change[1], "right")) - 1
            first, last = min(first, len(self.chunks) - 1), max(last, 0)
            first, last = min(first, last), max(first, last)
            if groups and first <= groups[-1][1]:
                before = groups.pop()
                groups.append((before[0], max(last, before[1]), [*before[2], change]))
            else:
                groups.append((first, last, [change]))
        for first, last, changes in groups:
            start = min(self.starts[first], changes[0][0])
            end = max(self.ends[last], changes[-1][1])
            region = apply_edits(self.text[start:end], [(a - start, b - start, new) for a, b, new in changes])
            self.encoded_chars += len(region)
            self._set(first, len(self.tokenizer.encode(region)) >> 2)
            for leaf in range(first + 1, last + 1):
                self._set(leaf, 0)
        return self.total


def count_masked_tokens(
    docs: DataFrame, tokenizer: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row of ``docs``: its id, ``tokens``, ``edits`` (spans of personal data masked),
    ``masked_tokens`` and ``encoded_chars`` (characters encoded again for the edits).

    A null text counts as an empty one, with no tokens.
    """
    ship_to_workers(docs.sparkSession)
    path = tokenizer or tokenizer_path()
    names = [id_column, "tokens", "edits", "masked_tokens", "encoded_chars"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_tokenizer(path)
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], texts_of(batch["text"])):
                tree = TokenTree(text, encoder)
                before, edits = tree.total, masking_edits(text)
                rows.append((key, before, len(edits), tree.edit(edits), tree.encoded_chars))
            yield pd.DataFrame(rows, columns=names)

    fields = [T.StructField(name, T.LongType()) for name in names[1:]]
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), *fields])
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInPandas(count, schema)
