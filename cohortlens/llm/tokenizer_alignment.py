"""How the tokens of two tokenizers correspond over a corpus.

Both tokenizers cut the same bytes of a text, so two of their tokens are linked
where their byte ranges overlap.  How often each pair of ids is linked in the whole
corpus tells which ids translate into each other, and how usual a document's links are.

Pairs are counted as a database sorts more than it can hold.  Every task gathers the links
of some documents, splits them by the second id into parts and spills each part as a sorted,
compressed run.  Runs of a part are merged through a heap, which adds up the pairs' counts; as
all pairs of a second id are neighbours there, its most frequent ones are known at once.  Then
the runs are read again, and each document receives the counts of its own links.  A run names a
pair once, however many documents hold it, so frequent pairs cost no more than others.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import math
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.text import slices, texts_of
from cohortlens.llm.tokens import tokenizer_path
from cohortlens.session import ship_to_workers
from cohortlens.sources.store import materialize

BYTE_TOKENIZER = "byte_bpe_50k.tiktoken"
PIECE_TOKENIZER = "piece_bpe_32k.model"

# How the byte-level tokenizer splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Links that a task gathers before it spills a run, parts of a run, and runs merged at once.
RUN_LINKS = 3_000_000
PARTS = 16
RUNS_AT_ONCE = 64

_SLICE_CHARS = 1_000_000


@dataclass
class Links:
    """The linked tokens of several texts: per link the text's number and both ids, and per text
    its numbers of tokens and groups and the groups written out."""

    text: np.ndarray
    a: np.ndarray
    b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[bytes]


def _written(size: int, marks: str) -> np.ndarray:
    """Every id below ``size`` in decimal, followed by each of ``marks``; zeros fill the rows."""
    rows = [f"{i}{mark}".encode() for mark in marks for i in range(size)]
    return np.array(rows).view(np.uint8).reshape(len(rows), -1)


class TokenizerPair:
    """A byte-level tokenizer (a) and one of pieces (b) that starts every text with a space."""

    def __init__(self, byte_path: str, piece_path: str):
        import sentencepiece
        import tiktoken

        with open(byte_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._a = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.size_a, self.size_b = max(ranks.values()) + 1, self._b.get_piece_size()
        self._bytes_a = [b""] * self.size_a
        for token, rank in ranks.items():
            self._bytes_a[rank] = token
        pieces = self._b.id_to_piece(list(range(self.size_b)))
        self._bytes_b = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self._lengths_a = np.array(list(map(len, self._bytes_a)))
        self._lengths_b = np.array(list(map(len, self._bytes_b)))
        a, b = _written(self.size_a, ",|"), _written(self.size_b, ",;")
        width = max(a.shape[1], b.shape[1])
        self._written = np.concatenate([np.pad(t, ((0, 0), (0, width - t.shape[1]))) for t in (a, b)])

    def link(self, texts: Sequence[str]) -> Links:
        """The links of ``texts``; a text that is empty or that a tokenizer alters has no tokens."""
        ids_a, ids_b, sizes = [], [], []
        none = np.zeros(0, np.int64)
        for text, b in zip(texts, self._b.encode(list(texts), num_threads=1)):
            data = b" " + text.encode()
            a = self._a.encode_ordinary(" " + text) if text else []
            whole = text and b"".join(map(self._bytes_b.__getitem__, b)) == data
            whole = whole and b"".join(map(self._bytes_a.__getitem__, a)) == data
            ids_a.append(np.array(a) if whole else none)
            ids_b.append(np.array(b) if whole else none)
            sizes.append(len(data) if whole else 0)
        n_a, n_b = np.array(list(map(len, ids_a))), np.array(list(map(len, ids_b)))
        a, b = np.concatenate(ids_a), np.concatenate(ids_b)
        bounds = np.cumsum(sizes)

        # Where tokens end, by byte of all texts; a stretch between two ends is one link.
        ends_a, ends_b = np.cumsum(self._lengths_a[a]) - 1, np.cumsum(self._lengths_b[b]) - 1
        in_a, in_b = np.zeros((2, sum(sizes)), bool)
        in_a[ends_a] = True
        in_b[ends_b] = True
        both = in_a & in_b
        links = np.flatnonzero(in_a | in_b)
        before_a = np.cumsum(in_a, dtype=np.int32) - in_a
        before_b = np.cumsum(in_b, dtype=np.int32) - in_b
        group = np.cumsum(both, dtype=np.int32) - both
        groups = np.flatnonzero(both)

        # Each group lists its a ids, then its b ids.
        codes = np.empty(len(a) + len(b), np.int64)
        until_a, until_b = before_a[groups] + 1, np.concatenate([[0], before_b[groups] + 1])
        codes[np.arange(len(a)) + until_b[group[ends_a]]] = a + self.size_a * both[ends_a]
        codes[np.arange(len(b)) + until_a[group[ends_b]]] = b + self.size_b * both[ends_b] + 2 * self.size_a
        rows = self._written[codes]
        used = rows != 0
        written = rows[used].tobytes()
        stops = np.concatenate([[0], np.cumsum(used.sum(axis=1))])[np.cumsum(n_a + n_b)]
        starts = np.concatenate([[0], stops[:-1]])
        return Links(
            np.searchsorted(bounds, links, side="right"), a[before_a[links]], b[before_b[links]], n_a, n_b,
            np.diff(np.searchsorted(groups, bounds), prepend=0),
            [written[start : max(start, stop - 1)] for start, stop in zip(starts.tolist(), stops.tolist())],
        )


@lru_cache(maxsize=1)
def load_pair(byte_path: str, piece_path: str) -> TokenizerPair:
    """One pair of tokenizers per worker process."""
    return TokenizerPair(byte_path, piece_path)


def _pack(*arrays: np.ndarray) -> bytes:
    """Integer arrays as one compressed block, the first one sorted."""
    first, *others = arrays
    columns = [np.diff(first, prepend=0), *others]
    data = b"".join(np.int64(len(c)).tobytes() + c.astype("<i8").reshape(-1, 1).view(np.uint8).T.tobytes() for c in columns)
    return zstandard.ZstdCompressor(level=1).compress(data)


def _unpack(block: bytes) -> list[np.ndarray]:
    data, arrays, at = zstandard.ZstdDecompressor().decompress(block), [], 0
    while at < len(data):
        size = int(np.frombuffer(data, "<i8", 1, at)[0])
        planes = np.frombuffer(data, np.uint8, 8 * size, at + 8).reshape(8, size)
        arrays.append(np.ascontiguousarray(planes.T).view("<i8").ravel())
        at += 8 + 8 * size
    arrays[0] = np.cumsum(arrays[0])
    return arrays


def _runs(text: np.ndarray, a: np.ndarray, b: np.ndarray, pair: TokenizerPair) -> Iterator[tuple[int, bytes, bytes]]:
    """The sorted run of each part: its pairs with their counts, and which texts use them how often."""
    per_part = math.ceil(pair.size_b / PARTS)
    key = ((b % PARTS) * per_part + b // PARTS) * pair.size_a + a
    texts = int(text.max(initial=0)) + 1
    held, times = np.unique(key * texts + text, return_counts=True)
    key, text = held // texts, held % texts
    bounds = np.searchsorted(key, np.arange(PARTS + 1) * per_part * pair.size_a)
    for part, (start, end) in enumerate(zip(bounds, bounds[1:])):
        if start < end:
            pairs, first = np.unique(key[start:end], return_index=True)
            counts = np.add.reduceat(times[start:end], first)
            users = np.diff(first, append=end - start)
            yield part, _pack(pairs, counts), _pack(pairs, users, text[start:end], times[start:end])


def spilled_links(docs: DataFrame, id_column: str, text_column: str, byte_path: str, piece_path: str, digests: bool) -> DataFrame:
    """The runs of all documents: ``run``, ``part``, ``pairs`` and ``uses``, and in one further row
    per run (part -1) its ``docs``."""
    id_type = docs.schema[id_column].dataType
    counts = [T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")]
    doc = T.StructType([T.StructField("id", id_type), *counts, T.StructField("groups", T.StringType())])

    def spill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = load_pair(byte_path, piece_path)
        run = TaskContext.get().partitionId() << 32
        held: list[tuple[np.ndarray, ...]] = []
        rows: list[tuple] = []

        def flush() -> pd.DataFrame:
            text, a, b = map(np.concatenate, zip(*held))
            runs = [(run, part, pairs, uses, None) for part, pairs, uses in _runs(text, a, b, pair)]
            return pd.DataFrame([(run, -1, None, None, list(rows)), *runs], columns=["run", "part", "pairs", "uses", "docs"])

        for batch in batches:
            texts = texts_of(batch["text"])
            for part in slices(texts, _SLICE_CHARS):
                links = pair.link(texts[part])
                n_links = np.bincount(links.text, minlength=len(links.n_a))
                groups = [hashlib.sha256(g).hexdigest() if g and digests else g.decode() for g in links.groups]
                held.append((links.text + len(rows), links.a, links.b))
                numbers = zip(*(n.tolist() for n in (links.n_a, links.n_b, links.n_groups, n_links)))
                rows += [(i, *n, g) for i, n, g in zip(batch["id"].iloc[part].astype(object).where(batch["id"].iloc[part].notna(), None), numbers, groups)]
                if sum(len(text) for text, _, _ in held) >= RUN_LINKS:
                    yield flush()
                    run += 1
                    held.clear()
                    rows.clear()
        if rows:
            yield flush()

    schema = T.StructType([
        T.StructField("run", T.LongType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("pairs", T.BinaryType()),
        T.StructField("uses", T.BinaryType()),
        T.StructField("docs", T.ArrayType(doc)),
    ])
    named = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return named.mapInPandas(spill, schema)


def _merge(group: pd.DataFrame) -> pd.DataFrame:
    """One run for several: a heap yields their pairs in order, and equal ones add up."""
    runs = [zip(*(column.tolist() for column in _unpack(block))) for block in group["pairs"]]
    merged = [(key, sum(map(itemgetter(1), same))) for key, same in groupby(heapq.merge(*runs), itemgetter(0))]
    keys, counts = np.array(merged, np.int64).T
    return pd.DataFrame({"run": group["run"].iloc[:1], "part": group["part"].iloc[:1], "pairs": [_pack(keys, counts)]})


def pair_counts(spilled: DataFrame) -> DataFrame:
    """``part`` and ``pairs`` (all pairs with their counts) of every part."""
    runs = spilled.where("part >= 0").select("run", "part", "pairs")
    while True:
        most = runs.groupBy("part").count().agg(F.max("count")).first()[0] or 0
        groups = math.ceil(most / RUNS_AT_ONCE)
        dealt = runs.withColumn("turn", F.expr(f"pmod(hash(run), {max(1, groups)})"))
        runs = materialize(dealt.groupBy("part", "turn").applyInPandas(_merge, "run long, part int, pairs binary"), "merged-runs")
        if groups <= 1:
            return runs.select("part", "pairs")


def _returned(size_a: int):
    """A function that gives each text of some runs the counts of its links."""

    def give(runs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(runs):
            keys, totals = _unpack(counts["pairs"].iloc[0])
            b = keys // size_a
            first = np.flatnonzero(np.diff(b, prepend=-1))
            best = totals == np.repeat(np.maximum.reduceat(totals, first), np.diff(first, append=len(b)))
        for run, block in zip(runs["run"], runs["uses"]):
            pairs, users, text, times = _unpack(block)
            at = np.repeat(np.searchsorted(keys, pairs), users)
            n_best, count_sum = np.zeros((2, text.max() + 1), np.int64)
            np.add.at(n_best, text, times * best[at])
            np.add.at(count_sum, text, times * totals[at])
            used = np.flatnonzero(count_sum)
            out.append(pd.DataFrame({"run": run, "place": used, "n_best": n_best[used], "count_sum": count_sum[used]}))
        return pd.concat(out) if out else pd.DataFrame({c: np.zeros(0, np.int64) for c in ("run", "place", "n_best", "count_sum")})

    return give


def align_tokenizers(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    byte_path: str | None = None,
    piece_path: str | None = None,
    digests: bool = False,
) -> DataFrame:
    """One row per row of ``docs``: its id, how many tokens of each tokenizer (``n_a``, ``n_b``),
    groups between common token ends (``n_groups``) and links (``n_links``) it has, how many links
    are the most frequent ones of their second id (``n_best``, ties included), the sum of its links'
    corpus-wide counts (``count_sum``), and ``groups``, such as ``a1,a2|b1;a3|b2,b3``.

    ``digests`` returns the SHA-256 of ``groups`` instead.  Null and empty texts, and texts whose
    tokens do not spell them byte by byte, have zeros and empty groups.  Repeated rows count and return
    once each; an empty table gives an empty result.  Other columns are ignored.
    """
    ship_to_workers(docs.sparkSession)
    byte_path = byte_path or tokenizer_path(name=BYTE_TOKENIZER)
    piece_path = piece_path or tokenizer_path(name=PIECE_TOKENIZER)
    spilled = materialize(spilled_links(docs, id_column, text_column, byte_path, piece_path, digests), "token-links")
    counts = pair_counts(spilled)

    runs = spilled.where("part >= 0").select("run", "part", "uses")
    turns = max(1, math.ceil((runs.agg(F.countDistinct("run")).first()[0] or 0) / RUNS_AT_ONCE))
    dealt = runs.withColumn("turn", F.expr(f"cast(pmod(hash(run), {turns}) as int)"))
    copies = counts.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
    size_a = load_pair(byte_path, piece_path).size_a
    given = dealt.groupBy("part", "turn").cogroup(copies.groupBy("part", "turn")).applyInPandas(
        _returned(size_a), "run long, place int, n_best long, count_sum long"
    )
    sums = given.groupBy("run", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    rows = spilled.where("part = -1").select("run", F.posexplode("docs").alias("place", "doc"))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return rows.join(sums, ["run", "place"], "left").select(
        F.col("doc.id").alias(id_column), "doc.n_a", "doc.n_b", "doc.n_groups", "doc.n_links",
        zero("n_best"), zero("count_sum"), "doc.groups",
    )
