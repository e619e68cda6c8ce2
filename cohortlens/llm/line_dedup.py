"""Lines that many documents repeat, such as menus, notices and licence texts.

One aggregation counts the documents of every distinct line and finds the last
one, by 128-bit hashes of the lines.  The lines that enough documents share go
into an index: a minimal perfect hash per shard gives each line a slot of its own
in arrays of fingerprints, document counts and last documents.  A line takes about
25 bytes there, whatever its length.  The documents then probe the arrays where they
are, so that neither texts nor lines are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text import mix64, texts_of
from cohortlens.session import ship_to_workers
from cohortlens.sources.store import materialize

MIN_DOCUMENTS = 5
MIN_CHARS = 40

# Lines of one shard, which one task indexes, and of all shards that a worker holds at once.
SHARD_LINES = 1_000_000
LINES_AT_ONCE = 8_000_000

_WHITE = " \t\n\v\f\r"
_NO_ID = np.iinfo(np.int64).min


def line_digests(text: str, min_chars: int) -> tuple[list[int], list[bytes]]:
    """The numbers of the lines of ``text`` that are long enough, and a digest of each,
    without regard to white space at its ends and to the case of A to Z."""
    numbers, digests = [], []
    for number, line in enumerate(text.split("\n")):
        if len(line) >= min_chars:
            line = line.strip(_WHITE)
            if len(line) >= min_chars:
                numbers.append(number)
                digests.append(xxhash.xxh3_128_digest(line.encode().lower()))
    return numbers, digests


def _halves(digests: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
    return both[:, 0], both[:, 1]


def repeated_lines(docs: DataFrame, min_documents: int, min_chars: int) -> DataFrame:
    """``line`` and ``mark`` (the halves of its digest), ``documents`` and ``last`` (the
    largest id) of every line that enough rows of ``docs`` (``id``, ``text``) hold."""

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [set(line_digests(text, min_chars)[1]) for text in texts_of(batch["text"])]
            line, mark = _halves([digest for held in found for digest in held])
            yield pd.DataFrame({
                "line": line.view(np.int64),
                "mark": mark.view(np.int64),
                "id": np.repeat(batch["id"].to_numpy(), [len(held) for held in found]),
            })

    held = docs.mapInPandas(lines, "line long, mark long, id long")
    counted = held.groupBy("line", "mark").agg(F.count("*").alias("documents"), F.max("id").alias("last"))
    return counted.where(F.col("documents") >= min_documents)


class PerfectHash:
    """A minimal perfect hash of distinct 128-bit keys.

    On every level the keys hash to twice as many bits as there are keys; those alone on
    their bit are settled, the others go on to the next level.  A key's slot is the number
    of set bits before its own.
    """

    def __init__(self, line: np.ndarray, mark: np.ndarray):
        words, self.starts = [], [0]
        while len(line):
            size = 64 * math.ceil(len(line) / 32)
            at = self._bit(line, mark, len(words), size)
            alone = np.bincount(at, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view(np.uint64))
            self.starts.append(self.starts[-1] + size)
            left = ~alone[at]
            line, mark = line[left], mark[left]
        self.words = np.concatenate(words) if words else np.zeros(0, np.uint64)
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.uint32) - np.bitwise_count(self.words)

    @staticmethod
    def _bit(line: np.ndarray, mark: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix64(line ^ mix64(mark + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def slots(self, line: np.ndarray, mark: np.ndarray) -> np.ndarray:
        """The slot of each key; other keys get any slot, or -1."""
        slots = np.full(len(line), -1)
        open_ = np.arange(len(line))
        for level, (start, end) in enumerate(zip(self.starts, self.starts[1:])):
            at = start + self._bit(line[open_], mark[open_], level, end - start)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            found = (word >> bit) & np.uint64(1) == 1
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            slots[open_[found]] = (self.before[at >> 6] + np.bitwise_count(lower))[found]
            open_ = open_[~found]
        return slots


class LineShard:
    """The indexed lines of one shard."""

    def __init__(self, line: np.ndarray, mark: np.ndarray, documents: np.ndarray, last: np.ndarray):
        self.hash = PerfectHash(line, mark)
        order = np.argsort(self.hash.slots(line, mark))
        self.marks, self.documents, self.last = mark[order], documents[order], last[order]

    def find(self, line: np.ndarray, mark: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many documents hold each line (0 if it is not indexed), and the last of them."""
        slots = self.hash.slots(line, mark)
        known = (slots >= 0) & (self.marks[slots] == mark)
        return np.where(known, self.documents[slots], 0), self.last[slots]


def index_lines(lines: DataFrame, shards: int) -> DataFrame:
    """``shard``, ``part`` and ``data`` (a pickled ``LineShard``) of every shard that holds lines."""
    import pickle

    def build(group: pd.DataFrame) -> pd.DataFrame:
        columns = [group[c].to_numpy() for c in ("line", "mark", "documents", "last")]
        shard = LineShard(columns[0].view(np.uint64), columns[1].view(np.uint64), *columns[2:])
        return pd.DataFrame({"shard": group["shard"].iloc[:1], "data": [pickle.dumps(shard)]})

    last = F.coalesce("last", F.lit(int(_NO_ID))).alias("last")
    dealt = lines.select(F.expr(f"cast(pmod(line, {shards}) as int)").alias("shard"), "line", "mark", "documents", last)
    return dealt.groupBy("shard").applyInPandas(build, "shard int, data binary")


def _probe(shards: int, held, min_chars: int):
    """A function of texts and ids that leaves out the lines found in the broadcast shards."""
    import pickle

    @F.pandas_udf("text string, dropped long, widest long")
    def reduce(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        index = {shard: pickle.loads(data) for shard, data in held.value.items()}
        for text, ids in batches:
            texts = texts_of(text)
            found = [line_digests(t, min_chars) for t in texts]
            line, mark = _halves([digest for _, digests in found for digest in digests])
            row = np.repeat(np.arange(len(texts)), [len(numbers) for numbers, _ in found])
            number = np.array([n for numbers, _ in found for n in numbers], np.int64)
            own = ids.fillna(_NO_ID).to_numpy().astype(np.int64)[row]
            shard = np.mod(line.view(np.int64), shards)
            documents = np.zeros(len(line), np.int64)
            order = np.argsort(shard, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                if len(part) and shard[part[0]] in index:
                    count, last = index[shard[part[0]]].find(line[part], mark[part])
                    documents[part] = np.where(last == own[part], 0, count)
            dropped = np.bincount(row[documents > 0], minlength=len(texts))
            widest = np.zeros(len(texts), np.int64)
            np.maximum.at(widest, row, documents)
            ends = np.searchsorted(row, np.arange(len(texts) + 1))
            for i in np.flatnonzero(dropped):
                mine = slice(ends[i], ends[i + 1])
                gone = set(number[mine][documents[mine] > 0].tolist())
                texts[i] = "\n".join(t for n, t in enumerate(texts[i].split("\n")) if n not in gone)
            yield pd.DataFrame({"text": texts, "dropped": dropped, "widest": widest})

    return reduce


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = MIN_CHARS,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_lines: int = SHARD_LINES,
    lines_at_once: int = LINES_AT_ONCE,
) -> DataFrame:
    """``docs`` without the lines of at least ``min_chars`` characters that at least
    ``min_documents`` rows hold, except in the row with the largest integer id among them.

    Adds ``n_lines`` (before), ``n_dropped`` and ``widest_line`` (how many rows hold the most
    frequent line dropped here, or 0) in place of columns of these names.  A null text counts
    as empty, one line without characters.  Every row counts, repeated ones too, and rows that
    share the largest id all keep the line.  A row without an id comes before all others, so
    a line keeps its place there only if no row with an id holds it.  An empty table stays
    empty.

    Workers hold at most ``lines_at_once`` indexed lines.  A larger index is probed in several
    passes over the documents.
    """
    spark = docs.sparkSession
    ship_to_workers(spark)
    named = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    lines = materialize(repeated_lines(named, min_documents, min_chars), "repeated-lines")
    count = lines.count()
    shards = max(1, math.ceil(count / shard_lines))
    passes = max(1, math.ceil(count / lines_at_once))
    index = materialize(index_lines(lines, shards), "line-index")
    text = F.coalesce(text_column, F.lit(""))
    added = {"n_lines": F.size(F.split(text, "\n", -1)).cast("long"), "n_dropped": F.lit(0).cast("long"), "widest_line": F.lit(0).cast("long")}
    out = docs.withColumns({text_column: text, **added})
    found = max(out.columns, key=len) + "_found"
    for turn in range(passes):
        part = index.where(F.col("shard") % passes == turn).toArrow()
        held = spark.sparkContext.broadcast(dict(zip(part["shard"].to_pylist(), part["data"].to_pylist())))
        if turn:
            out = materialize(out, "fewer-lines")
        probed = out.withColumn(found, _probe(shards, held, min_chars)(text_column, F.col(id_column).cast("long")))
        out = probed.withColumns({
            text_column: F.col(found)["text"],
            "n_dropped": F.col("n_dropped") + F.col(found)["dropped"],
            "widest_line": F.greatest("widest_line", F.col(found)["widest"]),
        }).drop(found)
    return out
