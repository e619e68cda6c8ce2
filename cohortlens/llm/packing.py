"""Packing of documents into training sequences of a fixed number of tokens.

Documents are tokenized, cut where they exceed a sequence, and the pieces are
packed by best fit.  A local search then exchanges pieces between sequences
that are not full, one for one or two for one, or moves them, so that squared
fill grows until a sequence runs empty.

Pieces are dealt at random into groups of bounded size that are packed side by
side.  What each group has in its emptiest sequence is packed once more
together with that of the other groups.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.text import texts_of
from cohortlens.llm.tokens import load_tokenizer, tokenizer_path
from cohortlens.session import ship_to_workers
from cohortlens.sources.store import materialize

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

# Pieces that one task packs together.
GROUP_PIECES = 50_000


def token_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    tokenizer: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The pieces of every document: its id, ``piece`` (from 0), ``start`` (tokens before
    it), ``length`` and ``ids_crc32`` (of its little-endian unsigned 32-bit ids).

    Each document's ids end with ``end_id``.  A null or empty text gives one piece with
    that id alone; repeated documents are packed as often as they occur.
    """
    ship_to_workers(docs.sparkSession)
    path = tokenizer or tokenizer_path()
    end = np.array([end_id], "<u4").tobytes()
    width = 4 * capacity

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode_all = load_tokenizer(path).encode_all
        for batch in batches:
            rows = []
            for key, encoded in zip(batch["id"], encode_all(texts_of(batch["text"]))):
                ids = encoded + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    rows.append((key, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=[id_column, "piece", "start", "length", "ids_crc32"])

    schema = T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ])
    named = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return named.mapInPandas(cut, schema)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of indexes into ``lengths``: longest first, each into the fullest bin that has
    room for it.  A big integer has a bit for every room that some bin has left."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        size = lengths[i]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(i)
        left = room - size
        if left:
            if not by_room[left]:
                rooms |= 1 << left
            by_room[left].append(chosen)
    return bins


def _improve(source: list[tuple[int, int]], target: list[tuple[int, int]], room: int) -> int:
    """Shift tokens from ``source`` into ``target`` (sorted (length, index) lists) by the
    best single move or exchange, and return how many tokens it shifted."""
    best, give, take = 0, (), None
    ways = [(a,) for a in source] + [(a, b) for i, a in enumerate(source) for b in source[:i]]
    for out in ways:
        size = sum(x[0] for x in out)
        if best < size <= room and len(out) == 1:
            best, give, take = size, out, None
        at = bisect_left(target, (size - room, -1))
        if at < len(target) and best < size - target[at][0] <= room:
            best, give, take = size - target[at][0], out, target[at]
        if best == room:
            break
    if best:
        for x in give:
            source.remove(x)
            insort(target, x)
        if take:
            target.remove(take)
            insort(source, take)
    return best


def local_search(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Empty the least filled bins into the room that the others have left.

    Each exchange moves tokens from an emptier into a fuller bin, which raises the sum of
    squared fills.  The search ends when the number of bins meets its lower bound or the
    emptiest bin can give nothing more.
    """
    fewest = -(-sum(lengths) // capacity)
    full = [b for b in bins if sum(lengths[i] for i in b) == capacity]
    loose = [sorted((lengths[i], i) for i in b) for b in bins if sum(lengths[i] for i in b) < capacity]
    loose.sort(key=lambda b: sum(x[0] for x in b))
    while len(full) + len(loose) > fewest and len(loose) > 1:
        source, others = loose[0], loose[:0:-1]
        moved = False
        for target in others:
            room = capacity - sum(x[0] for x in target)
            while room and source and (shifted := _improve(source, target, room)):
                room -= shifted
                moved = True
            if not source:
                break
        if source and not moved:
            break
        loose = sorted((b for b in loose if b), key=lambda b: sum(x[0] for x in b))
    return full + [[i for _, i in b] for b in loose]


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of indexes into ``lengths``, none over ``capacity``; the emptiest bin is last."""
    bins = local_search(best_fit(lengths, capacity), lengths, capacity)
    return sorted(bins, key=lambda b: -sum(lengths[i] for i in b))


def _pack_groups(pieces: DataFrame, capacity: int, groups: int, first: int) -> DataFrame:
    """Pack each of ``groups`` random groups; ``loose`` marks its emptiest sequence."""
    keys = [c for c in pieces.columns if c not in ("sequence_id", "offset", "loose")]
    fields = [pieces.schema[c] for c in keys]

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].tolist()
        bins = pack_lengths(lengths, capacity)
        order = np.fromiter((i for b in bins for i in b), np.int64, len(lengths))
        number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        out = group[keys].iloc[order].copy()
        offsets = [at for b in bins for at in np.cumsum([0, *(lengths[i] for i in b[:-1])]).tolist()]
        out["sequence_id"] = ((first + int(group["pack_group"].iloc[0])) << 32) + number
        out["offset"] = offsets
        out["loose"] = number == len(bins) - 1
        return out

    schema = T.StructType([
        *fields,
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("loose", T.BooleanType()),
    ])
    dealt = pieces.select(*keys, F.pmod(F.xxhash64(*keys[:3], F.lit(first)), F.lit(groups)).alias("pack_group"))
    return dealt.groupBy("pack_group").applyInPandas(pack, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with the sequence and the offset at which each of them lies.

    No sequence holds more than ``capacity`` tokens, and its pieces follow each other
    without gaps.  An empty input gives an empty result.
    """
    parts, first = [], 0
    rest, before, groups = pieces, None, 1
    while True:
        left = rest.count()
        # Groups that fit into one sequence each leave all of their pieces: join them.
        groups = groups // 2 if left == before else -(-left // group_pieces)
        groups, before = max(1, groups), left
        packed = _pack_groups(rest, capacity, groups, first)
        if groups == 1:
            parts.append(packed)
            break
        packed = materialize(packed, "packed-pieces")
        parts.append(packed.where(~F.col("loose")))
        rest, first = packed.where("loose"), first + groups
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.drop("loose")


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, **options: str | int) -> DataFrame:
    """Every document of ``docs`` tokenized, cut and packed; see ``token_pieces`` and
    ``pack_pieces`` for options, columns and for null, empty and repeated documents."""
    pieces = materialize(token_pieces(docs, capacity, **options), "token-pieces")
    return pack_pieces(pieces, capacity)
