"""Near-duplicate documents by minwise hashing.

Every text becomes a set of five-word shingles.  ProbMinHash lets each shingle
arrive at random registers in a Poisson process whose rate is its weight; the
first arrival at a register is its signature value, and a shingle stops once it
can no longer be first anywhere.  Most registers give all shingles of a text the
same weight, so that two texts agree in them with the Jaccard similarity of their
sets, the one that is verified.  Further registers weigh a shingle by how often the
text holds it and agree with the probability Jaccard similarity of these counts.

Bands of registers put similar texts into shared buckets.  The members of a
bucket are first compared with two of them drawn at random, which joins dense
groups into classes without comparing all with all.  Where a bucket still holds
several classes, a bound settles every pair across them: ordered from the rarest
shingle to the most frequent, two similar sets share one of their first few.
Pairs that do are verified on whole shingle sets; no other pair can be similar.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.text import mix64, slices, texts_of
from cohortlens.operators.sizing import broadcast_if_small
from cohortlens.session import ship_to_workers
from cohortlens.sources.store import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# A pair at the similarity bound shares no band with a probability of 0.0004.
BANDS = 20
BAND_ROWS = 5

# Bands of the registers that weigh shingles by their counts.
WEIGHTED_BANDS = 5

# Characters signed at once and words remembered, which bound the memory of a worker.
_SLICE_CHARS = 400_000
_MAX_CACHED = 100_000
_SLOTS = 1 << 22
_EDGES = "\"'`´.,;:!?()[]{}<>«»„“”‘’*#$%&|-_/\\"


class WordHashes(dict):
    """64-bit hashes of words, without regard to case and surrounding punctuation."""

    def __missing__(self, word: str) -> int:
        if len(self) > _MAX_CACHED:
            self.clear()
        plain = word.lower()
        value = self[word] = xxhash.xxh3_64_intdigest(plain.strip(_EDGES) or plain)
        return value


def distinct_shingles(words: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, shingle hash, count) of every distinct shingle of each text, sorted.

    A text shorter than a shingle has one shingle, all of its words; one without words
    has none.
    """
    padded = [np.concatenate([w, np.zeros(size - len(w), np.uint64)]) if 0 < len(w) < size else w for w in words]
    lengths = np.array([len(w) for w in padded], np.int64)
    if not lengths.sum():
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    flat = np.concatenate(padded)
    text = np.repeat(np.arange(len(words)), lengths)
    combined = np.zeros(len(flat) - size + 1, np.uint64)
    for i in range(size):
        combined = combined * np.uint64(0x9E3779B97F4A7C15) + flat[i : len(flat) - size + 1 + i]
    inside = text[: len(combined)] == text[size - 1 :]
    bits = np.uint64(42)
    keys = (text[: len(combined)][inside].astype(np.uint64) << bits) | (mix64(combined[inside]) >> np.uint64(22))
    keys, counts = np.unique(keys, return_counts=True)
    return (keys >> bits).astype(np.int64), keys & np.uint64((1 << 42) - 1), counts


def prob_min_hash(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """Signatures (texts x registers) of weighted sets given as parallel arrays."""
    first = np.full(texts * registers, np.inf)
    signature = np.zeros(texts * registers, np.uint64)
    time = np.zeros(len(text))
    turn = 0
    while len(text):
        draw = mix64(shingle + np.uint64((2 * turn + 1) << 42))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / weight
        at = text * registers + (mix64(shingle + np.uint64((2 * turn + 2) << 42)) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = first[at] == time
        signature[at[won]] = shingle[won]
        still = time < first.reshape(texts, registers).max(axis=1)[text]
        text, shingle, weight, time = text[still], shingle[still], weight[still], time[still]
        turn += 1
    return signature.reshape(texts, registers)


def signatures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``node`` (a hash of its words in order), ``bands``
    (one hash per band; none for a text without words), ``shingles`` (sorted hashes) and
    ``content`` (a hash of the text as it is)."""
    ship_to_workers(docs.sparkSession)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        factors = mix64(np.arange(BAND_ROWS, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            texts = texts_of(batch["text"])
            for part in slices(texts, _SLICE_CHARS):
                words = [np.fromiter(map(hashes.__getitem__, w), np.uint64, len(w)) for w in map(str.split, texts[part])]
                text, shingle, count = distinct_shingles(words, SHINGLE_WORDS)
                plain = prob_min_hash(text, shingle, np.ones(len(text)), len(words), BANDS * BAND_ROWS)
                weighted = prob_min_hash(text, shingle, count, len(words), WEIGHTED_BANDS * BAND_ROWS)
                found = np.hstack([plain, weighted]).reshape(len(words), BANDS + WEIGHTED_BANDS, BAND_ROWS)
                rows = (found * factors).sum(axis=2, dtype=np.uint64)
                bands = mix64(rows + np.arange(BANDS + WEIGHTED_BANDS, dtype=np.uint64)).view(np.int64)
                ends = np.searchsorted(text, np.arange(len(words) + 1))
                short = shingle.astype("<u4")
                yield pd.DataFrame({
                    "id": batch["id"].iloc[part],
                    "node": [xxhash.xxh3_64_intdigest(w.tobytes()) - (1 << 63) for w in words],
                    "bands": [list(b) if len(w) else [] for b, w in zip(bands, words)],
                    "shingles": [np.unique(short[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])],
                    "content": batch["content"].iloc[part],
                })

    schema = T.StructType([
        T.StructField("id", docs.schema[id_column].dataType),
        T.StructField("node", T.LongType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
        T.StructField("shingles", T.BinaryType()),
        T.StructField("content", T.LongType()),
    ])
    content = F.xxhash64(text_column).alias("content")
    named = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), content)
    return named.mapInPandas(sign, schema)


@F.pandas_udf(T.DoubleType())
def jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
    """Jaccard similarity of two shingle sets."""
    out = []
    for a, b in zip(left, right):
        a, b = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
        shared = len(np.intersect1d(a, b, assume_unique=True))
        out.append(shared / max(1, len(a) + len(b) - shared))
    return pd.Series(out, dtype=float)


def shared_buckets(signed: DataFrame) -> DataFrame:
    """``bucket`` and ``node`` of every bucket that holds more than one node."""
    members = signed.select("node", F.explode("bands").alias("bucket")).distinct()
    shared = members.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a != b")
    return members.join(shared.select("bucket"), "bucket", "left_semi")


def _ordered(left: str, right: str) -> list[Column]:
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Pairs of each bucket's members (``bucket``, ``node``) with two of them that a hash
    draws, which differ from bucket to bucket."""
    draw = F.struct(F.xxhash64("bucket", "node").alias("draw"), "node")
    drawn = members.groupBy("bucket").agg(F.min(draw).alias("a"), F.max(draw).alias("b")).where("a.node != b.node")
    leaders = drawn.select("bucket", F.array("a.node", "b.node").alias("leaders"))
    pairs = members.join(leaders, "bucket").select("node", F.explode("leaders").alias("leader")).where("node != leader")
    return pairs.select(*_ordered("node", "leader")).distinct()


def in_mixed_buckets(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``node`` and ``class`` of all members of buckets that hold more than one class."""
    state = members.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    mixed = state.groupBy("bucket").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a != b")
    return state.join(mixed.select("bucket"), "bucket", "left_semi").select("node", "class").distinct()


def slot_counts(sets: DataFrame) -> np.ndarray:
    """How many of the ``shingles`` sets hold a shingle of each slot, a part of its hash."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(_SLOTS, np.int64)
        for batch in batches:
            for held in batch["shingles"]:
                np.add.at(counts, np.frombuffer(held, "<u4") % _SLOTS, 1)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"slot": used.astype(np.int32), "n": counts[used]})

    counted = sets.select("shingles").mapInPandas(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    repeated = counted.where("n > 1").select("slot", F.least("n", F.lit(2**31 - 1)).cast("int").alias("n")).toArrow()
    counts = np.ones(_SLOTS, np.int32)
    counts[repeated["slot"].to_numpy()] = repeated["n"].to_numpy()
    return counts


def first_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of each set (``node``, ``class``, ``size``, ``place``, ``shingle``),
    as many as a similar set can lack and one more, without those no other set has."""
    shared = sets.sparkSession.sparkContext.broadcast(slot_counts(sets))

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            sizes, places, shingles = [], [], []
            for held in batch["shingles"]:
                held = np.frombuffer(held, "<u4")
                counts = shared.value[held % _SLOTS]
                order = np.lexsort((held, counts))[: len(held) - math.ceil(similarity * len(held) - 1e-6) + 1]
                place = np.flatnonzero(counts[order] > 1)
                sizes.append(len(held))
                places.append(place)
                shingles.append(held[order[place]])
            rows = np.repeat(np.arange(len(batch)), [len(p) for p in places])
            yield pd.DataFrame({
                "node": batch["node"].to_numpy()[rows],
                "class": batch["class"].to_numpy()[rows],
                "size": np.array(sizes, np.int32)[rows],
                "place": np.concatenate(places).astype(np.int32),
                "shingle": np.concatenate(shingles).view(np.int32),
            })

    return sets.select("node", "class", "shingles").mapInPandas(first, "node long, class long, size int, place int, shingle int")


def pairs_across_classes(members: DataFrame, classes: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """Every pair of nodes of different classes in mixed buckets that can be similar enough.

    Similar sets of sizes m and n share at least s = similarity / (1 + similarity) * (m + n)
    shingles, so in any common order the first m - s + 1 of one and n - s + 1 of the other
    have one in common.  Per shingle, the members of its largest class meet only the others.
    """
    mixed = materialize(in_mixed_buckets(members, classes), "mixed-buckets")
    sets = signed.select("node", "shingles").join(broadcast_if_small(mixed), "node").dropDuplicates(["node"])
    first = materialize(first_shingles(materialize(sets, "mixed-sets"), similarity), "first-shingles")
    held = first.groupBy("shingle", "class").agg(F.count("*").alias("n")).groupBy("shingle")
    largest = held.agg(F.max(F.struct("n", "class"))["class"].alias("largest"), F.count("*").alias("classes"))
    others = first.join(largest.where("classes > 1"), "shingle").where("class != largest").drop("largest", "classes")
    a, b = first.alias("a"), others.alias("b")
    needed = f"ceil({similarity / (1 + similarity)!r}D * (a.size + b.size) - 1e-6D)"
    near = f"a.class != b.class and a.place <= a.size - {needed} and b.place <= b.size - {needed}"
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & F.expr(near))
    return pairs.select(*_ordered("a.node", "b.node")).distinct()


def _verified(pairs: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = signed.select("node", "shingles").join(broadcast_if_small(wanted), "node", "left_semi")
    sets = sets.groupBy("node").agg(F.first("shingles").alias("shingles"))
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    joined = pairs.join(left, "a").join(right, "b")
    return joined.where(jaccard("left", "right") >= similarity).select("a", "b")


def connected_classes(links: DataFrame) -> DataFrame:
    """``node`` and ``class`` (the smallest node reachable) of every node with a link.

    Every round links each node's neighbours to the smallest among them, larger ones
    first and then smaller ones, until each class is a star around its smallest node.
    """
    edges = links.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct()
    edges = materialize(edges, "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
        both = both.toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
        large = both.where("near > node").join(least, "node").select(F.col("least").alias("low"), F.col("near").alias("high"))
        down = large.where("low < high").distinct()
        least = down.groupBy("high").agg(F.min("low").alias("least"))
        small = down.join(least, "high").select(
            "least", F.explode(F.array("high", "low")).alias("high")
        ).where("least < high")
        edges = materialize(small.select(F.col("least").alias("low"), "high").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("class"))
        state = now


def classified_rows(docs: DataFrame, similarity: float, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``content``, ``alone`` (no words) and ``class`` of every row of ``docs``."""
    signed = materialize(signatures(docs, id_column, text_column), "signatures")
    members = materialize(shared_buckets(signed), "shared-buckets")
    pairs = materialize(candidate_pairs(members), "candidate-pairs")
    links = materialize(_verified(pairs, signed, similarity), "verified-links")
    classes = connected_classes(links)
    pairs = materialize(pairs_across_classes(members, classes, signed, similarity), "candidate-pairs")
    new = materialize(_verified(pairs, signed, similarity), "verified-links")
    if not new.isEmpty():
        classes = connected_classes(new.union(classes.select("class", "node")))
    rows = signed.select("id", "content", "node", (F.size("bands") == 0).alias("alone"))
    return rows.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))


def near_duplicate_classes(
    docs: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its id and ``class_id``, the smallest id among the
    documents that links of at least ``similarity`` connect with it, itself included.

    Texts that differ only in case, white space or punctuation around words are equal.
    A null text or one without words is in a class of its own.  Repeated rows share a
    class; an empty input gives an empty result.
    """
    rows = classified_rows(docs, similarity, id_column, text_column)
    first = rows.where(~F.col("alone")).groupBy("class").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    rows = rows.join(first.where("n > 1").drop("n"), "class", "left")
    class_id = F.when(F.col("alone"), F.col("id")).otherwise(F.coalesce("first", "id"))
    return rows.select(F.col("id").alias(id_column), class_id.alias("class_id"))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each class, that of the smallest ``doc_id``.

    Rows are told apart by id and text, so that a repeated id doesn't take other texts
    along.  Rows without an id stay, and so does a text without words, once per id.
    """
    rows = classified_rows(docs, similarity, "doc_id", "text").where("id is not null")
    rows = materialize(rows.select("class", "alone", F.struct("id", "content").alias("row")), "near-duplicate-classes")
    kept = rows.where("not alone").groupBy("class").agg(F.min("row").alias("kept"), F.count("*").alias("n")).where("n > 1")
    dropped = rows.where("not alone").join(kept, "class").where("row != kept").select("row.*").distinct()
    repeated = rows.groupBy("row").count().where("count > 1").select("row.*")

    def same(keys: DataFrame) -> Column:
        return (docs["doc_id"] == keys["id"]) & (F.xxhash64(docs["text"]) == keys["content"])

    left = docs.join(broadcast_if_small(dropped), same(dropped), "left_anti")
    if repeated.isEmpty():
        return left
    repeated = broadcast_if_small(repeated)
    once = left.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, same(repeated), "left_anti").unionByName(once)
