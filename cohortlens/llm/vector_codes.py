"""Vectors compressed to a byte per part by codebooks (product quantisation).

Every part of the vectors has a codebook of up to 256 entries, improved by rounds of
assigning each part to its nearest entry and moving the entry to the mean of its parts.
Components are whole numbers, so that results do not depend on how rows are spread.

The parts of each block of vectors are arranged once into a tree of balls, middle-out: anchors
take over the points that are closer to them, are then joined pairwise into larger balls and
split within into smaller ones.  A ball remembers the sum and number of its points.  It inherits
the entries that can be nearest to a point of the ball around it and strikes off those that are
too far away.  Once one is left, that entry owns the ball, and no point in it is looked at.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.session import ship_to_workers
from cohortlens.sources.store import materialize

PARTS = 4
ENTRIES = 256
ROUNDS = 4
UNIT = 1024

# Larger whole numbers count as this one, so that sums of squares stay exact.
LARGEST = 1 << 22

# Vectors of a tree, and points of a ball that is not split.
_BLOCK = 8192
_LEAF = 16


def _anchors(points: np.ndarray, count: int) -> np.ndarray:
    """Which of up to ``count`` anchors owns each point: each new anchor is the point farthest
    from its own, and takes over the points that it is closer to."""
    at = [0]
    owner = np.zeros(len(points), np.int64)
    distance = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    while len(at) < count:
        new = int(distance.argmax())
        if distance[new] == 0:
            break
        apart = np.sqrt(((points[at] - points[new]) ** 2).sum(axis=1))
        near = np.flatnonzero(distance > apart[owner] / 2)
        closer = np.sqrt(((points[near] - points[new]) ** 2).sum(axis=1))
        won = closer < distance[near]
        owner[near[won]] = len(at)
        distance[near[won]] = closer[won]
        at.append(new)
    return owner


def _grow(points: np.ndarray, rows: np.ndarray):
    """The ball of ``rows``: a pair of balls, or an array of rows."""
    if len(rows) <= _LEAF:
        return rows
    owner = _anchors(points[rows], math.ceil(math.sqrt(len(rows))))
    order = np.argsort(owner, kind="stable")
    groups = [rows[g] for g in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1)]
    if len(groups) == 1:
        return rows
    balls = [_grow(points, group) for group in groups]
    size = np.array([len(g) for g in groups], float)
    centre = np.array([points[g].mean(axis=0) for g in groups])
    radius = np.array([np.sqrt(((points[g] - c) ** 2).sum(axis=1).max()) for g, c in zip(groups, centre)])
    spread = np.sqrt(((centre[:, None] - centre) ** 2).sum(axis=2)) + radius[:, None] + radius
    np.fill_diagonal(spread, np.inf)
    for _ in range(len(balls) - 1):
        a, b = divmod(int(spread.argmin()), len(balls))
        middle = (size[a] * centre[a] + size[b] * centre[b]) / (size[a] + size[b])
        radius[a] = max(np.linalg.norm(centre[i] - middle) + radius[i] for i in (a, b))
        centre[a], size[a], balls[a] = middle, size[a] + size[b], (balls[a], balls[b])
        gone = np.isinf(spread[a])
        gone[b] = True
        spread[a] = spread[:, a] = np.where(gone, np.inf, np.sqrt(((centre - middle) ** 2).sum(axis=1)) + radius + radius[a])
        spread[b] = spread[:, b] = np.inf
    return balls[a]


class BallTree:
    """The balls of some points.  The points are reordered so that every ball is a stretch of them."""

    def __init__(self, points: np.ndarray):
        order, start, end, halves = [], [], [], []
        placed = 0

        def lay(ball) -> int:
            nonlocal placed
            node = len(start)
            start.append(placed)
            end.append(0)
            halves.append((-1, -1))
            if isinstance(ball, tuple):
                halves[node] = (lay(ball[0]), lay(ball[1]))
            else:
                order.append(ball)
                placed += len(ball)
            end[node] = placed
            return node

        lay(_grow(points.astype(float), np.arange(len(points))))
        self.order = np.concatenate(order)
        self.points = points[self.order].astype(np.int32)
        self.start, self.end, self.halves = np.array(start), np.array(end), np.array(halves)
        running = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(self.points, axis=0, dtype=np.int64)])
        self.sums = running[self.end] - running[self.start]
        self.centres = self.sums / (self.end - self.start)[:, None]
        self.radii = np.array([
            math.sqrt(((self.points[a:b] - centre) ** 2).sum(axis=1).max())
            for a, b, centre in zip(start, end, self.centres)
        ])

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The balls that one entry owns and their entries, and the other points and theirs.

        Equally near points go to the first entry.
        """
        entries = entries.astype(float)
        squares = (entries**2).sum(axis=1)
        slack = 1e-6 * (1 + math.sqrt(max(squares.max(), (self.centres[0] ** 2).sum())) + self.radii[0])
        balls, open_ = np.zeros(1, np.int64), np.ones((1, len(entries)), bool)
        owned, owners, loose, choices = [], [], [], []
        while len(balls):
            centre, radius = self.centres[balls], self.radii[balls, None]
            away = (centre**2).sum(axis=1)[:, None] - 2 * centre @ entries.T + squares
            away = np.where(open_, np.sqrt(np.maximum(away, 0)), np.inf)
            open_ = away - radius <= away.min(axis=1)[:, None] + radius + slack
            single = open_.sum(axis=1) == 1
            owned.append(balls[single])
            owners.append(open_[single].argmax(axis=1))
            leaf = ~single & (self.halves[balls, 0] < 0)
            if leaf.any():
                sizes = (self.end - self.start)[balls[leaf]]
                first = np.repeat(self.start[balls[leaf]] - np.cumsum(sizes) + sizes, sizes)
                points = first + np.arange(len(first))
                away = squares - 2 * self.points[points].astype(float) @ entries.T
                away[~np.repeat(open_[leaf], sizes, axis=0)] = np.inf
                loose.append(points)
                choices.append(away.argmin(axis=1))
            split = ~single & ~leaf
            balls, open_ = self.halves[balls[split]].ravel(), np.repeat(open_[split], 2, axis=0)
        none = [np.zeros(0, np.int64)]
        return tuple(map(np.concatenate, (owned, owners, loose or none, choices or none)))

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many points each entry is nearest to, and their sums."""
        balls, owners, points, choices = self.nearest(entries)
        count = np.zeros(len(entries), np.int64)
        sums = np.zeros(entries.shape, np.int64)
        np.add.at(count, owners, (self.end - self.start)[balls])
        np.add.at(sums, owners, self.sums[balls])
        np.add.at(count, choices, 1)
        np.add.at(sums, choices, self.points[points])
        return count, sums

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point in the first order, and the squared distance to it."""
        balls, owners, points, choices = self.nearest(entries)
        code = np.zeros(len(self.points), np.int64)
        code[points] = choices
        for start, end, owner in zip(self.start[balls], self.end[balls], owners):
            code[start:end] = owner
        error = ((self.points - entries[code]) ** 2).sum(axis=1)
        back = np.argsort(self.order)
        return code[back], error[back]


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of ``width`` whole numbers, with zeros after short ones."""
    out = np.zeros((len(vectors), width))
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(out * UNIT), -LARGEST, LARGEST).astype(np.int64)


def usable(vector: Column) -> Column:
    """Whether ``vector`` has only finite components."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~broken


def compress_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> tuple[DataFrame, list[np.ndarray]]:
    """``vectors`` with ``code`` (two hexadecimal digits per part) and ``error`` (the squared distance
    between the vector's whole numbers and its code's entries), and the codebook of each part.

    The first entries are the parts of the smallest ids, or of all rows if there are fewer.  Rows whose
    vector is null or holds a null or non-finite component are left out.  Short vectors continue with
    zeros up to a multiple of the parts.  Among repeated ids the vectors' own order decides.  Columns named
    like the new ones are replaced, all others kept.  Without rows, the codebooks are empty too.
    """
    spark = vectors.sparkSession
    ship_to_workers(spark)
    kept = [c for c in vectors.columns if c.lower() not in ("code", "error")]
    numbers = F.col(vector_column).cast("array<double>")
    rows = vectors.select(F.struct(*kept).alias("row"), numbers.alias("vector"), F.col(id_column).alias("id"))
    rows = rows.where(usable(F.col("vector")))
    width = math.ceil((rows.agg(F.max(F.size("vector"))).first()[0] or 0) / PARTS)
    first = rows.select("id", "vector").orderBy("id", "vector").limit(ENTRIES).toArrow()
    start = whole_numbers(first["vector"].combine_chunks(), width * PARTS)
    books = [start[:, part * width : (part + 1) * width] for part in range(PARTS)]
    row_type = rows.schema["row"].dataType

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _BLOCK):
                block = batch.slice(at, _BLOCK)
                numbers = whole_numbers(block["vector"], width * PARTS).reshape(len(block), PARTS, width)
                trees = [BallTree(numbers[:, part]) for part in range(PARTS)]
                held = pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), pa.concat_arrays([block["row"]]))
                yield pa.RecordBatch.from_arrays([held, pa.array([pickle.dumps(trees)])], ["rows", "trees"])

    planted = T.StructType([T.StructField("rows", T.ArrayType(row_type)), T.StructField("trees", T.BinaryType())])
    blocks = rows.select("row", "vector").mapInArrow(plant, planted)
    blocks = materialize(blocks, "ball-trees") if width else blocks

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = np.zeros((PARTS, len(start)), np.int64), np.zeros((PARTS, len(start), width), np.int64)
        for batch in batches:
            for data in batch["trees"]:
                for part, tree in enumerate(pickle.loads(data.as_py())):
                    more, added = tree.totals(books[part])
                    count[part] += more
                    sums[part] += added
        part, entry = np.nonzero(count)
        columns = [part.astype(np.int32), entry.astype(np.int32), count[part, entry]]
        held = pa.array(list(sums[part, entry]), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), held], ["part", "entry", "n", "sums"])

    for _ in range(ROUNDS if width else 0):
        found = blocks.select("trees").mapInArrow(totals, "part int, entry int, n long, sums array<long>")
        total = [F.sum(F.col("sums")[i]) for i in range(width)]
        moved = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*total).alias("sums")).collect()
        books = [book.copy() for book in books]
        for r in moved:
            books[r["part"]][r["entry"]] = np.array(r["sums"]) // r["n"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held, data in zip(batch["rows"], batch["trees"]):
                codes, errors = zip(*(tree.codes(book) for tree, book in zip(pickle.loads(data.as_py()), books)))
                text = [bytes(code).hex() for code in np.array(codes, np.uint8).T]
                yield pa.RecordBatch.from_arrays([held.values, pa.array(text), pa.array(sum(errors))], ["row", "code", "error"])

    coded = T.StructType([T.StructField("row", row_type), T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    return blocks.mapInArrow(encode, coded).select("row.*", "code", "error"), books
