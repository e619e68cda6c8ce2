"""Mixing of sources, languages and topics to target shares of tokens.

Iterative proportional fitting rakes the token weights of (source, language,
topic) cells until every marginal meets its target.  Each document is then
kept with the calibrated probability of its cell, decided by a hash of its id,
so that a repeated run keeps the same documents.  Where documents name no topic,
it is learned from their words.

Only cells reach the Spark driver.  Categories with less than a thousandth of
the tokens are pooled unless a target names them, which bounds each dimension by
a thousand categories and the named ones.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.topics import count_words, topic_of
from cohortlens.sources.store import materialize

DIMENSIONS = ("source", "lang", "topic")

# Shares of tokens are raised to this power, which lifts rare categories and holds back
# dominant ones.
TEMPER = 0.85

# Share of tokens below which the categories that no target names are pooled.
POOLED_SHARE = 0.001
POOLED = "(other)"

ROUNDS = 200
TOLERANCE = 1e-9


def tempered_targets(cells: list[tuple[str, ...]], tokens: np.ndarray, power: float = TEMPER) -> list[dict[str, float]]:
    """Target shares of every dimension: those of cells whose tokens are raised to ``power``.

    As they come from one table, they can be met together, also where topics keep to a language.
    """
    raised = tokens**power / (tokens**power).sum()
    targets: list[dict[str, float]] = [{} for _ in cells[0]]
    for cell, share in zip(cells, raised.tolist()):
        for shares, name in zip(targets, cell):
            shares[name] = shares.get(name, 0.0) + share
    return targets


def rake(cells: list[tuple[str, ...]], tokens: np.ndarray, targets: list[dict[str, float]]) -> np.ndarray:
    """Weights per cell that bring the weighted tokens to the targets of every dimension.

    Targets of categories that no cell has are left out and the others scaled up.
    """
    weights = np.ones(len(cells))
    members = []
    for axis, shares in enumerate(targets):
        names = sorted({c[axis] for c in cells})
        number = {name: i for i, name in enumerate(names)}
        wanted = np.array([shares.get(name, 0.0) for name in names])
        if not wanted.sum():
            raise ValueError(f"no document is in any of the categories {sorted(shares)}")
        members.append((np.array([number[c[axis]] for c in cells], int), wanted / wanted.sum()))
    total = tokens.sum()
    for _ in range(ROUNDS):
        worst = 0.0
        for at, wanted in members:
            now = np.bincount(at, weights * tokens, len(wanted)) / total
            factor = np.divide(wanted, now, out=np.ones_like(now), where=now > 0)
            weights *= factor[at]
            worst = max(worst, float(np.abs(now - wanted).max()))
        if worst < TOLERANCE:
            break
    return weights


def _with_mixing(docs: DataFrame, targets: dict[str, dict[str, float]] | None) -> DataFrame:
    """``docs`` with a struct ``_mixing`` of its cell, tokens, weight, probability and decision."""
    counted = materialize(docs.withColumn("_counted", count_words(docs)), "mixing-tokens")
    tokens = F.col("_counted.tokens")
    topic = F.col("topic").cast("string") if "topic" in docs.columns else topic_of(counted, "_counted.words")
    columns = {"source": F.col("source").cast("string"), "lang": F.col("lang").cast("string"), "topic": topic}
    categories = {c: F.coalesce(columns[c], F.lit("(none)")) for c in DIMENSIONS}
    small = materialize(counted.select(*[categories[c].alias(c) for c in DIMENSIONS], tokens.alias("tokens")), "mixing-cells")
    total = small.agg(F.sum("tokens")).first()[0] or 0
    kept: dict[str, list[str]] = {}
    for c in DIMENSIONS:
        named = F.col(c).isin(list((targets or {}).get(c) or {}))
        sums = small.groupBy(c).agg(F.sum("tokens").alias("n")).where((F.col("n") >= POOLED_SHARE * total) | named)
        kept[c] = sorted(r[c] for r in sums.collect())
    pooled = lambda column, c: F.when(column.isin(kept[c]), column).otherwise(POOLED).alias(c)
    cells = small.groupBy(*[pooled(F.col(c), c) for c in DIMENSIONS]).agg(F.sum("tokens").alias("n"))
    rows = sorted((tuple(r[c] for c in DIMENSIONS), float(r["n"])) for r in cells.collect())
    keys, held = [key for key, _ in rows], np.array([n for _, n in rows])
    table = []
    if keys:
        shares = [(targets or {}).get(c) or own for c, own in zip(DIMENSIONS, tempered_targets(keys, held))]
        weights = rake(keys, held, shares)
        table = [(key, float(w), float(w / weights.max())) for key, w in zip(keys, weights)]
    names = ", ".join(f"{c}: string" for c in DIMENSIONS)
    calibrated = docs.sparkSession.createDataFrame(table, f"_cell struct<{names}>, _weight double, _probability double")
    cell = F.struct(*[pooled(categories[c], c) for c in DIMENSIONS])
    joined = counted.withColumn("_cell", cell).join(F.broadcast(calibrated), "_cell")
    place = F.pmod(F.xxhash64("doc_id", F.lit("mixing")), F.lit(1 << 30)) / float(1 << 30)
    mixing = F.struct(
        "_cell.*",
        tokens.alias("tokens"),
        F.col("_weight").alias("weight"),
        F.col("_probability").alias("probability"),
        (place < F.col("_probability")).alias("sampled"),
    )
    return joined.select(*[f"`{c}`" for c in docs.columns], mixing.alias("_mixing"))


def mixing_probabilities(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Per document of ``docs`` (``doc_id``, ``text``, ``source``, ``lang`` and perhaps
    ``topic``): its cell, ``tokens``, ``weight``, ``probability`` and ``sampled``.

    ``targets`` gives shares by dimension and category; a dimension without them gets
    tempered ones.  No document repeats: the cell of the largest weight is kept whole and
    all others are sampled in proportion to it, so that every share is met.  Null categories count as one of their own, a null text as an
    empty one; repeated rows are kept or left together.  An empty input gives an empty result.
    """
    needed = [c for c in ("doc_id", "text", *DIMENSIONS) if c in docs.columns]
    return _with_mixing(docs.select(*needed), targets).select("doc_id", "_mixing.*")


def sample_mixture(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """The documents that the probabilities of ``mixing_probabilities`` keep, unchanged."""
    return _with_mixing(docs, targets).where("_mixing.sampled").drop("_mixing")
