"""Code sets over the concept hierarchy.

``concept_ancestor`` is a closure table: one row per (ancestor, descendant)
pair, with a self-row for every valid code.  A set is resolved with one
lookup, never recursively.  A root belongs to its own set only through its
self-row, so a retired root resolves to nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.operators.sizing import broadcast_if_small


@dataclass(frozen=True)
class ConceptSet:
    """A named set of root codes; descendants are always included."""

    name: str
    roots: tuple[int, ...]


def concept_sets_frame(spark: SparkSession, sets: tuple[ConceptSet, ...]) -> DataFrame:
    """Small DataFrame ``(set_name, root_concept_id)`` of the sets' roots."""
    rows = [(s.name, int(r)) for s in sets for r in s.roots]
    schema = T.StructType(
        [
            T.StructField("set_name", T.StringType(), False),
            T.StructField("root_concept_id", T.LongType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def expand_concept_sets(ancestors: DataFrame, sets: tuple[ConceptSet, ...]) -> DataFrame:
    """Distinct ``(set_name, concept_id)`` of every code under each set's roots, in one scan."""
    roots = concept_sets_frame(ancestors.sparkSession, sets)
    return (
        ancestors.join(
            F.broadcast(roots), ancestors.ancestor_concept_id == roots.root_concept_id, "inner"
        )
        .select("set_name", F.col("descendant_concept_id").alias("concept_id"))
        .distinct()
    )


def rollup_to_ancestor(
    ancestors: DataFrame, concepts: DataFrame, roots: tuple[int, ...]
) -> DataFrame:
    """Map each descendant of ``roots`` to the root it sits under and that root's name.

    One row per closure row: a product under two roots gives two rows.  Roots
    without a concept row are left out.
    """
    # At most one row per root (concept ids are unique), so the lookup is broadcast.
    names = concepts.where(F.col("concept_id").isin(*[int(r) for r in roots])).select(
        F.col("concept_id").alias("ingredient_id"), F.col("concept_name").alias("ingredient_name")
    )
    return (
        ancestors.where(F.col("ancestor_concept_id").isin(*[int(r) for r in roots]))
        .join(F.broadcast(names), F.col("ancestor_concept_id") == F.col("ingredient_id"), "inner")
        .select(
            F.col("descendant_concept_id").alias("concept_id"), "ingredient_id", "ingredient_name"
        )
    )


def match_events(events: DataFrame, code_col: str, codes: DataFrame) -> DataFrame:
    """Events whose code is in a set, one row per matching set, tagged with ``set_name``.

    ``codes`` is ``(set_name, concept_id)`` as from :func:`expand_concept_sets`.
    """
    lookup = broadcast_if_small(codes.select("set_name", F.col("concept_id").alias("_code")))
    return events.join(lookup, events[code_col] == lookup["_code"], "inner").drop("_code")


def decode_concepts(df: DataFrame, concepts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add ``out_name = concept_name`` for each ``{out_name: code_column}``; unknown codes give null.

    The dictionary is first narrowed to the codes that occur in any of the
    columns (one distinct over their union), and that lookup is broadcast
    after a size check.  Left joins keep every row of ``df``; a code column
    with few values (gender, race) would otherwise skew a shuffle join.
    """
    used = None
    for code_col in columns.values():
        part = df.select(F.col(code_col).alias("_code"))
        used = part if used is None else used.unionByName(part)
    used = used.distinct()
    lookup = broadcast_if_small(
        concepts.join(used, concepts.concept_id == used["_code"], "left_semi").select(
            F.col("concept_id").alias("_code"), "concept_name"
        )
    )
    out = df
    for out_name, code_col in columns.items():
        named = lookup.select(F.col("_code").alias(f"_code_{out_name}"), F.col("concept_name").alias(out_name))
        out = out.join(named, out[code_col] == named[f"_code_{out_name}"], "left").drop(f"_code_{out_name}")
    return out
