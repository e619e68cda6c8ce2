"""A training corpus from raw documents, in five stages.

Toxic documents go, one document of each near-duplicate class stays, secrets
are masked, sources, languages and topics are mixed to target shares, and what
is left is packed into training sequences.  Each stage is written as Parquet
and read again by the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.mixing import sample_mixture
from cohortlens.llm.near_duplicates import drop_near_duplicates
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.queries import read
from cohortlens.llm.secret_scan import mask_secrets
from cohortlens.llm.text import short_batches
from cohortlens.llm.toxicity import score_toxicity, train_toxicity
from cohortlens.sources.store import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the toxicity model, trained on all labels, does not reject."""
    short_batches(spark)
    model = train_toxicity(docs, read(spark, sf_dir, "labels"))
    return score_toxicity(docs, model, name="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    short_batches(spark)
    return drop_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets masked."""
    short_batches(spark)
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that bring sources, languages and topics to their target shares."""
    return sample_mixture(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    short_batches(spark)
    return pack_documents(docs)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("secrets", mask),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``.

    Each stage treats null and empty texts, repeated rows and empty tables as its operator states.
    Further columns are kept up to the packing stage.
    """
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
