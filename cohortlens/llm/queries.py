"""The corpus operators applied to the tables of a folder.

Every function takes a session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``pages.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.language_id import identify_language, language_samples
from cohortlens.llm.line_dedup import drop_repeated_lines
from cohortlens.llm.mixing import mixing_probabilities
from cohortlens.llm.near_duplicates import near_duplicate_classes
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.page_text import extract_main_text, learn_from_pages
from cohortlens.llm.secret_scan import frequent_words, secret_spans
from cohortlens.llm.token_counts import count_masked_tokens
from cohortlens.llm.tokenizer_alignment import align_tokenizers
from cohortlens.llm.toxicity import score_toxicity, train_toxicity
from cohortlens.llm.vector_codes import compress_vectors
from cohortlens.llm.vector_search import nearest_vectors
from cohortlens.operators.sizing import broadcast_if_small
from cohortlens.sources.store import materialize


def read(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{table}.parquet")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to the held-out fold, by the checksum of its id."""
    checksum = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return F.pmod(checksum, F.lit(folds)) == fold


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """All documents cut and packed into training sequences of 4096 tokens."""
    return pack_documents(read(spark, location, "documents"))


def masked_token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Tokens of every document before and after its personal data is masked."""
    return count_masked_tokens(read(spark, location, "documents"))


def document_mixture(spark: SparkSession, location: str) -> DataFrame:
    """The sampling probability of every document under tempered shares of tokens."""
    return mixing_probabilities(read(spark, location, "documents"))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read(spark, location, "documents")
    samples = language_samples(docs.where(~in_fold(4, 2)))
    found = identify_language(docs.select("doc_id", "text"), samples)
    return found.select("doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """The secrets of every document: counts per pattern, all spans as text, and how many
    decimal digits the number of guesses for each span's value has."""
    docs = read(spark, location, "documents")
    found = docs.select("doc_id", secret_spans(docs, frequent_words(docs)).alias("found"))
    as_text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("found", lambda s: s["kind"] != "guess")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(as_text(known).cast("binary"), 256).alias("base_sha256"),
        as_text(F.col("found")).alias("spans"),
        F.array_join(F.transform("found", lambda s: F.format_number(s["digits"], 1)), ";").alias("guess_digits"),
    )


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read(spark, location, "documents"))


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read(spark, location, "documents")
    model = train_toxicity(docs, read(spark, location, "labels").where(~in_fold(5, 0)))
    scored = score_toxicity(docs.select("doc_id", "text"), model, name="score")
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", in_fold(5, 0).alias("held_out"), "score", predicted)


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return nearest_vectors(read(spark, location, "embeddings"), F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, location, "pages")
    found = extract_main_text(pages.select("page_id", "url", "html"), learn_from_pages(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_repeated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Every document's lines before and after those that five documents share are dropped."""
    kept = drop_repeated_lines(read(spark, location, "documents"))
    kept_sha256 = F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    return kept.select("doc_id", "n_lines", "n_dropped", kept_sha256, "widest_line")


def aligned_tokens(spark: SparkSession, location: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return align_tokenizers(read(spark, location, "documents"), digests=True).withColumnRenamed("groups", "groups_sha256")


def compressed_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Every vector as four bytes, with its error and that of all vectors of its label."""
    coded, books = compress_vectors(read(spark, location, "embeddings"))
    coded = materialize(coded.select("vec_id", "label", "code", "error"), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(str(n) for book in books for n in book.ravel().tolist())
    joined = coded.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("of")))
    digest = F.sha2(F.lit(numbers).cast("binary"), 256).alias("codebooks_sha256")
    return joined.select("vec_id", "code", "error", "label_error", digest)
