"""The operators of this package applied to whole tables: functions of (spark, tables_folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxaudit.llm.inner_products import largest_products
from rxaudit.llm.line_templates import without_boilerplate
from rxaudit.llm.mixing import mixed
from rxaudit.llm.near_duplicates import similar_documents
from rxaudit.llm.nearest_vectors import nearest_vectors
from rxaudit.llm.quality import fit_quality, quality
from rxaudit.llm.repeated_passages import repeated_passages
from rxaudit.llm.subwords import decode, encode, read_vocabulary
from rxaudit.llm.token_alignment import align_tokens
from rxaudit.llm.token_counts import token_counts
from rxaudit.llm.toxicity import fit_toxicity, toxicity
from rxaudit.llm.whitening import whiten
from rxaudit.tables import table


def _held_out(id_col: str = "doc_id"):
    """A fifth of the documents, which no classifier learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels of the other four fifths."""
    return labels.filter(~_held_out())


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four fifths of them."""
    documents, labels = (table(spark, folder, name) for name in ("documents", "labels"))
    model = fit_toxicity(documents, training_labels(labels))
    return (documents.select("doc_id", _held_out().alias("held_out"), toxicity(model, "text").alias("toxicity"))
            .select("doc_id", "held_out", "toxicity.score", (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
                    "toxicity.passages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the good ones among four fifths of the labels."""
    documents, labels = (table(spark, folder, name) for name in ("documents", "labels"))
    model = fit_quality(documents.filter(~_held_out()), training_labels(labels))
    return (documents.select("doc_id", _held_out().alias("held_out"), quality(model, "text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of those that share three quarters of their five-word shingles."""
    return similar_documents(table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, repeated so that small sources weigh more, in random order."""
    return mixed(table(spark, folder, "documents"))


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector the five largest inner products with the others, in integers."""
    return largest_products(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector the five nearest others by cosine."""
    return nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def subword_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as subword ids with dropped merges, and whether they decode to its text."""
    vocabulary = read_vocabulary()
    ids = encode(spark, "text", vocabulary, copy=F.xxhash64("doc_id"))
    return (table(spark, folder, "documents").select("doc_id", "text", ids.alias("ids"))
            .select("doc_id", "ids", F.size("ids").alias("n_ids"),
                    decode(spark, "ids", vocabulary).eqNullSafe(F.col("text")).alias("intact")))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that follow templates recurring across documents."""
    return without_boilerplate(table(spark, folder, "documents"))


def passages_shared_by_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The passages of 50 words or more that several documents share, with the document that keeps each."""
    return repeated_passages(table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens every document has, and whether they exceed 4096."""
    return token_counts(table(spark, folder, "documents"))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    return align_tokens(table(spark, folder, "documents"))[0]


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every vector."""
    return whiten(table(spark, folder, "embeddings"))
