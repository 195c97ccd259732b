"""From raw documents to training tokens, in stages that each work on what the one before kept.

Every stage takes (spark, docs, tables_folder) and returns a DataFrame, which ``run``
writes to the shared folder and reads again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxaudit.llm import queries
from rxaudit.llm.line_templates import without_boilerplate
from rxaudit.llm.linking import stored
from rxaudit.llm.mixing import mixed
from rxaudit.llm.near_duplicates import similar_documents
from rxaudit.llm.subwords import encode, read_vocabulary
from rxaudit.llm.toxicity import fit_toxicity, toxicity
from rxaudit.tables import table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents scored below 0.5 by a model learned from the folder's labels. Null and empty texts stay."""
    model = fit_toxicity(docs, queries.training_labels(table(spark, folder, "labels")))
    return docs.filter(F.coalesce(toxicity(model, "text")["score"] < 0.5, F.lit(True)) | F.col("text").isNull())


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that recur all over the corpus."""
    return without_boilerplate(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Rows that repeat an id and a text count once. Documents without an id stay, since no
    group is named after them, and so do those without words. Where an id has several texts,
    only those that are near copies of another document's go.
    """
    groups = stored(similar_documents(docs, hash_col="text_hash"), "groups").filter("doc_id is not null")
    copies = stored(groups.filter("doc_id <> component_id").select("doc_id", "text_hash").distinct(), "copies")
    repeated = stored(groups.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated")
    is_copy = (docs["doc_id"] == copies["doc_id"]) & (F.xxhash64(docs["text"]) == copies["text_hash"])
    kept = docs.join(copies, is_copy, "left_anti")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(once)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, in random order."""
    return mixed(docs, copy_col="copy")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The subword ids of each document, with some merges dropped, others in each copy."""
    ids = encode(spark, "text", read_vocabulary(), copy=F.xxhash64("doc_id", "copy"))
    return docs.select("doc_id", "source", ids.alias("ids"))


STAGES = [("toxicity", drop_toxic), ("line templates", drop_boilerplate), ("near duplicates", keep_one_of_each),
          ("source mixing", mix_sources), ("subwords", encode_texts)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; the result is that of the last one."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
