"""Dropping boilerplate lines by the templates that they follow.

Tokens with digits are variable fields. Lines walk down a tree of fixed depth: first by
their number of tokens, then by their leading tokens. A leaf has several templates: each
line that recurs with other values in its fields, each line that recurs when its rare
tokens are left open, and the tokens that most lines of the leaf agree on. Lines that
follow a template which recurs in enough different documents are boilerplate. Documents
made up mostly of recurring lines are near copies of each other, so they don't count:
otherwise every copy would lose most of its text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxaudit.llm.linking import stored, stored_for

#: A token with a digit. It begins after a space, and no part of it is read twice.
FIELD = r"(?<![^ \t\r\f\n])[^ \t\r\f\n0-9]*+[0-9][^ \t\r\f\n]*+"


def _lines(rows: DataFrame, depth: int) -> DataFrame:
    """Every line with a fixed token: its document, place, letters, tokens, and leaf of the tree."""
    parts = F.transform(F.split("text", "\n"), lambda line, i: F.struct(
        i.alias("place"), F.length(line).alias("letters"),
        F.split(F.btrim(line, F.lit(" \t\r\f")), "[ \t\r\f]+").alias("tokens")))
    leaf = F.xxhash64(F.size("tokens"), F.slice("tokens", 1, depth))
    return (rows.select("row", "copy", "length", F.explode(parts).alias("line")).select("row", "copy", "length", "line.*")
            .filter(F.exists("tokens", lambda token: ~token.isin("", "<*>"))).withColumn("leaf", leaf))


def _recurring(lines: DataFrame, by: str, min_documents: int) -> DataFrame:
    """The values of ``by`` whose lines stand in enough documents; exact copies of a text count once."""
    return (lines.groupBy(by).agg(F.count_distinct("copy").alias("n")).filter(F.col("n") >= min_documents).select(by))


def _templates(lines: DataFrame, min_documents: int, agreement: float) -> DataFrame:
    """``(line, template)``: the templates that each different line follows."""
    different = stored(lines.groupBy("leaf", "line").agg(F.count_distinct("copy").alias("n"), F.first("tokens").alias("tokens")),
                       "different")
    tokens = different.select("leaf", "line", "n", F.size("tokens").alias("size"), F.posexplode("tokens").alias("at", "token"))
    common = (tokens.groupBy("leaf", "at", "token").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_documents)
              .join(different.groupBy("leaf").agg(F.sum("n").alias("all")), "leaf")
              .select("leaf", "at", "token", (2 * F.col("n") > F.col("all")).alias("most")))
    fixed = (tokens.drop("n").join(stored(common, "common"), ["leaf", "at", "token"]).groupBy("leaf", "line", "size")
             .agg(F.bit_xor(F.xxhash64("at", "token")).alias("fixed"), F.count("*").alias("n"), F.count_if("most").alias("most")))
    enough = agreement * F.col("size")
    found = F.array("line", F.when(F.col("n") >= enough, F.xxhash64("leaf", "fixed")), F.when(F.col("most") >= enough, F.col("leaf")))
    return fixed.select("line", F.explode(found).alias("template")).filter("template is not null")


def _boilerplate(follows: DataFrame, min_documents: int, copied: float) -> DataFrame:
    """``(row, place)`` of the lines whose template recurs in enough documents that have a text of their own."""
    follows = stored(follows.join(_recurring(follows, "template", min_documents), "template", "left_semi"), "recurring")
    copies = (follows.select("row", "place", "letters", "length").distinct().groupBy("row", "length")
              .agg(F.sum("letters").alias("letters")).filter(F.col("letters") >= copied * F.col("length")).select("row"))
    dropped = _recurring(follows.join(copies, "row", "left_anti"), "template", min_documents)
    return follows.join(dropped, "template", "left_semi").select("row", "place")


def without_boilerplate(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", depth: int = 3,
                        min_documents: int = 5, agreement: float = 0.7, copied: float = 0.5) -> DataFrame:
    """The documents with boilerplate lines taken out of their texts, in their own columns.

    A line follows a template when ``agreement`` of its tokens are the template's; any
    token with a digit fits a field. A template is dropped when it stands in at least
    ``min_documents`` documents with different texts, of which less than ``copied``
    consists of recurring lines. Every document stays, if need be with an empty text; null
    texts stay null, rows that repeat an id and a text are treated alike, and blank lines
    and lines of nothing but fields, such as rows of numbers, stay.
    """
    row = F.xxhash64(F.col(id_col).cast("string"), F.col(text_col))
    rows = (documents.select(row.alias("row"), F.xxhash64(text_col).alias("copy"), F.regexp_replace(text_col, FIELD, "<*>").alias("text"))
            .filter("text is not null").withColumn("length", F.length("text")))

    def in_common_leaves(lines: DataFrame) -> DataFrame:
        leaves = stored(_recurring(lines, "leaf", min_documents), "leaves")
        return stored(lines.join(leaves, "leaf", "left_semi").withColumn("line", F.xxhash64("tokens")), "lines")

    lines = stored_for(_lines(rows, depth), "all-lines", in_common_leaves)
    follows = lines.select("row", "copy", "length", "place", "letters", "line").join(
        stored(_templates(lines, min_documents, agreement), "templates"), "line")
    dropped = stored(_boilerplate(follows, min_documents, copied).groupBy("row")
                     .agg(F.collect_set("place").alias("_places")).withColumnRenamed("row", "_row"), "dropped")

    kept = F.array_join(F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains("_places", i)), "\n")
    text = F.when(F.col("_places").isNull(), F.col(text_col)).otherwise(kept)
    # What is dropped grows with the documents, so that it is never sent whole to all tasks.
    return (documents.withColumn("_row", row).join(dropped.hint("merge"), "_row", "left")
            .withColumn(text_col, text).select(*documents.columns))
