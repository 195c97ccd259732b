"""Counting tokens exactly, huge documents in parallel.

A huge text is cut into chunks, each of which is encoded together with the end of the one
before. Where both encodings of this overlap hold the same token at the same place, they
are spliced. That is proven to be what encoding the whole text gives: in a merge
vocabulary every pair of neighbouring tokens decides by itself whether it can stand, and
each pair of the spliced tokens stands in one of the encodings. Where no token agrees, as
in long runs of one letter, the text is cut anew with wider chunks and overlaps, at last
as a whole.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxaudit.llm.linking import stored
from rxaudit.llm.subwords import _typed
from rxaudit.llm.vocabularies import SPACE, Pieces, read_pieces
from rxaudit.session import ship_package

EDGES = "struct<n:bigint, head:array<bigint>, tail:array<bigint>>"


def _groups(texts: list[str], letters: int = 1 << 20):
    """The texts in slices of about so many letters, so that few tokens are in memory at once."""
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= letters or end == len(texts):
            yield texts[start:end]
            start, size = end, 0


def _count(model) -> Column:
    """A function that counts the tokens of whole texts."""
    def work(batches):
        pieces = Pieces(model.value)
        for texts in batches:
            yield pa.array([len(ids) for group in _groups(texts.to_pylist()) for ids in pieces.encode(group)], pa.int64())

    return F.arrow_udf(_typed(work), "bigint")


def _places(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A token and its place as one number."""
    return starts * (1 << 20) + ids


def _count_chunks(model, overlap: int):
    """A function of (end of the chunk before, chunk): the tokens of both, and those in the overlaps with their places.

    Places are bytes from the border between two chunks; at its left they are negative.
    """
    def work(batches):
        pieces = Pieces(model.value)
        sizes = np.array([len(b) for b in pieces.bytes_], np.int64)
        length = lambda text: len(text.replace(" ", SPACE).encode())
        for befores, chunks in batches:
            out = []
            for before, chunk in zip(befores.to_pylist(), chunks.to_pylist()):
                ids = np.array(pieces.encode([before + chunk])[0], np.int64)
                ends = np.cumsum(sizes[ids])
                starts, border = ends - sizes[ids], length(SPACE + before)
                head, tail = ends <= border, starts >= ends[-1] - length(chunk[-overlap:])
                out.append((len(ids), _places(ids[head], starts[head] - border), _places(ids[tail], starts[tail] - ends[-1])))
            yield pa.array([dict(zip(("n", "head", "tail"), row)) for row in out],
                           pa.struct({"n": pa.int64(), "head": pa.list_(pa.int64()), "tail": pa.list_(pa.int64())}))

    return F.arrow_udf(_typed(work, tuple[pa.Array, ...]), EDGES)


def _spliced(texts: DataFrame, model, chunk: int, overlap: int) -> DataFrame:
    """``(row, n_tokens)``; null where the encodings of some overlap have no token in common."""
    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk}}}"), F.lit(0))
    chunks = F.transform(chunks, lambda x, i: F.struct(
        F.when(i == 0, "").otherwise(F.substring(F.get(chunks, i - 1), -overlap, overlap)).alias("before"), x.alias("chunk")))
    parts = texts.select("row", F.posexplode(chunks).alias("place", "part")).repartition("row", "place")
    parts = parts.select("row", "place", _count_chunks(model, overlap)("part.before", "part.chunk").alias("found"))
    none = F.lit(None).cast("array<bigint>")
    right = [F.col("place"), F.col("found.n"), F.when(F.col("place") > 0, F.col("found.head")), none]
    left = [F.col("place") + 1, F.lit(0).cast("bigint"), none, F.col("found.tail")]
    both = F.array(*(F.struct(*(x.alias(name) for x, name in zip(side, ("place", "n", "head", "tail")))) for side in (right, left)))
    borders = (parts.select("row", F.inline(both)).groupBy("row", "place")
               .agg(F.sum("n").alias("n"), F.first("head", True).alias("head"), F.first("tail", True).alias("tail")))
    same = F.get(F.array_intersect("tail", "head"), F.lit(0))
    twice = F.size("tail") - F.array_position("tail", same) + F.array_position("head", same)
    n = F.when(F.col("head").isNull() | F.col("tail").isNull(), F.col("n")).otherwise(F.col("n") - twice)
    return (borders.select("row", n.alias("n")).groupBy("row")
            .agg(F.when(F.count("*") == F.count("n"), F.sum("n")).alias("n_tokens")))


def token_counts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: bytes | None = None,
                 limit: int = 4096, chunk: int = 1 << 15, overlap: int = 256) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` of every row, by a SentencePiece merge model.

    ``over_limit`` tells whether a text has more than ``limit`` tokens. Texts longer than
    ``chunk`` letters are counted in chunks with overlaps of at first ``overlap`` letters.
    Null and empty texts have no bytes and no tokens; repeated rows, and rows without an
    id, are counted each; other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark, "rxaudit")
    model = spark.sparkContext.broadcast(model or read_pieces())
    rows = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("n_bytes", F.octet_length("text").cast("long"))
    huge = F.length("text") > chunk
    counted = [rows.filter(~huge).select("doc_id", "n_bytes", _count(model)("text").alias("n_tokens"))]
    texts = stored(rows.filter(huge).withColumn("row", F.monotonically_increasing_id()), "huge-texts")
    open_ = texts
    while not open_.isEmpty():
        found = stored(_spliced(open_, model, chunk, overlap), "spliced")
        counted.append(texts.select("row", "doc_id", "n_bytes").join(found.filter("n_tokens is not null"), "row").drop("row"))
        open_ = open_.join(found.filter("n_tokens is null"), "row", "left_semi")
        chunk, overlap = 8 * chunk, 8 * overlap
    return reduce(DataFrame.union, counted).withColumn("over_limit", F.col("n_tokens") > limit)
