"""Linking the tokens that two tokenizers make of the same texts.

A text's tokens are grouped at the places where tokens of both kinds end; the last two of
a group, which end together, are linked. Most groups are one token of each kind with the
same bytes. Such links follow from the first token alone, so that a vector as long as the
vocabulary counts them. Only the other links are counted and looked up as pairs, first
added up within each task. Pairs so frequent that there can be only few of them are
looked up in the tasks too, so no pair that many documents hold is shuffled with them.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxaudit.llm.linking import stored
from rxaudit.llm.subwords import _typed
from rxaudit.llm.vocabularies import SPACE, ByteLevel, Joined, Pieces, read_byte_ranks, read_pieces
from rxaudit.session import ship_package

TALLY = "same array<int>, same_n array<bigint>, pairs array<bigint>, pairs_n array<bigint>"
FOUND = "row bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, " + TALLY + ", doc_id "


def _counted(values: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each different value and how often it occurs."""
    if counts is None:
        return np.unique(values, return_counts=True)
    different, at = np.unique(values, return_inverse=True)
    return different, np.bincount(at, counts, len(different)).astype(np.int64)


@dataclass
class Text:
    """The tokens of one text by both vocabularies, and the last token of each group."""

    a: np.ndarray
    b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray


class Aligner:
    """Encodes texts with both vocabularies and groups their tokens."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.first, self.second = ByteLevel(ranks), Pieces(model)
        bytes_b = [b.replace(SPACE.encode(), b" ") for b in self.second.bytes_]
        self.bytes_a, self.bytes_b = Joined(self.first.bytes_), Joined(bytes_b)
        ids = {b: i for i, b in sorted(enumerate(bytes_b), key=lambda x: not self.second.model.is_byte(x[0]))}
        #: For each first id the second one with the same bytes, or -1.
        self.same = np.array([ids.get(b, -1) if b else -1 for b in self.first.bytes_], np.int64)
        names = [str(i).encode() for i in range(max(len(bytes_b), len(self.same)))]
        self.names = Joined([name + mark for mark in (b",", b"|", b";") for name in names])
        self.marks = len(names)

    def align(self, text: str) -> Text:
        """No tokens for texts that are empty or that a vocabulary can't give back."""
        a, b = (np.array(model.encode([x])[0], np.int64) for model, x in ((self.first, " " + text), (self.second, text)))
        whole = (" " + text).encode()
        if not text or any(joined(ids).tobytes() != whole for joined, ids in ((self.bytes_a, a), (self.bytes_b, b))):
            a = b = np.empty(0, np.int64)
        ends = [np.cumsum(joined.sizes[ids]) for joined, ids in ((self.bytes_a, a), (self.bytes_b, b))]
        here = np.zeros((2, len(whole) + 1), bool)
        here[0, ends[0]] = here[1, ends[1]] = True
        return Text(a, b, np.flatnonzero(here[1, ends[0]]), np.flatnonzero(here[0, ends[1]]))

    def digest(self, text: Text) -> str:
        """A hash of all groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        if not len(text.a):
            return ""
        sizes_a, sizes_b = np.diff(text.last_a, prepend=-1), np.diff(text.last_b, prepend=-1)
        marked_a, marked_b = text.a.copy(), text.b.copy()
        marked_a[text.last_a] += self.marks
        marked_b[text.last_b] += 2 * self.marks
        order = np.empty(len(text.a) + len(text.b), np.int64)
        order[np.arange(len(text.a)) + np.repeat(text.last_b + 1 - sizes_b, sizes_a)] = marked_a
        order[np.arange(len(text.b)) + np.repeat(text.last_a + 1, sizes_b)] = marked_b
        return hashlib.sha256(self.names(order)[:-1]).hexdigest()

    def links(self, text: Text) -> tuple[np.ndarray, np.ndarray]:
        """The first ids of links between equal bytes, and the other links, each as one number."""
        a, b = text.a[text.last_a], text.b[text.last_b]
        same = self.same[a] == b
        return a[same], a[~same] << 32 | b[~same]


def _align(ranks, model, most_pairs: int = 1 << 20):
    """A function from texts to rows of FOUND: one for each text, and ones without ``row`` that add up the tallies of many."""
    def work(batches):
        schema = pa.schema([("row", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                            ("groups_sha256", pa.string()), ("same", pa.list_(pa.int32())), ("same_n", pa.list_(pa.int64())),
                            ("pairs", pa.list_(pa.int64())), ("pairs_n", pa.list_(pa.int64()))])

        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(x), field.type) for x, field in zip(zip(*found), schema)], schema)

        aligner = Aligner(ranks.value, model.value)
        same, pairs, size = np.zeros(len(aligner.same), np.int64), [], 0

        def tallies():
            ids = np.flatnonzero(same)
            return rows([(None, None, None, None, None, ids, same[ids], *_counted(*map(np.concatenate, zip(*pairs))), None)])

        for batch in batches:
            if len(schema) == 9:
                schema = schema.append(pa.field("doc_id", batch.schema.field("doc_id").type))
            found = []
            for row, doc_id, text in zip(batch["row"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"]):
                text = aligner.align(text.as_py())
                ids, others = map(_counted, aligner.links(text))
                same[ids[0]] += ids[1]
                pairs.append(others)
                size += len(others[0])
                found.append((row, len(text.a), len(text.b), len(text.last_a), aligner.digest(text), *ids, *others, doc_id))
                if len(found) == 256:
                    yield rows(found)
                    found = []
                if size > 4 * most_pairs:
                    pairs = [_counted(*map(np.concatenate, zip(*pairs)))]
                    size = len(pairs[0][0])
                    if size > most_pairs:
                        yield tallies()
                        same[:], pairs, size = 0, [], 0
            if found:
                yield rows(found)
        if pairs:
            yield tallies()

    return work


def _look_up(counts: np.ndarray, best: np.ndarray, pairs: np.ndarray, n: np.ndarray, same_as: np.ndarray):
    """A function from the tallies of texts to (best links, sum of counts, pairs that are not in the given ones)."""
    kind = pa.struct({"n_best": pa.int64(), "count_sum": pa.int64(),
                      "rare": pa.list_(pa.struct({"pair": pa.int64(), "times": pa.int64()}))})
    is_best = counts == best[same_as]
    pair_best = n == best[pairs & 0xFFFFFFFF]

    def work(batches):
        for columns in batches:
            ids, ids_n, others, others_n = (x.flatten().to_numpy(zero_copy_only=False) for x in columns)
            rows = [np.repeat(np.arange(len(x)), x.value_lengths().to_numpy(zero_copy_only=False)) for x in (columns[0], columns[2])]
            at = np.minimum(np.searchsorted(pairs, others), max(len(pairs) - 1, 0))
            known = pairs[at] == others if len(pairs) else np.zeros(len(others), bool)
            sums = np.zeros((2, len(columns[0])), np.int64)
            np.add.at(sums[0], rows[0], ids_n * is_best[ids])
            np.add.at(sums[1], rows[0], ids_n * counts[ids])
            at, times = at[known], others_n[known]
            np.add.at(sums[0], rows[1][known], times * pair_best[at])
            np.add.at(sums[1], rows[1][known], times * n[at])
            ends = np.r_[0, np.cumsum(np.bincount(rows[1][~known], minlength=len(columns[0])))].astype(np.int32)
            rare = pa.StructArray.from_arrays([pa.array(others[~known]), pa.array(others_n[~known])], ["pair", "times"])
            yield pa.StructArray.from_arrays([pa.array(sums[0]), pa.array(sums[1]), pa.ListArray.from_arrays(pa.array(ends), rare)],
                                             fields=list(kind))

    return F.arrow_udf(_typed(work, tuple[pa.Array, ...]), "struct<n_best:bigint, count_sum:bigint, rare:array<struct<pair:bigint, times:bigint>>>")


def _array(rows: DataFrame, size: int) -> np.ndarray:
    """Rows of (id, n) as a vector; there is at most one row for each id of a vocabulary."""
    out, found = np.zeros(size, np.int64), rows.toArrow()
    out[found[0].to_numpy()] = found[1].to_numpy()
    return out


def align_tokens(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: dict[bytes, int] | None = None,
                 model: bytes | None = None, frequent: int = 1 << 18) -> tuple[DataFrame, DataFrame]:
    """Link the tokens of a byte-level vocabulary (a) with those of a SentencePiece model (b).

    Returns the documents and the pairs. ``(doc_id, n_a, n_b, n_groups, n_links, n_best,
    count_sum, groups_sha256)`` has a row for every document: ``count_sum`` adds up how
    often each of its links occurs in all texts, and ``n_best`` counts those that are the
    most frequent one of their b id. ``(a, b, n)`` says how often two ids are linked.

    The first vocabulary gets the text after a space, since the second one puts one there.
    Texts that are null, empty, or that a vocabulary can't give back, have no tokens.
    Repeated rows, and rows without an id, count each; other columns are ignored. Pairs with
    at least one in ``frequent`` of all links, of which there can be no more than that, are
    sent to all tasks.
    """
    spark = documents.sparkSession
    ship_package(spark, "rxaudit")
    ranks, model = ranks or read_byte_ranks(), model or read_pieces()
    aligner = Aligner(ranks, model)
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                            F.coalesce(text_col, F.lit("")).alias("text"))
    work = _align(*map(spark.sparkContext.broadcast, (ranks, model)))
    found = stored(rows.mapInArrow(work, FOUND + documents.schema[id_col].dataType.simpleString()), "aligned")

    tallies = found.filter("row is null")
    counts = _array(tallies.select(F.inline(F.arrays_zip("same", "same_n"))).groupBy("same").agg(F.sum("same_n")), len(aligner.same))
    pairs = stored(tallies.select(F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("pairs_n").alias("n"))))
                   .groupBy("pair").agg(F.sum("n").alias("n")), "pairs").withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    best = _array(pairs.groupBy("b").agg(F.max("n")), len(aligner.second.bytes_))
    linked = np.flatnonzero(counts)
    np.maximum.at(best, aligner.same[linked], counts[linked])
    links = int(counts.sum()) + (pairs.agg(F.sum("n")).first()[0] or 0)
    hot = pairs.filter(F.col("n") >= links / frequent).select("pair", "n").toArrow().sort_by("pair")

    look_up = _look_up(counts, best, hot["pair"].to_numpy(), hot["n"].to_numpy(), aligner.same)
    texts = found.filter("row is not null").select("row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256",
                                                   look_up("same", "same_n", "pairs", "pairs_n").alias("known"))
    texts = stored(texts.select("*", "known.*").drop("known"), "known")
    of_b = spark.createDataFrame(list(enumerate(best.tolist())), "b bigint, best bigint")
    rare = (texts.select("row", F.inline("rare")).join(pairs.join(F.broadcast(of_b), "b"), "pair").groupBy("row")
            .agg(F.sum(F.col("times") * (F.col("n") == F.col("best")).cast("int")).alias("more_best"),
                 F.sum(F.col("times") * F.col("n")).alias("more_sum")))
    add = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    documents = (texts.join(rare, "row", "left")
                 .select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), add("n_best", "more_best"),
                         add("count_sum", "more_sum"), "groups_sha256"))
    same = [(a, b, n) for a, (b, n) in enumerate(zip(aligner.same.tolist(), counts.tolist())) if n]
    same = spark.createDataFrame(same, "a bigint, b bigint, n bigint")
    return documents, pairs.select(F.shiftright("pair", 32).alias("a"), "b", "n").union(same)
