"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

Two sets that are similar enough must share a token among the first few of each
set (its prefix), whatever order the tokens are put in. Here several orders apply
to all documents: each sorts tokens by how rare they are, and tokens about as rare
in another random order. Documents meet where they share a prefix token under the
first order, early enough for their sizes. Pairs whose prefixes under one of the other
orders have no token in common are dropped, as are those whose bitmaps differ in more
bits than similar sets can differ in tokens. The full sets of the rest are compared.
Nothing is sampled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxaudit.llm.linking import link_buckets, near_keys, stored, stored_for, stored_in_parts
from rxaudit.llm.shingles import mix, shingle_hashes, word_hashes
from rxaudit.session import ship_package

#: Token counts are kept in 2**COUNTER_BITS counters, whatever the size of the corpus, in SLICES parts.
COUNTER_BITS, SLICES = 21, 64
BITMAP_BITS, MARK_BITS = 1024, 512
#: Prefix tokens are shuffled in so many parts, one after the other.
PARTS = 4


def _tokens(text: pa.Scalar, width: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    return np.unique(shingle_hashes(word_hashes(text.as_py()), width))


def _token_sets(batches: Iterator[pa.RecordBatch], width: int):
    """For each batch, it and the sorted distinct shingle hashes of each text."""
    for batch in batches:
        texts = batch.column("text")
        yield batch, (_tokens(t, width) for t in texts)


def _count_tokens(width: int):
    """Counts the documents that hold each token, by the token's counter."""

    def count(batches):
        shift = np.uint64(64 - COUNTER_BITS)
        counts = np.zeros(1 << COUNTER_BITS, np.uint32)
        waiting, n = [], 0
        for _, sets in _token_sets(batches, width):
            for tokens in sets:
                waiting.append((tokens >> shift).astype(np.int64))
                n += len(tokens)
                if n > 2_000_000:
                    counts += np.bincount(np.concatenate(waiting), minlength=len(counts)).astype(np.uint32)
                    waiting, n = [], 0
        if waiting:
            counts += np.bincount(np.concatenate(waiting), minlength=len(counts)).astype(np.uint32)
        if counts.any():
            yield pa.record_batch({"part": pa.array(range(SLICES), pa.int32()),
                                   "counts": pa.array([x.tobytes() for x in np.split(counts, SLICES)], pa.binary())})

    return count


def _sum_counts(batches):
    """Adds up the counters of each slice, one row at a time."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
            more = np.frombuffer(counts.as_py(), np.uint32)
            total[part] = total[part] + more if part in total else more.astype(np.uint64)
    if total:
        levels = [np.log2(x + 1.0).astype(np.uint8).tobytes() for x in total.values()]
        yield pa.record_batch({"part": pa.array(list(total), pa.int32()), "counts": pa.array(levels, pa.binary())})


def token_rarity(texts: DataFrame, width: int) -> np.ndarray:
    """The order of magnitude of the number of documents that hold a token, for each counter (2 MB in all)."""
    schema = "part int, counts binary"
    parts = stored(texts.mapInArrow(_count_tokens(width), schema).repartition(SLICES, "part")
                   .mapInArrow(_sum_counts, schema), "rarity").collect()
    levels = np.zeros((SLICES, (1 << COUNTER_BITS) // SLICES), np.uint8)
    for part, counts in parts:
        levels[part] = np.frombuffer(counts, np.uint8)
    return levels.ravel()


def _prefix(tokens: np.ndarray, rarity: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The first tokens of a set under one of the orders, in this order: as many as similar sets must meet in."""
    n = len(tokens)
    length = n - (percent * n + 99) // 100 + 1
    level = rarity[(tokens >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)].astype(np.uint64)
    rank = (level << np.uint64(56)) | (mix(tokens, order) >> np.uint64(8))
    return tokens[np.argsort(rank, kind="stable")[:length]]


def _longs(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _set_id(tokens: np.ndarray) -> int | None:
    """A 64-bit name of a set, equal for equal sets."""
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63) if len(tokens) else None


def _bitmap(tokens: np.ndarray) -> np.ndarray:
    """BITMAP_BITS bits, each the parity of the tokens that fall on it: sets differ in at least as many tokens as bits."""
    odd = np.bincount((tokens % np.uint64(BITMAP_BITS)).astype(np.int64), minlength=BITMAP_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _marks(tokens: np.ndarray) -> np.ndarray:
    """MARK_BITS bits, set where a token falls: without a common bit there is no common token."""
    marked = np.zeros(MARK_BITS, np.uint8)
    marked[(tokens % np.uint64(MARK_BITS)).astype(np.int64)] = 1
    return np.packbits(marked).view(np.uint64)


def _describe(rarity, width: int, percent: int, orders: int):
    """Set size and name of each text. Where a set is new in this task, also its bitmap, its prefix
    under the first order and the marks of its prefixes under the others."""

    def describe(batches):
        seen: set[int] = set()
        for batch, sets in _token_sets(batches, width):
            names, sizes, bitmaps, prefixes, marks = [], [], [], [], []
            for tokens in sets:
                name = _set_id(tokens)
                new = name is not None and name not in seen
                if new:
                    seen.add(name)
                names.append(name)
                sizes.append(len(tokens))
                bitmaps.append(_bitmap(tokens) if new else tokens[:0])
                prefixes.append(_prefix(tokens, rarity.value, 0, percent) if new else tokens[:0])
                marks.append(np.concatenate([tokens[:0], *(_marks(_prefix(tokens, rarity.value, order, percent))
                                                           for order in range(1, orders) if new)]))
            yield pa.record_batch({"id": batch.column("id"), "text_key": batch.column("text_key"),
                                   "n_shingles": pa.array(sizes, pa.int64()), "set_id": pa.array(names, pa.int64()),
                                   "bitmap": _longs(bitmaps), "marks": _longs(marks), "prefix": _longs(prefixes)})

    return describe


def _compare(width: int, percent: int):
    """Keeps the pairs of texts whose sets are similar; rows with the same hub follow each other."""

    def compare(batches):
        last, hub_tokens = None, None
        for batch in batches:
            kept = np.zeros(batch.num_rows, bool)
            for row, hub in enumerate(batch.column("hub").to_pylist()):
                if hub != last:
                    last, hub_tokens = hub, _tokens(batch.column("hub_text")[row], width)
                tokens = _tokens(batch.column("item_text")[row], width)
                shared = len(np.intersect1d(hub_tokens, tokens, assume_unique=True))
                kept[row] = 100 * shared >= percent * (len(hub_tokens) + len(tokens) - shared)
            yield batch.select(["hub", "item"]).filter(pa.array(kept))

    return compare


def _meeting_sets(described: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The prefix tokens that several sets share, one text for each such set, and the set of every document."""
    entries = described.select(F.posexplode("prefix").alias("place", "bucket"), F.col("set_id").alias("item"),
                               F.col("n_shingles").alias("size"))
    bucket = Window.partitionBy("bucket")
    shared = (entries.filter(F.pmod("bucket", F.lit(PARTS)) == part)
              .withColumn("lo", F.min("item").over(bucket)).withColumn("hi", F.max("item").over(bucket))
              .filter("lo <> hi").select("bucket", "item", "size", "place").distinct() for part in range(PARTS))
    entries = stored_in_parts(shared, "entries")
    items = entries.select(F.col("item").alias("set_id")).distinct()
    known = stored(described.filter("size(bitmap) > 0").join(items, "set_id", "left_semi")
                   .groupBy(F.col("set_id").alias("item"), F.col("n_shingles").alias("size"))
                   .agg(F.min(F.struct("text_key", F.coalesce("id", F.lit(0)).alias("id"), "bitmap", "marks")).alias("x"))
                   .select("item", "size", "x.*"), "items")
    return entries, known, stored(described.select("id", "text_key", "n_shingles", "set_id"), "rows")


def similar_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75,
                      width: int = 5, orders: int = 3, hash_col: str | None = None) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Documents are linked when 100 * shared >= ``percent`` * all distinct shingles of
    ``width`` words; ``component_id`` is the smallest id reachable by links. Copies are
    compared once, as one set. A text with fewer words is a single shingle; a null text
    or one without words has no shingle and no link, and keeps its own id. Rows that
    repeat an id each give a row; null ids are kept and never name a component. To tell
    them apart, name a ``hash_col`` for the ``xxhash64`` of each text. Other columns are
    ignored. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    ship_package(spark, "rxaudit")
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_key"),
                             F.col(text_col).cast("binary").alias("text"))
    rarity = spark.sparkContext.broadcast(token_rarity(texts.select("text"), width))
    described = texts.mapInArrow(
        _describe(rarity, width, percent, orders), "id long, text_key long, n_shingles long, set_id long, "
                                                   "bitmap array<long>, marks array<long>, prefix array<long>")
    entries, known, rows = stored_for(described, "sets", _meeting_sets)

    def beside(pairs: DataFrame, facts: DataFrame) -> DataFrame:
        """The facts of both items of each pair."""
        for side in ("item", "hub"):
            pairs = pairs.join(facts.select(*(F.col(c).alias(side if c == "item" else f"{side}_{c}") for c in facts.columns)), side)
        return pairs

    def linked(pairs: DataFrame) -> DataFrame:
        bits = F.aggregate(F.zip_with("hub_bitmap", "item_bitmap", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                           F.lit(0), lambda total, n: total + n)
        common = F.zip_with("hub_marks", "item_marks", lambda x, y: x.bitwiseAND(y) != 0)
        met = [F.exists(F.slice(common, i * MARK_BITS // 64 + 1, MARK_BITS // 64), lambda x: x) for i in range(orders - 1)]
        likely = beside(pairs, known.select("item", "size", "bitmap", "marks"))
        for condition in (*met, (100 + percent) * bits <= (100 - percent) * (F.col("hub_size") + F.col("item_size"))):
            likely = likely.filter(condition)
        likely = stored(likely.select("hub", "item"), "likely")
        asked = likely.select(F.explode(F.array("hub", "item")).alias("item")).distinct()
        asked = stored(known.select("item", "text_key", "id").join(asked, "item", "left_semi"), "asked")
        # What texts are joined with grows with the documents, so that it is never sent whole to all tasks.
        needed = (near_keys(texts, asked, "text_key").withColumn("id", F.coalesce("id", F.lit(0)))
                  .join(asked.hint("merge"), ["text_key", "id"]).select("item", "text"))
        return stored_for(needed, "texts", lambda needed: stored(
            beside(likely, needed).select("hub", "item", "hub_text", "item_text")
            .mapInArrow(_compare(width, percent), "hub long, item long").distinct(), "similar"))

    def comparable(fact):
        """Whether a common token at these places leaves enough tokens after it, in both sets."""
        (size, other_size), (place, other_place) = fact("size"), fact("place")
        needed = F.ceil(percent * (size + other_size) / (100 + percent) - 1e-6)
        return (place <= size - needed) & (other_place <= other_size - needed)

    labels = link_buckets(entries, comparable, linked).withColumnRenamed("item", "set_id")
    rows = rows.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    first = rows.groupBy("component").agg(F.min("id").alias("component_id"))
    return (rows.join(first, "component", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
                    *([F.col("text_key").alias(hash_col)] if hash_col else [])))
