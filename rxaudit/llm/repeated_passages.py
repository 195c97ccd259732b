"""Passages that several documents share, found inside texts that differ otherwise.

Texts are cut into paragraphs of a fixed number of words that overlap. They start where
the hash of the next words is the smallest nearby, so a passage repeated anywhere is cut
into the same paragraphs. Paragraphs are compared by MinHash: as many bands as the wanted
recall needs. Those that collide are verified by the exact Jaccard similarity of their
shingles and grouped; the first document with a group keeps it, the others can drop it.
Paragraphs that follow each other make up a passage, whose ends are then moved word by
word to where it really differs from the document that keeps it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxaudit.llm.linking import link_buckets, near_keys, stored
from rxaudit.llm.shingles import mix, shingle_hashes, word_hashes, word_spans
from rxaudit.session import ship_package


#: Texts are cut together until they have this many bytes.
TOGETHER = 1 << 17


def bands_for(percent: int, recall: float) -> int:
    """The number of single-hash bands in which paragraphs of this similarity collide with this chance."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - percent / 100)))


def _distinct(rows: np.ndarray) -> np.ndarray:
    """Marks the first of equal values in each sorted row."""
    return np.concatenate([np.ones((len(rows), 1), bool), rows[:, 1:] != rows[:, :-1]], axis=1)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    out, done = values, 1
    while 2 * done <= width:
        out = np.minimum(out[:-done], out[done:])
        done *= 2
    return np.minimum(out[:len(values) - width + 1], out[width - done:]) if done < width else out


class Cutter:
    """Finds the paragraphs of texts: where each starts, its content as one hash, and its shingles."""

    def __init__(self, shortest: int, width: int):
        # A passage of ``shortest`` words holds a whole nearby window and, from any place in it, a whole paragraph.
        self.words = shortest * 3 // 5
        self.window = shortest - self.words + 1
        self.width, self.shingles = width, self.words - width + 1

    def cut(self, texts: pa.Array) -> Iterator[Paragraphs]:
        """The paragraphs of all texts, of some texts at a time, since short arrays cost as much as longer ones."""
        group, size, first = [], 0, 0
        for row, text in enumerate(texts):
            group.append(text.as_py() or b"")
            size += len(group[-1])
            if size >= TOGETHER or row == len(texts) - 1:
                yield Paragraphs(self, group, first)
                group, size, first = [], 0, row + 1


class Paragraphs:
    """The paragraphs of some texts, each a run of shingles; equal sets of shingles have one name.

    ``row`` counts the texts from ``first`` on and ``starts`` the words of each. Sums and minima over
    the runs come from all words at once. Only runs that hold a shingle twice are looked at by themselves.
    """

    def __init__(self, cutter: Cutter, texts: list[bytes], first: int):
        self.size = cutter.shingles
        joined = b" ".join(texts)
        words = word_hashes(joined)
        ends = np.cumsum([len(text) + 1 for text in texts])
        ends = np.searchsorted(word_spans(joined)[0], ends)
        begins = np.concatenate([[0], ends[:-1]])
        # Shingles and runs that reach into the next text are left out by these bounds.
        counts = ends - begins - cutter.width + 1
        self.hashes = shingle_hashes(words, cutter.width)
        at = self._places(begins, counts, cutter.window)
        row = np.searchsorted(begins, at, "right") - 1
        inside = at <= begins[row] + counts[row] - self.size
        self.at, row = at[inside], row[inside]
        self.row, self.starts = row + first, self.at - begins[row]
        self.repeats = self._repeats()
        sums = self._over_runs(np.add, mix(self.hashes, 1), np.subtract)
        rows = self.rows(self.repeats)
        sums[self.repeats] = (mix(rows, 1) * _distinct(rows)).sum(axis=1)
        self.names = mix(sums).view(np.int64)

    def _places(self, begins: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
        """Where a shingle's hash is the first smallest one of ``window`` in a row, or of all in a shorter text."""
        short = np.flatnonzero((counts >= self.size) & (counts < window))
        places = [begins[i] + self.hashes[begins[i]:begins[i] + counts[i]].argmin() for i in short]
        long = np.flatnonzero((counts >= self.size) & (counts >= window))
        if len(long):
            near = np.lib.stride_tricks.sliding_window_view(self.hashes, window)
            low = _lowest(self.hashes, window)
            # The place moves on when a smaller hash comes in or the smallest one is left behind.
            moved = np.concatenate([[True], (low[1:] != low[:-1]) | (self.hashes[:len(low) - 1] == low[:-1])])
            moved[begins[long]] = True
            edges = np.zeros(len(low) + 1, np.int8)
            edges[begins[long]] += 1
            edges[begins[long] + counts[long] - window + 1] -= 1
            moved = np.flatnonzero(moved & (np.cumsum(edges[:-1], dtype=np.int8) > 0))
            places.extend(near[moved].argmin(axis=1) + moved)
        return np.sort(np.array(places, np.int64))

    def _repeats(self) -> np.ndarray:
        """Marks the paragraphs that hold a shingle twice."""
        # For each place, the last one before it with the same shingle.
        before = np.full(len(self.hashes), -1)
        for distance in range(min(self.size, len(before)) - 1, 0, -1):
            same = np.flatnonzero(self.hashes[distance:] == self.hashes[:-distance])
            before[same + distance] = same
        return -_lowest(-before, self.size)[self.at] >= self.at if len(self.at) else np.empty(0, bool)

    def _over_runs(self, add: np.ufunc, values: np.ndarray, without: np.ufunc) -> np.ndarray:
        """The values of each paragraph added up."""
        total = np.concatenate([np.zeros(1, np.uint64), add.accumulate(values)])
        return without(total[self.at + self.size], total[self.at])

    def rows(self, which: np.ndarray) -> np.ndarray:
        """The sorted shingles of some paragraphs."""
        return np.sort(self.hashes[self.at[which][:, None] + np.arange(self.size)], axis=1)

    def lowest(self, seed: int) -> np.ndarray:
        """The MinHash of each paragraph."""
        return mix(_lowest(mix(self.hashes, seed), self.size)[self.at], seed) if len(self.at) else np.empty(0, np.uint64)

    def sizes(self) -> np.ndarray:
        """The number of distinct shingles of each paragraph."""
        sizes = np.full(len(self.at), self.size)
        sizes[self.repeats] = _distinct(self.rows(self.repeats)).sum(axis=1)
        return sizes

    def parity(self) -> np.ndarray:
        """64 bits for each paragraph: the parity of the distinct shingles that fall on each."""
        bits = self._over_runs(np.bitwise_xor, np.uint64(1) << (self.hashes >> np.uint64(58)), np.bitwise_xor)
        rows = self.rows(self.repeats)
        bits[self.repeats] = np.bitwise_xor.reduce(
            np.where(_distinct(rows), np.uint64(1) << (rows >> np.uint64(58)), np.uint64(0)), axis=1)
        return bits.view(np.int64)


def _bands(cutter: Cutter, bands: int):
    """The MinHash of each band for every paragraph, twice at most in a task: in the first and in another document."""

    def work(batches):
        for batch in batches:
            first: dict[int, int | None] = {}
            out = [(np.empty(0, np.int64),) * 5]
            ids = batch.column("doc").to_numpy()
            for found in cutter.cut(batch.column("text")):
                docs, new = ids[found.row], []
                for i, (name, doc) in enumerate(zip(found.names.tolist(), docs.tolist())):
                    if name not in first:
                        first[name] = doc
                    elif first[name] in (None, doc):
                        continue
                    else:
                        first[name] = None
                    new.append(i)
                if new:
                    low = [found.lowest(10 + band)[new] for band in range(bands)]
                    out.append((np.concatenate(low).view(np.int64),
                                *(np.tile(x[new], bands) for x in (found.names, docs, found.sizes(), found.parity()))))
            yield pa.record_batch(dict(zip(("bucket", "item", "doc", "size", "bits"), (pa.array(np.concatenate(x)) for x in zip(*out)))))

    return work


def _places(cutter: Cutter):
    """Every paragraph of every document: its name and where it starts."""

    def work(batches):
        for batch in batches:
            for found in cutter.cut(batch.column("text")):
                yield pa.record_batch({c: batch.column(c).take(pa.array(found.row)) for c in ("doc", "text_key")}
                                      | {"start": pa.array(found.starts), "item": pa.array(found.names)})

    return work


def _shingles(cutter: Cutter):
    """The shingles of the wanted paragraphs of each text, by their names."""

    def work(batches):
        for batch in batches:
            for found in cutter.cut(batch.column("text")):
                rows = np.unique(found.row)
                wanted = batch.column("wanted").take(pa.array(rows)).flatten().to_numpy()
                names, which = np.unique(found.names, return_index=True)
                asked = np.isin(names, wanted)
                yield pa.record_batch({"item": pa.array(names[asked]), "shingles": _lists(found.rows(which[asked]))})

    return work


def _lists(values: np.ndarray) -> pa.ListArray:
    """The rows of an array as one column of lists."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel().view(np.int64)))


def _surroundings(cutter: Cutter, reach: int):
    """The words of wanted paragraphs with up to ``reach`` words on either side, as 32-bit hashes."""

    def work(batches):
        for batch in batches:
            out = []
            for key, text, wanted in zip(batch.column("text_key").to_pylist(), batch.column("text"), batch.column("wanted")):
                words = (word_hashes(text.as_py()) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                out += [(key, at, min(at, reach), words[max(0, at - reach):at + cutter.words + reach])
                        for at in wanted.values.to_pylist()]
            keys, starts, before, words = zip(*out) if out else ((),) * 4
            yield pa.record_batch({"text_key": pa.array(keys, pa.int64()), "start": pa.array(starts, pa.int64()),
                                   "before": pa.array(before, pa.int32()), "words": pa.array(words, pa.list_(pa.int32()))})

    return work


def equal_words(one: np.ndarray, other: np.ndarray, width: int) -> int:
    """How many words two texts share from their starts; a changed word counts if ``width`` equal ones follow it."""
    n = min(len(one), len(other))
    changed = np.append(np.flatnonzero(one[:n] != other[:n]), n)
    bridged = np.diff(changed) > width
    return int(changed[len(bridged) if bridged.all() else bridged.argmin()])


def passage_start(one: np.ndarray, at: int, other: np.ndarray, other_at: int, words: int, width: int) -> int:
    """Where a shared passage starts in ``one``, counted from ``at``, where a paragraph similar to one of ``other`` starts.

    The first shingle that both paragraphs hold is followed back as far as the words are equal.
    """
    mine, theirs = (shingle_hashes(x[i:i + words].astype(np.uint64), width) for x, i in ((one, at), (other, other_at)))
    common = np.isin(mine, theirs)
    if not common.any():
        return 0
    first = int(common.argmax())
    a, b = at + first, other_at + int((theirs == mine[first]).argmax())
    return first - equal_words(one[:a][::-1], other[:b][::-1], width)


def _ends(cutter: Cutter):
    """How far each end of a passage lies from that of its outermost paragraph, outwards below zero."""

    def work(batches):
        for batch in batches:
            moves = []
            columns = (batch.column(c) for c in ("words", "other_words"))
            for last, at, other_at, *words in zip(*(batch.column(c).to_pylist() for c in ("is_last", "before", "other_before")), *columns):
                one, other = (w.values.to_numpy() for w in words)
                if last:
                    # The end of a text is the start of the reversed text.
                    at, other_at = len(one) - at - cutter.words, len(other) - other_at - cutter.words
                    one, other = one[::-1], other[::-1]
                moves.append(passage_start(one, at, other, other_at, cutter.words, cutter.width))
            yield pa.record_batch({c: batch.column(c) for c in _EDGE} | {"move": pa.array(moves, pa.int64())})

    return work


#: An end of a passage: the outermost paragraph, the one it is compared with, and which end it is.
_EDGE = ["text_key", "start", "other_key", "other_start", "is_last"]


def repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 50,
                      percent: int = 75, width: int = 5, recall: float = 0.98) -> DataFrame:
    """One row for each passage of a document that another document has too.

    ``first_word`` and ``last_word`` count the words of the text from 0, ``removed`` tells
    whether the passage is to go from this document, and ``kept_in`` is the smallest id
    among the documents that keep it; parts of a long passage may be kept in others.
    Every passage of ``shortest`` words that occurs unchanged in two documents is found,
    and similar ones with the chance ``recall`` for each paragraph. Passages that only two
    documents share must have ``shortest`` words; where more do, shorter ones may be listed.
    Documents that keep passages for others are listed with all they share, as far as the
    document with the largest id has it too. Repeats within one document don't count. Null
    ids and texts take no part; rows that repeat an id count as one document. Other columns
    are ignored.
    """
    ship_package(documents.sparkSession, "rxaudit")
    cutter = Cutter(shortest, width)
    texts = documents.select(F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("text_key"),
                             F.col(text_col).cast("binary").alias("text")).filter("doc is not null and text is not null")
    bucket = Window.partitionBy("bucket")
    entries = texts.select("doc", "text").mapInArrow(_bands(cutter, bands_for(percent, recall)),
                                                     "bucket long, item long, doc long, size long, bits long")
    spread = [(F.min(c).over(bucket) != F.max(c).over(bucket)).alias(f"{c}s") for c in ("item", "doc")]
    entries = stored(entries.select("*", *spread).filter("items and docs").select("bucket", "item", "size", "bits").distinct(), "entries")
    places = stored(texts.mapInArrow(_places(cutter), "doc long, text_key long, start long, item long"), "places")
    homes = stored(places.join(entries.select("item").distinct(), "item", "left_semi")
                   .groupBy("item").agg(F.min("text_key").alias("text_key")), "homes")
    owners = stored(places.groupBy("text_key").agg(F.min("doc").alias("doc")), "owners")

    def read(wanted: DataFrame, column: str) -> DataFrame:
        """One copy of each text of which something is wanted, with the array of what is."""
        wanted = stored(wanted.groupBy("text_key").agg(F.collect_set(column).alias("wanted")).join(owners, "text_key"), "wanted")
        # What texts are joined with grows with the documents, so that it is never sent whole to all tasks.
        return near_keys(texts, wanted, "text_key").join(wanted.hint("merge"), ["text_key", "doc"]).select("text_key", "text", "wanted")

    def alike(pairs: DataFrame) -> DataFrame:
        asked = pairs.select(F.explode(F.array("hub", "item")).alias("item")).distinct()
        known = stored(read(homes.join(asked, "item"), "item")
                       .mapInArrow(_shingles(cutter), "item long, shingles array<long>"), "shingles").dropDuplicates(["item"])
        both = (pairs.join(known.select("item", F.col("shingles").alias("one")), "item")
                .join(known.select(F.col("item").alias("hub"), F.col("shingles").alias("other")), "hub"))
        shared, total = F.size(F.array_intersect("one", "other")), F.size(F.array_union("one", "other"))
        return both.filter(100 * shared >= percent * total).select("hub", "item")

    def comparable(fact):
        """Sets differ in at least as many shingles as in bits, which rules out nearly all that collide by chance."""
        (one, other), (bits, other_bits) = fact("size"), fact("bits")
        return (100 + percent) * F.bit_count(bits.bitwiseXOR(other_bits)) <= (100 - percent) * (one + other)

    groups = link_buckets(entries, comparable, alike)
    found = places.join(groups, "item", "left").select("doc", "text_key", "start", F.coalesce("component", "item").alias("group"))
    holders = found.groupBy("group").agg(F.min("doc").alias("kept_in"), F.max("doc").alias("last_doc")).filter("kept_in <> last_doc")
    shared = stored(found.join(holders, "group").withColumn("removed", F.col("doc") != F.col("kept_in")), "shared")

    # Paragraphs that touch are one passage.
    text = Window.partitionBy("doc", "text_key", "removed").orderBy("start")
    before = F.max("start").over(text.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > before + cutter.words, F.lit(True)).cast("int")
    edge = F.struct("start", "group", F.when(F.col("removed"), F.col("kept_in")).otherwise(F.col("last_doc")).alias("other"))
    passages = (shared.withColumn("apart", apart).withColumn("run", F.sum("apart").over(text))
                .groupBy("doc", "text_key", "removed", "run")
                .agg(F.min(edge).alias("first"), F.max(edge).alias("last"), F.min("kept_in").alias("kept_in")))

    # Its first and last paragraph are compared with those of the document that keeps it, or of another one.
    there = (shared.filter("doc = kept_in or doc = last_doc").groupBy("group", F.col("doc").alias("other"))
             .agg(F.min(F.struct(F.col("text_key").alias("other_key"), F.col("start").alias("other_start"))).alias("there")))
    # Where more than two documents have it, a third may share more of it than these two.
    crowded = (shared.filter("doc <> kept_in and doc <> last_doc").select("group").distinct()
               .withColumn("crowded", F.lit(True)))
    there = there.join(crowded, "group", "left")
    edges = (passages.select("doc", "text_key", "removed", "run", "kept_in",
                             F.explode(F.array(F.struct("first.*", F.lit(False).alias("is_last")),
                                               F.struct("last.*", F.lit(True).alias("is_last")))).alias("edge"))
             .select("*", "edge.*").drop("edge").join(there, ["group", "other"]).select("*", "there.*").drop("there"))
    edges = stored(edges, "edges")
    compared = stored(edges.select(*_EDGE).distinct(), "compared")
    wanted = compared.select("text_key", "start").union(compared.select("other_key", "other_start")).distinct()
    around = stored(read(wanted, "start").mapInArrow(_surroundings(cutter, shortest), "text_key long, start long, before int, words array<int>")
                    .dropDuplicates(["text_key", "start"]), "surroundings")
    moves = (compared.join(around, ["text_key", "start"])
             .join(around.select(*(F.col(c).alias(f"other_{c.removeprefix('text_')}") for c in around.columns)), ["other_key", "other_start"])
             .mapInArrow(_ends(cutter), "text_key long, start long, other_key long, other_start long, is_last boolean, move long"))
    first, last = F.col("start") + F.col("move"), F.col("start") + cutter.words - 1 - F.col("move")
    ended = (edges.join(moves, _EDGE).groupBy("doc", "text_key", "removed", "run")
             .agg(F.min(F.when(~F.col("is_last"), first)).alias("first_word"), F.max(F.when(F.col("is_last"), last)).alias("last_word"),
                  F.min("kept_in").alias("kept_in"), F.max("crowded").alias("crowded")))
    long_enough = (F.col("last_word") - F.col("first_word") + 1 >= shortest) | F.coalesce("crowded", F.lit(False))
    ended = stored(ended.select("doc", "first_word", "last_word", "kept_in", "removed", long_enough.alias("counts")), "ended")
    removed = ended.filter("removed and counts")
    keepers = removed.select(F.col("kept_in").alias("doc")).distinct()
    return (removed.union(ended.filter("not removed").join(keepers, "doc", "left_semi"))
            .drop("counts").withColumnRenamed("doc", id_col))
