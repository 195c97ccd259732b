"""Subword encoding with dropped merges, and lossless decoding.

A merge vocabulary joins neighbouring pieces of a word, the best-ranked pair first. With
dropout, a hash skips some of the candidate merges, anew for every place of every text,
so a word is cut in ever more ways as the texts grow; each encoding decodes to the same text. Characters that
the vocabulary lacks become bytes.
"""

from __future__ import annotations

import os
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rxaudit.llm.shingles import mix
from rxaudit.session import ship_package

#: No piece joins a letter with the space, or the line end, after it; so these parts of a text are cut independently.
UNIT = re.compile(r" *[^ \n]+|\n| +")
NEVER = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id (a space is a space), the rank at which each is merged, and the ids of the 256 bytes."""

    ids: dict[str, int]
    ranks: dict[str, int]
    bytes_: tuple[int, ...]

    def merges(self) -> tuple[dict[str, int], np.ndarray, np.ndarray, np.ndarray]:
        """Symbols by number, and for each mergeable pair of symbols (sorted, as one key) its rank and its result.

        Symbols are the pieces and, numbered after them, letters that occur only inside pieces.
        """
        size = max(self.ids.values()) + 1
        symbols = self.ids | {c: size + i for i, c in enumerate(sorted(set("".join(self.ranks)) - self.ids.keys()))}
        rows = sorted((symbols[piece[:i]] << 32 | symbols[piece[i:]], rank, symbols[piece])
                      for piece, rank in self.ranks.items() for i in range(1, len(piece))
                      if piece[:i] in symbols and piece[i:] in symbols)
        return symbols, *np.array(rows, np.int64).reshape(-1, 3).T


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece merge model; by default ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR."""
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = range(model.get_piece_size())
    plain = [i for i in size if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    names = {i: model.id_to_piece(i).replace("▁", " ") for i in plain}
    by_byte = {model.id_to_piece(i): i for i in size if model.is_byte(i)}
    order = {score: rank for rank, score in enumerate(sorted({model.get_score(i) for i in plain}, reverse=True))}
    return Vocabulary({name: i for i, name in names.items()}, {names[i]: order[model.get_score(i)] for i in plain},
                      tuple(by_byte[f"<0x{b:02X}>"] for b in range(256)))


def _skips(salt, i, j, dropout: float):
    """Whether the merge that makes letters ``i`` to ``j`` of a unit is skipped: a hash of the three decides."""
    step, turn, scatter = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
    with np.errstate(over="ignore"):
        x = (salt + i.astype(np.uint64) * step + j.astype(np.uint64) * turn) * scatter
        x = (x ^ (x >> np.uint64(31))) * step
    return (x >> np.uint64(40)) < np.uint64(int(dropout * (1 << 24)))


class Encoder:
    """Cuts many units at once: each keeps an agenda of candidate merges, and takes its best one in every step."""

    def __init__(self, vocabulary: Vocabulary, dropout: float = 0.0):
        self.dropout, self.bytes_ = dropout, vocabulary.bytes_
        self.size = max(vocabulary.ids.values()) + 1
        symbols, self.pairs, self.ranks, self.results = vocabulary.merges()
        self.letters = np.full(0x110000, -1, np.int64)
        for letter, number in symbols.items():
            if len(letter) == 1:
                self.letters[ord(letter)] = number

    def _agenda(self, left, right, salt, i, j):
        """The rank and the result of each candidate merge; NEVER where there is none or it is skipped."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = (left >= 0) & (right >= 0) & (self.pairs[at] == key)
        if self.dropout:
            found &= ~_skips(salt, i, j, self.dropout)
        return np.where(found, self.ranks[at] << 32 | i, NEVER), self.results[at]

    def encode(self, units: list[str], salts: np.ndarray | None = None, block: int = 8192) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units in a row, and where each unit begins in them (with the end of the last).

        ``salts`` has a random number for each unit, which decides on the merges that it skips.
        Units are cut in blocks whose arrays fit a processor's cache.
        """
        salts = np.zeros(len(units), np.uint64) if salts is None else salts
        parts = [self._encode(units[i:i + block], salts[i:i + block]) for i in range(0, len(units), block)]
        sizes = [np.diff(begins) for _, begins in parts]
        ids = np.concatenate([np.empty(0, np.int32), *(ids for ids, _ in parts)])
        return ids, np.concatenate([[0], np.cumsum(np.concatenate([np.empty(0, np.int64), *sizes]))]).astype(np.int64)

    def _encode(self, units: list[str], salts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text = "".join(units)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        first = np.cumsum(sizes) - sizes
        unit = np.repeat(np.arange(len(units)), sizes)
        start = np.arange(len(points)) - first[unit]
        symbol, end = self.letters[points], start + 1

        def agenda(p):
            """Of the symbols at ``p`` with the next ones; the last symbol of a unit has none."""
            last = unit[p] != unit[np.minimum(p + 1, len(unit) - 1)]
            q = np.minimum(p + 1, len(unit) - 1)
            rank, result = self._agenda(symbol[p], symbol[q], salts[unit[p]], start[p], end[q])
            return np.where(last | (q == p), NEVER, rank), result

        done = []
        rank, result = agenda(np.arange(len(unit)))
        while len(unit):
            begins = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]])
            count = np.diff(np.r_[begins, len(unit)])
            best = np.minimum.reduceat(rank, begins)
            over = np.repeat(best == NEVER, count)
            if over.any():
                done.append((unit[over], start[over], end[over], symbol[over]))
                unit, start, end, symbol, rank, result = (x[~over] for x in (unit, start, end, symbol, rank, result))
                if not len(unit):
                    break
                best, count = best[best != NEVER], count[best != NEVER]
            at = np.flatnonzero(rank == np.repeat(best, count))
            symbol[at], end[at] = result[at], end[at + 1]
            keep = np.ones(len(unit), bool)
            keep[at + 1] = False
            unit, start, end, symbol, rank, result = (x[keep] for x in (unit, start, end, symbol, rank, result))
            at -= np.arange(len(at))
            near = np.zeros(len(unit), bool)
            near[at] = near[np.maximum(at - 1, 0)] = True
            changed = np.flatnonzero(near)
            rank[changed], result[changed] = agenda(changed)
        return self._ids(text, first, len(units), *(np.concatenate(x) for x in zip(*done))) if done else (
            np.empty(0, np.int32), np.zeros(len(units) + 1, np.int64))

    def _ids(self, text, first, n, unit, start, end, symbol):
        order = np.lexsort((start, unit))
        unit, start, end, symbol = (x[order] for x in (unit, start, end, symbol))
        unknown = np.flatnonzero((symbol < 0) | (symbol >= self.size))
        raw = [text[a:b].encode() for a, b in zip((first[unit[unknown]] + start[unknown]).tolist(),
                                                  (first[unit[unknown]] + end[unknown]).tolist())]
        width = np.ones(len(unit), np.int64)
        width[unknown] = list(map(len, raw))
        ids = np.repeat(symbol, width).astype(np.int32)
        places = np.repeat(np.isin(np.arange(len(unit)), unknown, assume_unique=True), width)
        ids[places] = np.array(self.bytes_, np.int32)[np.frombuffer(b"".join(raw), np.uint8)]
        return ids, np.r_[0, np.cumsum(np.bincount(unit, width, n))].astype(np.int64)


def encode(spark: SparkSession, text: Column | str, vocabulary: Vocabulary, dropout: float = 0.1, seed: int = 1,
           copy: Column | str | None = None) -> Column:
    """The ids of the whole text as ``array<int>``; null for a null text, none for an empty one.

    ``dropout`` is the chance to skip a merge. The seed, the text, the word's place in it
    and ``copy``, a whole number, decide which ones are skipped. So a word is cut anew each
    time it occurs, and equal texts are encoded alike only if their ``copy`` is the same.
    """
    ship_package(spark, "rxaudit")
    shared = spark.sparkContext.broadcast(vocabulary)

    def work(batches):
        encoder = Encoder(shared.value, dropout)
        # Slices keep the ids of only a few texts in memory at once.
        for texts, copies in ((x.slice(i, 1024) for x in batch) for batch in batches for i in range(0, len(batch[0]), 1024)):
            ids, sizes = [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
            units: list[str] = []
            salts, ends = [np.empty(0, np.uint64)], [0]
            for row, (value, number) in enumerate(zip(texts, copies), 1):
                value = value.as_py()
                if value:
                    found = UNIT.findall(" " + value)
                    start = mix(np.array([zlib.crc32(value.encode()), number.as_py() or 0], np.int64).view(np.uint64), seed)
                    units += found
                    salts.append(mix(start[0] ^ (start[1] >> np.uint64(1)) ^ np.arange(len(found), dtype=np.uint64), seed))
                ends.append(len(units))
                if len(units) > 1 << 16 or row == len(texts):
                    cut, begins = encoder.encode(units, np.concatenate(salts))
                    ids.append(cut)
                    sizes.append(np.diff(begins[ends]))
                    units, salts, ends = [], [np.empty(0, np.uint64)], [0]
            offsets = np.cumsum(np.concatenate(sizes)).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)), mask=texts.is_null())

    number = F.lit(0) if copy is None else F.col(copy) if isinstance(copy, str) else copy
    return F.arrow_udf(_typed(work, tuple[pa.Array, ...]), "array<int>")(text, number.cast("long"))


def decode(spark: SparkSession, ids: Column | str, vocabulary: Vocabulary) -> Column:
    """The text that the ids stand for; null for null ids. Ids outside the vocabulary stand for nothing."""
    names = {i: piece.encode() for piece, i in vocabulary.ids.items()} | {i: bytes([b]) for b, i in enumerate(vocabulary.bytes_)}
    shared = spark.sparkContext.broadcast(names)

    def work(batches):
        name = shared.value.get
        for lists in batches:
            offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            yield pa.array([b"".join([name(i, b"") for i in values[a:b].tolist()])[1:].decode(errors="replace")
                            for a, b in zip(offsets, offsets[1:])], pa.string(), mask=lists.is_null().to_numpy(False))

    return F.arrow_udf(_typed(work), "string")(ids)


def _typed(work, batch=pa.Array):
    """Mark a function as one from batches to batches, so that it keeps its state over a task."""
    from collections.abc import Iterator

    work.__annotations__ = {"batches": Iterator[batch], "return": Iterator[pa.Array]}
    return work
