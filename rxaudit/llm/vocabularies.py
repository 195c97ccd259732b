"""Reading public tokenizer files, and encoding many texts with them inside tasks.

Readers run where the job starts and return plain values, which Spark sends to the
tasks; so executors need no tokenizer files.
"""

from __future__ import annotations

import json
import os

import numpy as np

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = "▁"


def tokenizer_path(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_pieces(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default ``piece_bpe_32k.model``."""
    with open(path or tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        return file.read()


class Pieces:
    """A SentencePiece merge model that keeps every character, be it as bytes."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        if not any(map(self.model.is_byte, ids)):
            raise ValueError("the model has no pieces for bytes, so that places in a text can't be told from its tokens")
        names = [self.model.id_to_piece(i) for i in ids]
        #: What each id adds to a text in which spaces are written as ``SPACE``.
        self.bytes_ = [bytes([int(name[1:-1], 16)]) if self.model.is_byte(i) else name.encode() for i, name in enumerate(names)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def read_byte_ranks(path: str | None = None) -> dict[bytes, int]:
    """The bytes of each id of a byte-level merge vocabulary (tokenizers' JSON); by default ``byte_bpe_50k.json``.

    Its merges must make the ids in order, so that an id is also the rank of its merge.
    """
    with open(path or tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        content = json.load(file)
    added = {token["content"] for token in content["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    vocabulary = content["model"]["vocab"]
    merged = [vocabulary["".join(merge if isinstance(merge, list) else merge.split(" "))] for merge in content["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the merges of the vocabulary don't follow the order of its ids")
    return {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in added}


class ByteLevel:
    """A byte-level merge vocabulary; strings of special tokens are plain text."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self.model = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes_ = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.model.encode_ordinary(text) for text in texts]


class Joined:
    """The bytes that ids stand for, as arrays: many ids are turned into their bytes at once."""

    def __init__(self, bytes_: list[bytes]):
        self.sizes = np.array([len(b) for b in bytes_], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.all = np.frombuffer(b"".join(bytes_), np.uint8)

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        return self.all[np.repeat(self.starts[ids] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
