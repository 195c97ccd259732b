"""Hashing the words and word shingles of a text inside tasks.

Words are runs of characters other than ASCII white space, with A-Z lower-cased;
other letters keep their case. Texts are handled as UTF-8 bytes, whose ``lower``
follows exactly this rule.
"""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_PIECE = 1 << 20


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; each seed gives another pseudo-random permutation."""
    with np.errstate(over="ignore"):
        x = values + np.uint64(seed + 1) * _STEP
        x = (x ^ (x >> np.uint64(30))) * _MIX_A
        x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


#: A number for each byte, which bytes are white space, and the powers of _MIX_A and of its inverse modulo 2**64.
_BYTES = mix(np.arange(256, dtype=np.uint64))
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_POWERS, _INVERSE = (np.multiply.accumulate(np.full(_PIECE, factor, np.uint64))
                     for factor in (_MIX_A, np.uint64(pow(int(_MIX_A), -1, 1 << 64))))


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and end, in bytes."""
    space = np.ones(len(text) + 2, bool)
    space[1:-1] = _SPACE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[0::2], edges[1::2]


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text, in order; none for a null text."""
    if not text:
        return np.empty(0, np.uint64)
    starts, ends = word_spans(text)
    letters = _BYTES[np.frombuffer(text.lower(), np.uint8)]
    out = np.empty(len(starts), np.uint64)
    sums = np.zeros(min(len(text), _PIECE) + 1, np.uint64)
    first = 0
    while first < len(starts):
        # Words that start and end within one piece of the text; a longer word is summed up by itself.
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, at + _PIECE, "right")))
        size = int(ends[last - 1] - at)
        if size <= _PIECE:
            np.cumsum(letters[at:at + size] * _POWERS[:size], out=sums[1:size + 1])
            here = starts[first:last] - at
            out[first:last] = (sums[ends[first:last] - at] - sums[here]) * _INVERSE[here]
        else:
            parts = [letters[i:min(i + _PIECE, ends[first])] for i in range(at, ends[first], _PIECE)]
            out[first] = mix(np.array([(p * _POWERS[:len(p)]).sum() for p in parts]) * _POWERS[:len(parts)]).sum()
        first = last
    return mix(out)


def shingle_hashes(words: np.ndarray, width: int = 5) -> np.ndarray:
    """The hash of every run of ``width`` words, in order; a shorter text is one run."""
    n = len(words)
    if not n:
        return words
    span = min(width, n)
    count = n - span + 1
    with np.errstate(over="ignore"):
        out = words[:count] + np.uint64(span)
        for i in range(1, span):
            out = out * _STEP + words[i:i + count]
    return mix(out)
