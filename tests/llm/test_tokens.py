"""Token counts and alignments against the tokenizer libraries, on rows made up for the tests."""

import hashlib
import random
from collections import Counter

import pytest

from rxaudit.llm.token_alignment import align_tokens
from rxaudit.llm.token_counts import token_counts
from rxaudit.llm.vocabularies import ByteLevel, Joined, Pieces, read_byte_ranks, read_pieces, tokenizer_path

SCHEMA = "doc_id long, text string, n_tokens string"


def odd_texts(rng, n=40):
    """Words, markup, runs of one letter or sign, and letters of many scripts."""
    words = "the river-stone <s> </s> <|endoftext|> don't 1234567 été 東京都 🙂🙂 \n \t ▁ x\u0000y <0x41> a b   c  ====== aaaaaaaaa".split(" ")
    return [" ".join(rng.choice(words) for _ in range(rng.randrange(120))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return [*odd_texts(rng), None, "", " ", "a" * 5000, "ab" * 3000 + "=" * 4000, "東" * 3000, "".join(odd_texts(rng, 30)), "x", "x"]


def test_byte_level_vocabulary_equals_its_library(texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    own = ByteLevel(read_byte_ranks())
    joined = Joined(own.bytes_)
    for text in filter(None, texts):
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode([text]) == [ids]
        assert joined(ids).tobytes() == text.encode()


@pytest.mark.parametrize("chunk, overlap", [(1 << 15, 256), (200, 40), (60, 4)])
def test_token_counts_equal_the_library(spark, texts, chunk, overlap):
    rows = [(i if i else None, text, "clash") for i, text in enumerate(texts)] + [(3, texts[3], "clash")]
    got = token_counts(spark.createDataFrame(rows, SCHEMA), chunk=chunk, overlap=overlap, limit=100).collect()
    pieces = Pieces(read_pieces())
    expected = []
    for i, text, _ in rows:
        n = len(pieces.encode([text or ""])[0])
        expected.append((i, len((text or "").encode()), n, n > 100))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_token_counts_of_no_rows(spark):
    assert token_counts(spark.createDataFrame([], SCHEMA)).count() == 0


def grouped(model, bytes_b, text):
    """The groups of ids of one text, found token by token."""
    a, b = model[0].encode([" " + text])[0], model[1].encode([text])[0]
    whole = (" " + text).encode()
    if not text or b"".join(bytes_b[i] for i in b) != whole:
        return 0, 0, []
    groups, left, right = [], list(a), list(b)
    while left:
        group, sizes = ([], []), [0, 0]
        while not group[0] or sizes[0] != sizes[1]:
            side = int(sizes[1] < sizes[0])
            group[side].append((left, right)[side].pop(0))
            sizes[side] += len((model[0].bytes_, bytes_b)[side][group[side][-1]])
        groups.append(group)
    return len(a), len(b), groups


@pytest.mark.parametrize("frequent", [1 << 18, 50, 1])
def test_alignment_equals_brute_force(spark, texts, frequent):
    rows = [(i if i else None, text, "clash") for i, text in enumerate(texts)] + [(3, texts[3], "clash")]
    model = ByteLevel(read_byte_ranks()), Pieces(read_pieces())
    bytes_b = [b.replace("▁".encode(), b" ") for b in model[1].bytes_]
    found = [grouped(model, bytes_b, text or "") for _, text, _ in rows]
    counts = Counter((a[-1], b[-1]) for _, _, groups in found for a, b in groups)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    expected = []
    for (i, _, _), (n_a, n_b, groups) in zip(rows, found):
        links = [(a[-1], b[-1]) for a, b in groups]
        named = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        expected.append((i, n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links),
                         sum(counts[x] for x in links), hashlib.sha256(named.encode()).hexdigest() if named else ""))
    got, pairs = align_tokens(spark.createDataFrame(rows, SCHEMA), frequent=frequent)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert {(a, b): n for a, b, n in pairs.collect()} == counts


def test_alignment_of_no_texts(spark):
    for rows in ([], [(1, None, ""), (2, "", "")]):
        documents, pairs = align_tokens(spark.createDataFrame(rows, SCHEMA))
        assert documents.count() == len(rows) and pairs.count() == 0
