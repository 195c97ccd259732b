"""Near duplicates and shared passages against brute force, on texts made up for the tests."""

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each
from rxaudit.llm.linking import components, near_keys, stored, stored_in_parts
from rxaudit.llm.near_duplicates import similar_documents, token_rarity
from rxaudit.llm.repeated_passages import Cutter, bands_for, equal_words, repeated_passages
from rxaudit.llm.shingles import mix, shingle_hashes, word_hashes

SCHEMA = "doc_id long, text string, component_id string, n_shingles string"


def words(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    rows = []
    for group in range(12):
        base = words(rng, rng.choice([3, 40, 120]))
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "edited"
            rows.append((len(rows), " ".join(copy)))
    rows += [(90, None), (91, ""), (92, " \n\t "), (93, "One two"), (94, "one\nTWO"), (95, "x " * 60000),
             (95, "x " * 60000), (None, rows[0][1])]
    return [(i, t, "clash", None) for i, t in rows]


def brute(rows, percent=75):
    sets = []
    for doc_id, text, *_ in rows:
        found = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append((doc_id, {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()))
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            one, other = sets[a][1], sets[b][1]
            if one and 100 * len(one & other) >= percent * len(one | other):
                group = [group[b] if g == group[a] else g for g in group]
    first = {g: min((s[0] for s, h in zip(sets, group) if h == g and s[0] is not None), default=None) for g in group}
    return sorted(((s[0], len(s[1]), first[g] if s[1] else s[0]) for s, g in zip(sets, group)), key=repr)


def test_groups_equal_brute_force(spark, texts):
    got = similar_documents(spark.createDataFrame(texts, SCHEMA))
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect()), key=repr) == brute(texts)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert similar_documents(empty).count() == 0
    assert repeated_passages(empty).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 160)] + [(7, 7), (500, 501)]
    found = {r.item: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 160)} | {500: 500, 501: 500}


def test_shared_passages_are_found_wherever_they_stand(spark):
    rng = random.Random(9)
    passage = words(rng, 52)
    rows = []
    for i in range(12):
        text = [f"own{i}_{k}" for k in range(rng.randrange(5, 150))]
        at = rng.randrange(len(text))
        rows.append((i, " ".join(text[:at] + (passage if i % 2 else []) + text[at:])))
    rows += [(50, None), (51, ""), (None, " ".join(passage)), (52, " ".join(passage[:20])), (53, "same " * 300)]
    got = repeated_passages(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)).collect()
    assert {r.doc_id for r in got} == {1, 3, 5, 7, 9, 11}
    assert all(r.kept_in == 1 and r.removed == (r.doc_id != 1) for r in got)
    for r in got:
        assert rows[r.doc_id][1].split()[r.first_word:r.last_word + 1] == passage


def test_shared_passages_end_where_the_texts_differ(spark):
    """Texts made up for the test: passages with a changed word, too short ones, copies, and repeated ids."""
    rng = random.Random(3)
    long, short, whole = words(rng, 90), words(rng, 45), words(rng, 70)
    changed = long[:40] + ["changed"] + long[41:]
    own = [[f"own{i}_{k}" for k in range(60)] for i in range(8)]
    texts = [own[0] + long + own[0], own[1][:7] + changed, short + own[2], own[3] + short, whole, whole, whole, own[7] + whole[5:65]]
    # The first document with a part of this passage has too little of it, two others have all.
    part = words(rng, 60)
    texts += [["before"] * 9 + part[10:50], part + own[2][::-1], own[3][::-1] + part]
    rows = [(i, " ".join(t), "", "") for i, t in enumerate(texts)]
    got = repeated_passages(spark.createDataFrame(rows + rows[:2], SCHEMA))
    got = got.collect()
    assert sorted((r.doc_id, r.first_word, r.last_word, r.kept_in) for r in got if r.removed and r.doc_id < 8) == [
        (1, 7, 96, 0), (5, 0, 69, 4), (6, 0, 69, 4), (7, 60, 119, 4)]
    assert {r.doc_id for r in got if not r.removed} >= {0, 4}
    assert 10 in {r.doc_id for r in got if r.removed}


def test_equal_words_pass_over_single_changes():
    text = np.arange(40)
    other = text.copy()
    other[[10, 20, 22]] = -1
    assert equal_words(text, other, 5) == 20
    assert equal_words(text, text[:7], 5) == 7
    assert equal_words(text, text + 1, 5) == 0


def test_more_recall_needs_more_bands():
    assert [bands_for(75, r) for r in (0.7, 0.98, 0.999)] == [1, 3, 5]


def test_word_hashes_follow_ascii_spaces_and_case():
    assert np.array_equal(word_hashes("Ab c  D\x0bé".encode()), word_hashes("ab c d é".encode()))
    assert len(word_hashes(b"a" * 3_000_000 + b" b")) == 2


def test_filter_keeps_all_wanted_keys_and_few_others(spark):
    rows = spark.range(20000).select("id", F.xxhash64("id").alias("key"))
    wanted = rows.filter("id % 50 = 0").select("key")
    kept = {r.id for r in near_keys(rows, wanted, "key").collect()}
    assert kept >= set(range(0, 20000, 50)) and len(kept) < 420
    assert near_keys(rows, wanted.limit(0), "key").isEmpty()


def test_pipeline_keeps_the_other_text_of_an_id(spark, tmp_path):
    """Texts made up for the test: document 5 has a copy of document 1 and a text of its own, twice."""
    rng = random.Random(8)
    shared, own = " ".join(words(rng, 60)), " ".join(words(rng, 60))
    rows = [(1, shared), (5, shared + " more"), (5, own), (5, own), (6, None), (None, shared), (7, "")]
    kept = keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(1, shared), (5, own), (6, None), (None, shared), (7, "")], key=repr)


def shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {path for path in manager.getAllFiles().mkString("|").split("|") if "shuffle_" in path}


def leaves_shuffle_files(spark, before):
    """Whether files other than those of ``before`` stay; Spark deletes them in the background."""
    end = time.monotonic() + 10
    while shuffle_files(spark) - before:
        if time.monotonic() > end:
            return True
        time.sleep(0.05)
    return False


def test_stored_rows_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    counts = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count(), "counts")
    assert not shuffle_files(spark) - before
    assert counts.count() == 7


def test_each_stored_part_starts_without_the_shuffle_files_of_the_last(spark):
    before = shuffle_files(spark)

    def parts():
        for part in range(3):
            assert not leaves_shuffle_files(spark, before)
            yield spark.range(1000).filter(F.col("id") % 3 == part).groupBy((F.col("id") % 21).alias("key")).count()

    counts = stored_in_parts(parts(), "counts")
    assert not leaves_shuffle_files(spark, before)
    assert sorted(row["key"] for row in counts.collect()) == list(range(21))


def test_counting_tokens_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    texts = spark.createDataFrame([(b"one two three",), (b"one two three",)], "text binary")
    assert token_rarity(texts, 5).max() == 1
    assert not leaves_shuffle_files(spark, before)


def test_paragraphs_cut_together_are_those_of_each_text():
    rng = random.Random(8)
    # Made up for the test: texts of few different words, so that many shingles repeat.
    texts = [" ".join(rng.choice("abcdef"[:kinds]) for _ in range(n)).encode() for kinds in (1, 2, 6) for n in (0, 3, 29, 30, 31, 45, 200)]
    texts.insert(3, None)
    cutter = Cutter(50, 5)
    (found,) = cutter.cut(pa.array(texts, pa.binary()))
    expected = []
    for row, text in enumerate(texts):
        hashes = shingle_hashes(word_hashes(text), 5)
        if len(hashes) >= cutter.shingles:
            width = min(cutter.window, len(hashes))
            starts = {i + int(hashes[i:i + width].argmin()) for i in range(len(hashes) - width + 1)}
            expected += [(row, at, set(hashes[at:at + cutter.shingles].tolist())) for at in sorted(starts) if at <= len(hashes) - cutter.shingles]
    sets = [shingles for _, _, shingles in expected]
    assert list(zip(found.row.tolist(), found.starts.tolist())) == [(row, at) for row, at, _ in expected]
    assert found.sizes().tolist() == [len(x) for x in sets]
    assert found.lowest(3).tolist() == [int(mix(mix(np.array(list(x), np.uint64), 3).min(keepdims=True), 3)[0]) for x in sets]
    assert len(set(found.names.tolist())) == len({frozenset(x) for x in sets})
