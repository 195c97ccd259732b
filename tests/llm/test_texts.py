"""Classifiers, templates, mixing, replies and subwords on rows made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from rxaudit.llm.line_templates import without_boilerplate
from rxaudit.llm.mixing import mixed
from rxaudit.llm.quality import fit_quality, quality
from rxaudit.llm.quotations import reply_threads
from rxaudit.llm.subwords import UNIT, Encoder, decode, encode, read_vocabulary
from rxaudit.llm.toxicity import fit_toxicity, maximal_runs, toxicity

SCHEMA = "doc_id long, text string, source string, label string, rate double"


def documents(spark, rows):
    return spark.createDataFrame([(*r, "clash", 0.5) for r in rows], SCHEMA)


def plain(rng, n=60):
    return " ".join(rng.choice("the of river stone house tree walks under light and never old".split()) for _ in range(n))


def test_maximal_runs():
    import numpy as np

    found = maximal_runs(np.array([4.0, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5]))
    assert [(a, b, s) for a, b, s in found] == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def test_toxic_words_are_learned_and_located(spark):
    rng = random.Random(1)
    rows = [(i, plain(rng) + (" you grubbish snarf " if i % 4 == 0 else " ") + plain(rng), "s") for i in range(300)]
    rows += [(900, None, None), (901, "", "s"), (None, "grubbish snarf", "s"), (902, "stone " * 50000, "s"), (0, rows[0][1], "s")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    docs = documents(spark, rows)
    model = fit_toxicity(docs, labels)
    got = {r.doc_id: r.t for r in docs.select("doc_id", toxicity(model, "text").alias("t")).collect()}
    assert all((got[i].score >= 0.5) == (i % 4 == 0) for i in range(300))
    first = got[200].passages[0]
    assert "grubbish snarf" in rows[200][1][first.start:first.end]
    assert got[None].score > 0.5 > max(got[i].score for i in (900, 901, 902))
    nothing = fit_toxicity(docs, labels.limit(0))
    assert docs.select(toxicity(nothing, "text")["score"].alias("s")).filter("s > 0").count() == 0


def test_quality_from_good_examples_only(spark):
    rng = random.Random(2)
    rows = [(i, plain(rng) if i % 3 else "$$ ## " * 40, "s") for i in range(600)] + [(900, None, "s"), (901, "", "s")]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    docs = documents(spark, rows)
    model = fit_quality(docs, labels)
    got = {r.doc_id: r.q for r in docs.select("doc_id", quality(model, "text").alias("q")).collect()}
    assert all((got[i] >= 0.3) == (i % 3 > 0) for i in range(600))
    assert all(0 <= q <= 1 for q in got.values())
    assert 0 < docs.select(quality(fit_quality(docs, labels.limit(0)), "text").alias("q")).first().q < 1


def test_boilerplate_goes_and_copies_stay(spark):
    rng = random.Random(3)
    notice = "Printed on page {} of the big book by nobody"
    rows = [(i, "\n".join([plain(rng), notice.format(i), "", plain(rng)]), "s") for i in range(12)]
    copied = "\n".join(plain(rng) for _ in range(4))
    rows += [(20 + i, copied, "s") for i in range(9)] + [(40, None, "s"), (41, "", None), (None, "a\nb", "s")]
    docs = documents(spark, rows)
    got = without_boilerplate(docs)
    assert got.columns == docs.columns and without_boilerplate(docs.limit(0)).count() == 0
    texts = {r.doc_id: r.text for r in got.collect()}
    for doc_id, text, _ in rows:
        want = "\n".join(x for x in text.split("\n") if "Printed" not in x) if text and doc_id is not None and doc_id < 12 else text
        assert texts[doc_id] == want


def test_shared_blocks_go_however_often_one_document_repeats_them(spark):
    rng = random.Random(4)
    block = ["All rights are kept by nobody", "", "Ask before you copy this", "", "Thank you for your visit"]
    rows = [(i, "\n".join([plain(rng, 90), *block, plain(rng, 90)]), "s") for i in range(8)]
    rows.append((8, "\n".join([plain(rng, 6000), *block * 60]), "s"))
    # Near copies made up for the test: one word of each differs, and none may lose its text.
    copied = [plain(rng, 40) for _ in range(6)]
    rows += [(20 + i, "\n".join([*copied[:5], copied[5] + f" end{'abcdefghij'[i]}"]), "s") for i in range(10)]
    texts = {r.doc_id: r.text for r in without_boilerplate(documents(spark, rows)).collect()}
    for doc_id, text, _ in rows:
        assert texts[doc_id] == "\n".join(x for x in text.split("\n") if not x or x not in block)


def test_short_lines_with_fields_follow_their_own_templates(spark):
    rng = random.Random(6)
    names = "ada bob cleo dan eve fay gus hal".split()
    rows = []
    for i, name in enumerate(names):
        lines = [f"Page {i} of 17", f"Posted on 2024-01-0{i + 1}", f"Page {i}", "Click here to subscribe now", "Click here to read more",
                 f"Written by our dear guest {name} today", f"Written by our dear friend {name} yesterday"]
        own = [plain(rng, 90), f"{i} 12 7", f"Click here to {name} {name}"]
        rows.append((i, "\n".join(own[:1] + lines + own[1:]), "\n".join(own)))
    texts = {r.doc_id: r.text for r in without_boilerplate(documents(spark, [(i, text, "s") for i, text, _ in rows])).collect()}
    assert texts == {i: own for i, _, own in rows}


def test_mixing_reaches_target_shares(spark):
    rows = [(i, "x" * 50, "big" if i % 10 else "small") for i in range(6000)] + [(None, None, None), (7000, "", None)]
    docs = documents(spark, rows)
    got = mixed(docs, {"big": 1, "small": 1})
    assert got.columns == docs.columns
    counts = {r.source: r["count"] for r in got.groupBy("source").count().collect()}
    assert abs(counts["small"] / counts["big"] - 1) < 0.1 and None not in counts
    repeated = got.filter("source = 'small'").groupBy("doc_id").count().groupBy("count").count().collect()
    seen = {r[0]: r[1] for r in repeated}
    assert abs(seen[5] / 600 - 0.1755) < 0.05
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, mixed(docs, {"big": 1, "small": 1}).collect()), key=repr)
    assert mixed(docs.limit(0)).count() == 0


def test_rare_sources_reach_high_targets(spark):
    docs = documents(spark, [(i, "x" * (10 if i < 20 else 20000), "rare" if i < 20 else "big") for i in range(40)])
    counts = {r.source: r["count"] for r in mixed(docs, {"rare": 1, "big": 1}).groupBy("source").count().collect()}
    assert abs(counts["rare"] / 20 / 1000.5 - 1) < 0.05


def test_replies_are_linked_and_freed_of_quotes(spark):
    # Chat turns made up for the test.
    rows = [(1, 0, "Where is the key?\nI need it."), (1, 1, "On the shelf.\n> where is the key? I\n> need it."),
            (1, 2, "> > Where is the key?\n> > I need it.\n> On the shelf.\nThanks!"), (1, 3, "> never said\nNew topic"),
            (2, 0, "On the shelf."), (2, 1, None), (None, 5, "> On the shelf.\nhm"), (2, 2, ""), (2, 0, "On the shelf.")]
    got = reply_threads(spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, text string, depth string"))
    found = [(r.conv_id, r.turn, r.text, r.reply_to, r.thread, r.depth) for r in got.filter("conv_id = 1").collect()]
    assert found == [(1, 0, "Where is the key?\nI need it.", None, 0, 0), (1, 1, "On the shelf.", 0, 0, 1),
                     (1, 2, "Thanks!", 1, 0, 2), (1, 3, "New topic", None, 3, 0)]
    assert got.count() == len(rows)


def test_quoted_parts_of_messages_are_linked(spark):
    # Chat turns made up for the test.
    rows = [(1, 0, "The train is late. We wait at the old bridge.\nBring a coat.\n\nThe dog comes too."), (1, 1, "Fine."),
            (1, 2, "> We wait at the\n> old bridge.\nWhich one?"), (1, 3, "> The dog comes too.\nGood."),
            (1, 4, "> The train is late. We wait at the old bridge.\n> Bring a coat.\n\n> The dog comes too.\nYes."),
            (1, 5, "> Nobody wrote this.\nOh.")]
    got = reply_threads(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()
    assert {r.turn: r.reply_to for r in got} == {0: None, 1: None, 2: 0, 3: 0, 4: 0, 5: None}
    assert [q.source for r in got if r.turn == 4 for q in r.quotes] == [0, 0]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def test_subwords_equal_the_library_without_dropout(vocabulary):
    import os

    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoder = Encoder(vocabulary)
    for text in ("Hello world", "  two  spaces\n\nand\ttabs ", "ñandú 日本 🎉", "a" * 300, "internationalisation of words"):
        assert encoder.encode(UNIT.findall(" " + text))[0].tolist() == library.encode(text)


def test_subwords_decode_to_the_same_text(spark, vocabulary):
    rows = [(0, "Some words vary"), (1, ""), (2, None), (3, "▁ odd \u0000 \n"), (4, "long " * 50000), (5, "x" * 5000)]
    docs = documents(spark, [(*r, "s") for r in rows])
    cuts = set()
    for seed in range(8):
        ids = docs.select("doc_id", "text", encode(spark, "text", vocabulary, 0.3, seed).alias("ids"))
        assert ids.filter(~decode(spark, "ids", vocabulary).eqNullSafe(F.col("text"))).count() == 0
        cuts.add(tuple(ids.filter("doc_id = 0").first().ids))
    assert len(cuts) > 1


def test_a_word_is_cut_anew_wherever_it_occurs(spark, vocabulary):
    docs = documents(spark, [(i, "internationalisation\n" * 200, "s") for i in range(2)])
    rows = docs.select(encode(spark, "text", vocabulary, 0.3, copy="doc_id").alias("ids")).collect()
    line_end = vocabulary.ids.get("\n", vocabulary.bytes_[10])
    cuts = {tuple(x.split(f" {line_end} ")) for x in (" ".join(map(str, r.ids)) for r in rows)}
    assert len(cuts) == 2 and all(len(set(cut)) > 20 for cut in cuts)
    copies = mixed(docs, {"s": 1}, copy_col="copy")
    assert copies.columns == [*docs.columns, "copy"] and copies.groupBy("doc_id", "copy").count().filter("count > 1").isEmpty()
