"""Linking quoted passages to the messages they come from, to rebuild who answered whom.

Replies quote earlier messages with one ``>`` for each level. A run of lines of one
level is a passage. Passages and messages are compared by a hash of their letters and
digits, so that new line breaks, spaces and punctuation don't matter. A passage that is
no whole message is looked up by its paragraphs, lines and sentences. The least deeply
quoted passage with a known source names the message that is answered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxaudit.llm.linking import stored

_START, _LEVEL = "\x1e", "\x1f"


def _level(line):
    """How many marks a line starts with."""
    return F.length(F.translate(F.regexp_extract(line, r"^(\s*(?:>\s*)*)", 1), " \t\r\f\x0b", ""))


def passages(text) -> F.Column:
    """An array of ``(level, text)``: the runs of lines of one quote level, in order, without their marks."""
    lines = F.split(F.translate(text, _START + _LEVEL, ""), "\n")
    levels = F.transform(lines, lambda line: F.struct(
        _level(line).alias("level"), F.regexp_replace(line, r"^\s*(?:>\s?)+", "").alias("line")))

    def marked(one, i):
        new = (i == 0) | (one["level"] != F.get(levels, i - 1)["level"])
        return F.concat(F.when(new, F.concat(F.lit(_START), one["level"].cast("string"), F.lit(_LEVEL))).otherwise(""),
                        one["line"])

    runs = F.split(F.array_join(F.transform(levels, marked), "\n"), _START)
    runs = F.transform(F.filter(runs, lambda run: run != ""), lambda run: F.struct(
        F.substring_index(run, _LEVEL, 1).cast("int").alias("level"),
        F.btrim(F.substring_index(run, _LEVEL, -1), F.lit(" \t\r\n")).alias("text")))
    return F.filter(runs, lambda run: run["text"] != "")


def _hash(text):
    """A hash that ignores case, spaces and punctuation; null where no letter or digit is left."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", "")
    return F.when(plain != "", F.xxhash64(plain))


def _pieces(text):
    """The paragraphs, lines and sentences of a text."""
    ends = r"\n(?:[ \t\r]*+\n)++"
    return F.array_distinct(F.concat(F.split(text, ends), F.split(text, "\n"), F.split(text, rf"(?<=[.!?])\s++|{ends}")))


def _partly_quoted(rows: DataFrame, unknown: DataFrame) -> DataFrame:
    """``(_key, place, part_of)``: the earliest message with the longest piece found of each unknown passage."""
    wanted = (unknown.select("_key", "in_group", "at", "place", F.explode(_pieces(F.col("unknown"))).alias("piece"))
              .select("_key", "in_group", "at", "place", F.length("piece").alias("letters"), _hash(F.col("piece")).alias("hash"))
              .filter("hash is not null"))
    wanted = stored(wanted, "wanted")
    own = F.explode(F.filter("parts", lambda part: part["level"] == 0)).alias("part")
    pieces = (rows.select("in_group", "at", own).select("in_group", "at", F.explode(_pieces(F.col("part.text"))).alias("piece"))
              .select("in_group", "at", _hash(F.col("piece")).alias("hash"))
              .join(wanted.select("in_group", "hash").distinct(), ["in_group", "hash"], "left_semi")
              .groupBy("in_group", "hash").agg(F.min("at").alias("source")))
    return (wanted.join(pieces, ["in_group", "hash"]).filter("source < at").groupBy("_key", "place")
            .agg(F.min(F.struct((-F.col("letters")).alias("letters"), "source"))["source"].alias("part_of")))


def reply_threads(messages: DataFrame, group_col: str = "conv_id", order_col: str = "turn",
                  text_col: str = "text") -> DataFrame:
    """The messages without quotations, linked to what they answer and sorted for reading.

    Messages of one ``group_col`` can quote each other, those that are earlier by
    ``order_col``. Added columns: ``reply_to`` (the order of the message answered, null for
    none), ``thread`` (that of the message the exchange began with), ``depth`` (answers in
    between), and ``quotes``, an array of (level, source), with a null source for unknown
    passages. Passages can be whole messages or parts of them; the longest part decides. ``text_col`` keeps only the message's own words, null if it was null. Where
    several messages match a passage, the earliest counts. Rows with a null group or order
    stay by themselves, and rows that repeat both and the text are linked alike. The result is sorted
    by group, thread and order, so a message comes after the one it answers.
    """
    key = F.xxhash64(group_col, order_col, text_col)
    rows = messages.select(key.alias("_key"), F.col(group_col).alias("in_group"), F.col(order_col).alias("at"),
                           passages(F.col(text_col)).alias("parts"))
    own = F.filter("parts", lambda part: part["level"] == 0)
    whole = F.array_join(F.transform(own, lambda part: part["text"]), "\n")
    rows = stored(rows.withColumn("whole", whole), "messages")

    sources = (rows.select("in_group", "at", F.explode(F.array_distinct(F.concat(
        F.array(_hash(F.col("whole"))), F.transform(own, lambda part: _hash(part["text"]))))).alias("hash"))
        .filter("hash is not null").groupBy("in_group", "hash").agg(F.min("at").alias("source")))
    quoted = (rows.select("_key", "in_group", "at", F.posexplode("parts").alias("place", "part"))
              .filter("part.level > 0").withColumn("hash", _hash(F.col("part.text"))))
    found = quoted.join(sources, ["in_group", "hash"], "left").withColumn("source", F.expr("if(source < at, source, null)"))
    found = stored(found.distinct().select("_key", "in_group", "at", "place", "part.level", "source",
                                           F.when(F.col("source").isNull(), F.col("part.text")).alias("unknown")), "found")
    found = (found.join(_partly_quoted(rows, found.filter("unknown is not null")), ["_key", "place"], "left")
             .withColumn("source", F.coalesce("source", "part_of")))
    links = (found.groupBy("_key").agg(
        F.min(F.when(F.col("source").isNotNull(), F.struct("level", "place", "source"))).alias("nearest"),
        F.array_sort(F.collect_list(F.struct("place", "level", "source"))).alias("quotes")))
    links = stored(links.select("_key", F.col("nearest.source").alias("reply_to"), F.transform(
        "quotes", lambda q: F.struct(q["level"].alias("level"), q["source"].alias("source"))).alias("quotes")), "links")

    thread = _beginnings(rows.join(links, "_key").groupBy("in_group", "at").agg(F.min("reply_to").alias("up"))
                         .filter("up is not null"))
    result = (messages.withColumn("_key", key)
              .join(rows.select("_key", F.col("whole").alias("_own")).dropDuplicates(["_key"]), "_key")
              .join(links, "_key", "left")
              .join(thread, (F.col(group_col) == F.col("_group")) & (F.col(order_col) == F.col("_at")), "left"))
    names = [c for c in messages.columns if c not in ("reply_to", "thread", "depth", "quotes")]
    columns = [F.col("_own").alias(c) if c == text_col else messages[c] for c in names]
    return (result.select(*columns, links["reply_to"], F.coalesce("_first", order_col).alias("thread"),
                          F.coalesce("_depth", F.lit(0)).alias("depth"), links["quotes"])
            .orderBy(group_col, "thread", order_col))


def _beginnings(steps: DataFrame) -> DataFrame:
    """For each message that answers one: the first of its chain, and how far away that is.

    Every pass doubles the length of the steps, so long exchanges need few passes.
    """
    steps = stored(steps.withColumn("depth", F.lit(1)), "steps")
    while True:
        further = steps.select("in_group", F.col("at").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        longer = stored(steps.join(further, ["in_group", "up"], "left"), "steps")
        if longer.filter("next is not null").isEmpty():
            return longer.select(F.col("in_group").alias("_group"), F.col("at").alias("_at"), F.col("up").alias("_first"),
                                 F.col("depth").alias("_depth"))
        steps = longer.select("in_group", "at", F.coalesce("next", "up").alias("up"),
                              (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
