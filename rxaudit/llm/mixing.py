"""Mixing sources to target weights by repeating documents a random number of times.

Each source gets a mean repetition rate that brings its text to its target share. Every
document draws its number of copies from a Poisson distribution with that mean: a hash of
the seed and the document stands for a uniform random number, which the distribution's
cumulative sums turn into a count. So a run gives the same copies again, wherever it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxaudit.llm.linking import stored


def repetition_rates(documents: DataFrame, weights: dict[str | None, float] | None = None, exponent: float = 0.5,
                     source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``(source, rate)``: how often each source's documents are repeated on average.

    Shares are counted in characters. ``weights`` gives the target share of each source,
    and sources it doesn't name get none. Without it, the target of a source is its own
    share raised to ``exponent``, which lifts small sources. The total amount of text
    stays about the same. Documents without a source form a source of their own.
    """
    sizes = documents.groupBy(F.col(source_col).alias("source")).agg(
        F.greatest(F.sum(F.coalesce(F.length(text_col), F.lit(0))), F.lit(1)).alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(exponent))
    else:
        weight = F.lit(0.0)
        for source, share in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(share))).otherwise(weight)
    sizes = stored(sizes.withColumn("weight", weight), "sources")
    total = sizes.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size"))
    return sizes.join(F.broadcast(total)).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def _count_limits(rate):
    """The cumulative Poisson probabilities of 0, 1, 2, ... copies, until nothing noticeable is left."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 12).cast("int")
    start = F.struct(F.exp(-rate).alias("one"), F.exp(-rate).alias("all"), F.array(F.exp(-rate)).alias("limits"))

    def add(so_far, n):
        one = so_far["one"] * rate / n
        return F.struct(one.alias("one"), (so_far["all"] + one).alias("all"),
                        F.concat(so_far["limits"], F.array(so_far["all"] + one)).alias("limits"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda end: end["limits"])


def mixed(documents: DataFrame, weights: dict[str | None, float] | None = None, exponent: float = 0.5, seed: int = 1,
          source_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
          copy_col: str | None = None) -> DataFrame:
    """The documents, each repeated by its count, in a random order over all partitions; columns stay as they are.

    With ``copy_col``, a column of that name numbers the copies of each document from 1.

    High rates are drawn in several equal parts and added up, since the probability of no
    copies would be too small a number for them. The number of copies depends on the
    seed, the id and the text, so rows that repeat both are repeated alike. A null id or
    text is hashed like a value of its own.
    """
    rates = repetition_rates(documents, weights, exponent, source_col, text_col)
    parts = F.greatest(F.ceil(F.col("rate") / 500), F.lit(1)).cast("int")
    limits = stored(rates.select(F.col("source").alias("_mix_source"), parts.alias("_mix_parts"),
                                 _count_limits(F.col("rate") / parts).alias("_mix_limits")), "rates")
    key = F.xxhash64(F.lit(seed), F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.col(text_col))

    def drawn(part):
        uniform = F.shiftrightunsigned(F.xxhash64("_mix_key", part), 11) / F.lit(float(1 << 53))
        return F.size(F.filter("_mix_limits", lambda limit: limit <= uniform))

    copies = F.aggregate(F.sequence(F.lit(1), "_mix_parts"), F.lit(0), lambda so_far, part: so_far + drawn(part))
    repeated = (documents.join(limits, F.col(source_col).eqNullSafe(F.col("_mix_source")))
                .withColumn("_mix_key", key).withColumn("_mix_copies", copies).filter("_mix_copies > 0")
                .withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("_mix_copies")))))
    place = F.xxhash64(F.lit(seed + 1), F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.col("_mix_copy"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = [F.col(c) for c in documents.columns if c != copy_col] + ([F.col("_mix_copy").alias(copy_col)] if copy_col else [])
    return (repeated.withColumn("_mix_place", place).select(*columns, "_mix_place")
            .repartition(parts, "_mix_place").sortWithinPartitions("_mix_place").drop("_mix_place"))
