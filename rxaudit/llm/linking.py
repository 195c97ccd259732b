"""Connected groups of similar items, found without emitting all pairs of a group.

:func:`components` labels the connected parts of an edge list.
:func:`link_buckets` takes items dealt into buckets (items that could be similar
share a bucket) and a test for pairs. In every bucket a few items, the hubs, are
compared with the others; items that are connected already need no comparison
with each other. Hubs that were compared leave their bucket, and more hubs follow
until no bucket holds two unconnected items. So every link is found, and a bucket
of thousands of copies costs one comparison for each copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxaudit.session import new_work_dir

FILTER_BITS = 26
CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, path: str) -> None:
    """Write ``df`` and have Spark delete the shuffle files of this write at its end.

    Otherwise they stay until the driver happens to collect garbage, and many steps'
    files fill the disks at once. Each write plans its own shuffles, so none is needed again.
    """
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP_KEY)
    conf.set(CLEANUP_KEY, "true")
    try:
        df.write.mode("append").parquet(path)
    finally:
        conf.set(CLEANUP_KEY, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: a short lineage and known sizes."""
    path = new_work_dir(df.sparkSession, name)
    _write(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_in_parts(parts: Iterable[DataFrame], name: str) -> DataFrame:
    """All rows of ``parts`` as one stored table, written part by part: only one part's shuffle files fill the disks at once."""
    path = None
    for part in parts:
        path = path or new_work_dir(part.sparkSession, name)
        _write(part, path)
    return part.sparkSession.read.schema(part.schema).parquet(path)


def stored_for[T](df: DataFrame, name: str, use: Callable[[DataFrame], T]) -> T:
    """``use(df)`` with ``df`` in the shared folder only meanwhile; the tables ``use`` returns must be stored themselves."""
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, name)
    _write(df, path)
    result = use(spark.read.schema(df.schema).parquet(path))
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return result


def near_keys(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without nearly all of those whose ``key``, a 64-bit hash, isn't in ``wanted``.

    This spares a following join on the key the shuffle of rows it would drop. Every wanted
    key sets one of 2**FILTER_BITS bits, and only the bits are broadcast: 64 in a row, so a
    million rows at most. With more than about a tenth as many wanted keys as bits, more
    other rows pass, but a row with a wanted key always does.
    """
    def place(column: str) -> tuple:
        slot = F.col(column).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
        return F.shiftright(slot, 6), F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))

    word, bit = place(key)
    bits = wanted.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    return rows.join(F.broadcast(bits), (word == F.col("word")) & (F.col("bits").bitwiseAND(bit) != 0), "left_semi")


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``(item, component)`` for every item of the edges ``(a, b)``; the component is its smallest item.

    Each step links the larger neighbours of an item to its smallest one, then the
    smaller neighbours, until only stars around the smallest items are left. No
    neighbour list is gathered, so an item may have any number of links.
    """
    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    before = _digest(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = F.least(F.min("b").over(Window.partitionBy("a")), F.col("a"))
        large = both.withColumn("low", low).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = F.min("b").over(Window.partitionBy("a"))
        small = large.filter("a <> b").distinct().withColumn("low", low)
        small = small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                               F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = stored(small.select("e.a", "e.b").filter("a <> b").distinct(), "edges")
        after = _digest(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("item"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("item"), F.col("b").alias("component")).union(roots)


def link_buckets(entries: DataFrame, comparable: Callable, verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(item, component)`` of all items with a link to another one.

    ``entries``: ``(bucket, item)`` and columns of facts. ``comparable(fact)``: a necessary
    condition as a Column, where ``fact(name)`` gives the facts of both sides. ``verify``:
    keeps the linked ones of distinct pairs ``(hub, item)``. The work follows the number of
    comparable pairs of a hub and an item not yet connected, which is at worst that of all
    pairs to compare. Buckets are reduced to their hubs first and joined with them, so that
    a bucket that holds much of the data is spread over tasks.
    """
    spark = entries.sparkSession
    facts = [c for c in entries.columns if c not in ("bucket", "item")]
    none = spark.range(0)
    labels = none.select(F.col("id").alias("item"), F.col("id").alias("component"))
    tested = none.select(F.col("id").alias("hub"), F.col("id").alias("item"))
    open_ = entries.withColumn("component", F.col("item"))
    hubs = 1
    while True:
        # The hubs of a bucket: the first item of each slice of it, in a random order.
        chance, bucket = F.xxhash64("item", F.lit(hubs)), Window.partitionBy("bucket")
        hub = (open_.groupBy("bucket", F.pmod(chance, F.lit(hubs)).alias("slice"))
               .agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                    F.min(F.struct(chance.alias("chance"), "item", "component", *facts)).alias("hub"))
               .withColumn("lo", F.min("lo").over(bucket)).withColumn("hi", F.max("hi").over(bucket)).filter("lo <> hi"))
        hub = stored(hub.select("bucket", *(F.col(f"hub.{c}").alias(f"hub_{c}") for c in ("item", "component", *facts))), "hubs")
        if hub.isEmpty():
            return labels
        pairs = (open_.join(hub, "bucket")
                 .filter((F.col("component") != F.col("hub_component"))
                         & comparable(lambda name: (F.col(name), F.col(f"hub_{name}"))))
                 .select(F.col("hub_item").alias("hub"), "item").distinct())
        # Two hubs of a bucket meet twice, and pairs met before in other buckets aren't compared again.
        turned = pairs.select(F.col("item").alias("hub"), F.col("hub").alias("item")).filter("hub > item")
        pairs = stored(pairs.join(turned, ["hub", "item"], "left_anti").join(tested, ["hub", "item"], "left_anti"), "pairs")
        tested = tested.union(pairs).union(pairs.select(F.col("item").alias("hub"), F.col("hub").alias("item")))
        rest = (open_.join(hub.select("bucket").distinct(), "bucket", "left_semi")
                .join(hub.select("bucket", F.col("hub_item").alias("item")), ["bucket", "item"], "left_anti"))
        links = None if pairs.isEmpty() else stored(verify(pairs).toDF("a", "b"), "links")
        if links is not None and not links.isEmpty():
            labels, renamed = _joined_labels(labels, links)
            rest = _relabel(rest, renamed)
        open_ = stored(rest.select(open_.columns), "open")
        hubs *= 16


def _relabel(df: DataFrame, renamed: DataFrame) -> DataFrame:
    """Give rows whose component was merged into another one its new name."""
    names = renamed.select(F.col("item").alias("component"), F.col("component").alias("new_component"))
    return (df.join(names, "component", "left")
            .withColumn("component", F.coalesce("new_component", "component")).drop("new_component"))


def _joined_labels(labels: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The labels after new links, and the components that got another name."""
    for side in ("a", "b"):
        old = labels.select(F.col("item").alias(side), F.col("component").alias("old"))
        links = links.join(old, side, "left").withColumn(side, F.coalesce("old", side)).drop("old")
    renamed = components(links.select("a", "b"))
    added = renamed.join(labels, "item", "left_anti")
    return stored(_relabel(labels, renamed).select("item", "component").union(added), "labels"), renamed
