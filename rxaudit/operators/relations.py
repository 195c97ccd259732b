"""Tenant scoping, related rows and list-style queries over any table.

A user (principal) sees data through a scope: their pharmacy, else their volume
group, else everything when they are an administrator, else nothing. Runs are
visible through the pharmacies that uploaded their files.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxaudit.functions.text import utc_date
from rxaudit.operators.lookups import small


def resolve_scope(principals: DataFrame, roster: DataFrame) -> DataFrame:
    """Per user: scope (pharmacy, volume_group, admin, none), pharmacy, group number, admin flag."""
    r = small(roster.select("pharmacy_id", F.col("volume_group_num").alias("_ph_vg")))
    j = principals.join(r, "pharmacy_id", "left")
    scope = (F.when(F.col("pharmacy_id").isNotNull(), "pharmacy")
             .when(F.col("volume_group_num").isNotNull(), "volume_group")
             .when(F.col("is_admin"), "admin").otherwise("none"))
    group = (F.when(F.col("pharmacy_id").isNotNull(), F.col("_ph_vg"))
             .when(F.col("volume_group_num").isNotNull(), F.col("volume_group_num")))
    return j.select("user_id", scope.alias("scope"), "pharmacy_id", group.cast("long").alias("group_num"),
                    F.col("is_admin").alias("admin"))


def visible_runs(principals: DataFrame, roster: DataFrame, runs: DataFrame, files: DataFrame) -> DataFrame:
    """(user_id, run_id) pairs: admins see every run; others runs with an upload in their scope."""
    sc = resolve_scope(principals, roster)
    # Every admin sees every run: the output is that product, so the bounded
    # admin list is broadcast and the runs are streamed partition by partition.
    admins = runs.select("run_id", F.lit(1).alias("_k")).join(
        small(sc.where(F.col("admin")).select("user_id", F.lit(1).alias("_k"))), "_k").drop("_k")
    up = files.select("run_id", "pharmacy_id").distinct()
    by_ph = sc.where(~F.col("admin") & (F.col("scope") == "pharmacy")).select("user_id", "pharmacy_id") \
        .join(up, "pharmacy_id").select("user_id", "run_id")
    members = small(roster.where(F.col("volume_group_num").isNotNull())
                          .select("pharmacy_id", F.col("volume_group_num").alias("group_num")))
    by_vg = sc.where(~F.col("admin") & (F.col("scope") == "volume_group")).select("user_id", "group_num") \
        .join(members, "group_num").join(up, "pharmacy_id").select("user_id", "run_id")
    return admins.unionByName(by_ph).unionByName(by_vg).distinct().select("user_id", "run_id")


def visible_mappings(principals: DataFrame, roster: DataFrame, aliases: DataFrame) -> DataFrame:
    """(user_id, mapping_id, owner): global, own volume group's and own pharmacy's mappings.

    The pharmacy scope is checked before the administrator flag here.
    """
    sc = resolve_scope(principals, roster)
    a = aliases.select("mapping_id", F.col("volume_group_num").alias("_a_vg"), F.col("pharmacy_id").alias("_a_ph"))
    owner = F.when(F.col("_a_vg").isNotNull(), "volume_group").otherwise("admin")
    is_global = F.col("_a_vg").isNull() & F.col("_a_ph").isNull()
    # Admins see every mapping and scoped users every global one: broadcast the
    # bounded user lists and stream the mappings, so the product spreads over tasks.
    admins = a.withColumn("_k", F.lit(1)).join(
        small(sc.where(F.col("scope") == "admin").select("user_id", F.lit(1).alias("_k"))), "_k")
    glob = a.where(is_global).withColumn("_k", F.lit(1)).join(
        small(sc.where(F.col("scope").isin("pharmacy", "volume_group")).select("user_id", F.lit(1).alias("_k"))), "_k")
    by_vg = sc.where(F.col("scope").isin("pharmacy", "volume_group") & F.col("group_num").isNotNull()) \
        .select("user_id", F.col("group_num").alias("_a_vg")).join(a, "_a_vg")
    by_ph = sc.where(F.col("scope") == "pharmacy").select("user_id", F.col("pharmacy_id").alias("_a_ph")) \
        .join(a, "_a_ph")
    cols = ["user_id", "mapping_id", "_a_vg"]
    u = admins.select(*cols).unionByName(glob.select(*cols)).unionByName(by_vg.select(*cols)) \
        .unionByName(by_ph.select(*cols)).distinct()
    return u.select("user_id", "mapping_id", owner.alias("owner"))


def expand_members(roster: DataFrame) -> DataFrame:
    """Each volume group with its member pharmacies nested (by id) and the last member's id."""
    r = roster.where(F.col("volume_group_num").isNotNull())
    return r.groupBy("volume_group_num").agg(
        F.array_sort(F.collect_list(F.struct("pharmacy_id", "dba"))).alias("members"),
        F.max("pharmacy_id").alias("last_member"))


def pharmacy_profiles(roster: DataFrame) -> DataFrame:
    """One flat profile per pharmacy for form filling."""
    def part(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    return roster.select(
        "pharmacy_id", "corp_name", "dba", utc_date(F.col("created_at")).alias("created_date"),
        F.concat_ws("-", part("city"), part("state"), part("zip")).alias("city_state_zip"),
        F.concat_ws(" ", F.col("contact_first_name"), F.col("contact_last_name")).alias("contact_name"),
        "volume_group_name")


@dataclass(frozen=True)
class Condition:
    """One structured filter: ``column op value``; ``negate`` wraps it in NOT.

    Ops: eq, ne, contains, icontains, startswith, endswith, gt, ge, lt, le, in,
    between, isnull, notnull, regex, year, month, day. A null column value fails
    the condition, negated or not.
    """

    column: str
    op: str
    value: Any = None
    negate: bool = False


def condition_expr(c: Condition, col: Column | None = None) -> Column:
    x = col if col is not None else F.col(c.column)
    v = c.value
    ops = {
        "eq": lambda: x == v, "ne": lambda: x != v,
        "contains": lambda: x.contains(v), "icontains": lambda: F.lower(x).contains(str(v).lower()),
        "startswith": lambda: x.startswith(v), "endswith": lambda: x.endswith(v),
        "gt": lambda: x > v, "ge": lambda: x >= v, "lt": lambda: x < v, "le": lambda: x <= v,
        "in": lambda: x.isin(list(v)), "between": lambda: x.between(v[0], v[1]),
        "isnull": lambda: x.isNull(), "notnull": lambda: x.isNotNull(), "regex": lambda: x.rlike(v),
        "year": lambda: F.year(x) == v, "month": lambda: F.month(x) == v, "day": lambda: F.dayofmonth(x) == v,
    }
    e = ops[c.op]()
    if c.op in ("isnull", "notnull"):
        return ~e if c.negate else e
    return x.isNotNull() & (~e if c.negate else e)


def filter_rows(df: DataFrame, conditions: list[Condition], related: dict[str, tuple[DataFrame, str]] | None = None
                ) -> DataFrame:
    """Rows meeting every condition. ``rel.column`` conditions test a related table.

    ``related`` maps a relation name to (table, join key); related conditions
    become a semi-join on the key, so the result keeps the input's rows only.
    """
    related = related or {}
    out = df
    for c in conditions:
        if "." in c.column:
            rel, col = c.column.split(".", 1)
            table, key = related[rel]
            keys = table.where(condition_expr(c, F.col(col))).select(key).distinct()
            out = out.join(keys, key, "left_semi")
        else:
            out = out.where(condition_expr(c))
    return out


def select_fields(df: DataFrame, include: list[str] | None = None, exclude: list[str] | None = None) -> DataFrame:
    """Only ``include`` fields (in that order), minus ``exclude``; unknown names are ignored."""
    cols = [c for c in (include or df.columns) if c in df.columns]
    cols = [c for c in cols if c not in set(exclude or ())]
    return df.select(*cols)


def sort_keys(keys: list[tuple[str, str]]) -> list[Column]:
    """Sort columns in PostgreSQL's null order: ascending nulls last, descending nulls first."""
    out = []
    for name, direction in keys:
        out.append(F.col(name).desc_nulls_first() if direction == "desc" else F.col(name).asc_nulls_last())
    return out


def global_positions(df: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
    """Rows with ``position``, their 1-based rank in the order, computed without one-task windows.

    The range-partitioned sort is materialised once; each row's rank is its
    partition's offset (from per-partition counts, one number per partition)
    plus its place within the partition.
    """
    from rxaudit.session import cut_lineage

    spark = df.sparkSession
    s = cut_lineage(df.orderBy(*sort_keys(keys)).withColumn("_pid", F.spark_partition_id())
                    .withColumn("_mid", F.monotonically_increasing_id()))
    counts = sorted((r["_pid"], r["n"]) for r in s.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, run = [], 0
    for pid, n in counts:
        offsets.append((pid, run))
        run += n
    off = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _off long")
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    # the offsets have one row per partition of the sort
    return s.join(F.broadcast(off), "_pid").withColumn("position", F.col("_off") + within + 1) \
        .drop("_pid", "_mid", "_off")


def order_rows(df: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
    """All rows with their 1-based ``position`` in the given order."""
    return global_positions(df, keys)


def page_rows(df: DataFrame, keys: list[tuple[str, str]], limit: int, offset: int) -> DataFrame:
    """One page (``offset``, ``limit``) of the sorted rows, with positions and the total count.

    The page is a top-k (``offset + limit`` rows per partition at most), so the
    table is never sorted whole.
    """
    from pyspark.sql import Window

    total = df.count()
    page = df.orderBy(*sort_keys(keys)).offset(offset).limit(limit)
    w = Window.orderBy(*sort_keys(keys))
    return page.withColumn("position", (F.row_number().over(w) + offset).cast("long")) \
        .withColumn("total", F.lit(total).cast("long"))
