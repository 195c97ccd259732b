"""Rows of related tables: attached to a parent's rows, searched, or found by name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Relation:
    """How rows of ``table`` belong to a parent: its ``key`` equals the parent's ``parent_key``.

    ``id`` names and orders the related rows, ``fields`` are the columns shown. With
    ``many=False`` a parent has one related row at most (that with the lowest id).
    ``relations`` are those of the related rows themselves.
    """

    name: str
    table: DataFrame
    key: str
    parent_key: str
    id: str
    fields: tuple[str, ...]
    many: bool = True
    relations: tuple[Relation, ...] = ()


def attach(rows: DataFrame, relation: Relation, mode: str = "nested") -> DataFrame:
    """``rows`` with their related rows in one more column, named after the relation.

    Mode ``id`` gives the largest related id, ``flat`` the related rows as records and
    ``nested`` records that also hold their own relations. Without related rows, ids and
    single records are null and lists empty. Null keys relate to nothing.
    """
    table, fields = relation.table, list(relation.fields)
    for inner in relation.relations if mode == "nested" else ():
        table = attach(table, inner)
        fields.append(inner.name)
    record = F.struct(*fields)
    if mode == "id":
        value = F.max(relation.id)
    elif relation.many:
        ordered = F.array_sort(F.collect_list(F.struct(F.col(relation.id).alias("id"), record.alias("record"))))
        value = F.transform(ordered, lambda x: x["record"])
    else:
        value = F.min_by(record, relation.id)
    found = table.groupBy(F.col(relation.key).alias("_key")).agg(value.alias("_found"))
    column = F.col("_found")
    if mode != "id" and relation.many:
        column = F.coalesce(column, F.array().cast(found.schema["_found"].dataType))
    out = rows.withColumn("_parent", F.col(relation.parent_key)).join(found, F.col("_parent") == F.col("_key"), "left")
    return out.withColumn(relation.name, column).drop("_parent", "_key", "_found")


def match_any(rows: DataFrame, terms: list[tuple[str, str]], related: dict[str, tuple[DataFrame, str, str]] | None = None
              ) -> DataFrame:
    """Rows for which at least one (column, text) term holds: the column contains the text as it stands.

    A column ``relation.column`` is one of a related table, given in ``related`` as (table,
    its key, the rows' key). Every row comes once, whatever the number of terms or related
    rows that match; null columns and keys fail their own term only.
    """
    out, hits = rows, []
    for i, (column, text) in enumerate(terms):
        if "." in column:
            relation, name = column.split(".", 1)
            table, key, own = (related or {})[relation]
            found = table.where(F.col(name).contains(text)).select(F.col(key).alias(f"_hit_{i}")).distinct()
            out = out.join(found, F.col(own) == F.col(f"_hit_{i}"), "left")
            hits.append(F.col(f"_hit_{i}").isNotNull())
        else:
            hits.append(F.coalesce(F.col(column).contains(text), F.lit(False)))
    return out.where(F.exists(F.array(*hits), lambda hit: hit) if hits else F.lit(False)).select(*rows.columns)


def resolve_names(names: DataFrame, pharmacies: DataFrame, width: int = 3) -> DataFrame:
    """``(customer_name, pharmacy_id, matches)``: known pharmacies whose ``corp_name`` contains each whole name.

    ``names`` has ``customer_name``; repeated and null ones count once or not at all. The
    lowest matching id is taken. Candidates are joined on the first ``width`` letters of a
    name, found anywhere in a corporate name, so names are not compared with all pharmacies.
    """
    names = names.select("customer_name", F.left("customer_name", F.lit(width)).alias("_start")).where("_start <> ''").distinct()
    places = F.sequence(F.lit(1), F.length("corp_name"))
    starts = F.flatten(F.transform(places, lambda i: F.transform(
        F.array(*map(F.lit, range(1, width + 1))), lambda n: F.substring(F.col("corp_name"), i, n))))
    known = (pharmacies.where("corp_name <> ''").select("pharmacy_id", "corp_name", F.explode(F.array_distinct(starts)).alias("_start")))
    found = (names.join(known, "_start").where(F.col("corp_name").contains(F.col("customer_name"))).groupBy("customer_name")
             .agg(F.min("pharmacy_id").alias("pharmacy_id"), F.count_distinct("pharmacy_id").alias("matches")))
    return (names.join(found, "customer_name", "left")
            .select("customer_name", "pharmacy_id", F.coalesce("matches", F.lit(0)).cast("long").alias("matches")))


def fill_form(profiles: DataFrame, fields: dict[str, str], id_col: str = "pharmacy_id") -> DataFrame:
    """One filled form per profile: a column for each form field whose profile column exists.

    ``fields`` maps form fields to profile columns. Values become text, but booleans stay
    true or false, as check boxes need them.
    """
    kinds = dict(profiles.dtypes)
    filled = [(F.col(column) if kinds[column] == "boolean" else F.col(column).cast("string")).alias(field)
              for field, column in fields.items() if column in kinds]
    return profiles.select(id_col, *filled)


def form_rows(forms: DataFrame, id_col: str = "pharmacy_id") -> DataFrame:
    """``(id, field, value)``: filled forms with a row for each field, all values as text."""
    fields = [F.struct(F.lit(c).alias("field"), F.col(f"`{c}`").cast("string").alias("value")) for c in forms.columns if c != id_col]
    empty = F.array().cast("array<struct<field:string,value:string>>")
    return forms.select(id_col, F.inline(F.array(*fields) if fields else empty))
