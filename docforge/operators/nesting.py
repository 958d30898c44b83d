"""Denormalize related tables into one row per document: bridges, child arrays, lookups and parents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docforge.operators.balance import with_shuffle_hint
from docforge.operators.joins import lookup, lookup_root
from docforge.operators.layout import RangeLayout, partition_columns


def filter_root_rows(rows: DataFrame, parent_key: str = "parent_id") -> DataFrame:
    """Return rows with a null parent key. An empty string is a dangling reference, not a root."""
    return rows.where(F.col(parent_key).isNull())


def join_bridge_table(
    bridge: DataFrame,
    dimension: DataFrame,
    fk: str,
    pk: str = "id",
    layout: RangeLayout | None = None,
) -> DataFrame:
    """Inner join a many-to-many bridge table to its dimension table.

    Rows with a null or unmatched foreign key are dropped.
    """
    return lookup(
        bridge, dimension.withColumnRenamed(pk, fk), fk, "inner", layout=layout
    )


def nest_objects(rows: DataFrame, key: str, doc_col: str) -> DataFrame:
    """Collect the distinct `doc_col` structs per non-null `key` into an array of the same name.

    Structs are compared by value and sorted ascending field by field, nulls first. Duplicates are
    removed before the shuffle, so a group is never larger than its output array. Input already
    partitioned by `key` is not shuffled.
    """
    keyed = rows.where(F.col(key).isNotNull())
    return keyed.groupBy(*partition_columns(rows), key).agg(
        F.sort_array(F.collect_set(doc_col)).alias(doc_col)
    )


def nest_values(rows: DataFrame, key: str, value_col: str) -> DataFrame:
    """Collect the distinct values per non-null `key`, sorted ascending with any null kept last."""
    # Wrap values in a struct to preserve nulls, which collect_set would otherwise drop.
    wrapped = F.struct(
        F.col(value_col).isNull().alias("is_null"), F.col(value_col).alias("value")
    )
    nested = nest_objects(
        rows.select(*partition_columns(rows), key, wrapped.alias(value_col)),
        key,
        value_col,
    )
    return nested.withColumn(value_col, F.col(value_col)["value"])


def attach_required(rows: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Inner join nested children on `key` (unique on both sides), dropping rows without children."""
    return with_shuffle_hint(rows).join(
        with_shuffle_hint(children), [*partition_columns(children), key], "inner"
    )


def attach_optional(rows: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left join nested children on `key` (unique on both sides). Unmatched rows get null, not []."""
    return rows.join(
        with_shuffle_hint(children), [*partition_columns(children), key], "left"
    )


def flatten_lookup(
    rows: DataFrame,
    dimension: DataFrame,
    fk: str,
    fields: Mapping[str, str],
    pk: str = "id",
    keys_from: DataFrame | None = None,
    layout: RangeLayout | None = None,
) -> DataFrame:
    """Left join dimension columns on `fk`; `fields` maps output names to dimension column names."""
    lookup_cols = [F.col(source).alias(name) for name, source in fields.items()]
    lookup_df = dimension.select(F.col(pk).alias(fk), *lookup_cols)
    return lookup(rows, lookup_df, fk, "left", keys_from, layout)


def embed_lookup(
    rows: DataFrame,
    docs: DataFrame,
    fk: str,
    output_col: str,
    pk: str = "id",
    keys_from: DataFrame | None = None,
    layout: RangeLayout | None = None,
) -> DataFrame:
    """Left join `docs` on `fk` and add the matching `jsn` as `output_col`.

    Documents are built before the join to distinguish a match with all-null fields (`{}`) from an
    unmatched row (null).
    """
    return flatten_lookup(rows, docs, fk, {output_col: "jsn"}, pk, keys_from, layout)


def embed_parent(
    rows: DataFrame,
    parents: DataFrame,
    parent_key: str = "parent_id",
    pk: str = "id",
    keys_from: DataFrame | None = None,
    layout: RangeLayout | None = None,
) -> DataFrame:
    """Add each row's parent document as the `parent` column. Only one level is embedded."""
    return embed_lookup(rows, parents, parent_key, "parent", pk, keys_from, layout)


def embed_own_parent(
    rows: DataFrame,
    document: Column,
    parent_key: str = "parent_id",
    pk: str = "id",
    keys_from: DataFrame | None = None,
    layout: RangeLayout | None = None,
) -> DataFrame:
    """Like `embed_parent`, but use the root rows of `rows` that have a `document` as parents."""
    return lookup_root(rows, document, "parent", parent_key, pk, keys_from, layout)
