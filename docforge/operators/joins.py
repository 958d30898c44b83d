"""Many-to-one joins that handle skewed join keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docforge.operators.balance import (
    all_salts,
    fits_broadcast,
    estimate_fits_broadcast,
    row_salt,
    with_shuffle_hint,
    salt_bucket_count,
)
from docforge.operators.layout import (
    PART,
    RangeLayout,
    partition_columns,
    with_shuffle_reuse,
)

_FAMILY, _SALT = "_family", "_salt"


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join like `lookup` when `lookup_df` is known to be large, always shuffling both sides."""
    n_buckets = salt_bucket_count(
        F.col(key), df if keys_from is None else keys_from, key
    )
    salted_df = df.withColumn(_SALT, row_salt(df, n_buckets))
    replicated_df = lookup_df.where(F.col(key).isNotNull()).withColumn(
        _SALT, F.explode(all_salts(n_buckets))
    )
    return (
        with_shuffle_hint(salted_df)
        .join(with_shuffle_hint(replicated_df), [key, _SALT], how)
        .drop(_SALT)
    )


def _keys_fit_broadcast(keys_from: DataFrame, key: str) -> bool:
    return estimate_fits_broadcast(keys_from) and fits_broadcast(keys_from.select(key))


def _salted_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, keys_from: DataFrame
) -> DataFrame:
    if _keys_fit_broadcast(keys_from, key):
        filtered_lookup = lookup_df.join(
            F.broadcast(keys_from.select(key)), key, "left_semi"
        )
        return with_shuffle_hint(df).join(with_shuffle_hint(filtered_lookup), key, how)
    return salted_join(df, lookup_df, key, how, keys_from)


def replicate_to_ranges(
    lookup_df: DataFrame, key: str, keys_from: DataFrame, layout: RangeLayout
) -> DataFrame:
    """Replicate each lookup row to every range partition where `keys_from` references its `key`."""
    if _keys_fit_broadcast(keys_from, key):
        lookup_df = lookup_df.join(F.broadcast(keys_from.select(key)), key, "left_semi")
    return layout.supply(
        layout.demand(keys_from, key).join(lookup_df.hint("merge"), key)
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    keys_from: DataFrame | None = None,
    layout: RangeLayout | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df`, which has at most one row per value of the join column `key`.

    Equivalent to `df.join(lookup_df, key, how)` for a left, inner, semi or anti join. The join
    strategy depends on the input sizes:

    - If the measured size of `lookup_df` is small, it is broadcast and `df` is not shuffled.
    - If `df` is small, its keys prefilter `lookup_df` so that unmatched rows are not shuffled.
    - Otherwise both sides are shuffled. Rows with a hot or null key are salted across many
      partitions, and only the lookup rows for hot keys are replicated.

    `keys_from` is a cheaper DataFrame containing at least the `key` values in `df`, such as the
    scan that `df` derives from. It avoids recomputing upstream joins just to inspect the keys.

    With a `layout`, whose key must also be in `keys_from`, `df` is range-partitioned and not
    shuffled again. Each partition gets one copy of the lookup rows it needs, regardless of skew.
    Lookups can share these copies by passing a `lookup_df` from `replicate_to_ranges`.
    """
    keys_from = df if keys_from is None else keys_from
    df = layout.place(df) if layout else df
    if not partition_columns(lookup_df) and fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    if layout:
        replicated_df = (
            lookup_df
            if partition_columns(lookup_df)
            else replicate_to_ranges(lookup_df, key, keys_from, layout)
        )
        return df.join(replicated_df.hint("merge"), [PART, key], how)
    return _salted_lookup(df, lookup_df, key, how, keys_from)


def lookup_for_wide_rows(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    mapping_df: DataFrame,
    layout: RangeLayout | None = None,
) -> DataFrame:
    """Perform a left `lookup` without shuffling `df` by `key`.

    `mapping_df` has two columns of `df`: `key` and a unique id, by which `df` is ideally already
    partitioned. Only these columns are joined to a large `lookup_df`. The matches are joined back
    on the id, or within the range partitions of a `layout` on the id.
    """
    if layout:
        return lookup(df, lookup_df, key, "left", mapping_df, layout)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, "left")
    non_null_df = mapping_df.where(F.col(key).isNotNull())
    matched_df = _salted_lookup(non_null_df, lookup_df, key, "inner", non_null_df).drop(
        key
    )
    return df.join(with_shuffle_hint(matched_df), mapping_df.drop(key).columns, "left")


def within_range(key: str, values: DataFrame) -> Column:
    """Return whether `key` is between the minimum and maximum of the single-column `values`.

    The bounds are literals, so predicate pushdown can skip files and row groups outside them.
    """
    min_value, max_value = values.toDF(key).agg(F.min(key), F.max(key)).first()
    return F.col(key).between(F.lit(min_value), F.lit(max_value))


def semi_join(
    df: DataFrame, key: str, values: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Filter `df` to rows whose `key` is in the single-column `values`, preserving its columns."""
    distinct_keys = values.toDF(key).dropna().distinct()
    return lookup(df, distinct_keys, key, "left_semi", keys_from).select(*df.columns)


def lookup_root(
    df: DataFrame,
    value: Column,
    output_col: str,
    fk: str,
    pk: str,
    keys_from: DataFrame | None = None,
    layout: RangeLayout | None = None,
) -> DataFrame:
    """Add `output_col` with the `value` of the root row that `fk` references in the same table.

    A root is a row whose own `fk` is null. A self-join would compute `df` twice, so each root is
    instead colocated with its children and a window propagates its value. A group too large for
    one task is salted, with a temporary copy of its root in each salt bucket.

    With a `layout` on `pk`, rows stay in their range partitions and only the values are shuffled.
    """
    keys_from = df if keys_from is None else keys_from
    if layout:
        df = layout.place(df)
        partitions_by_fk = layout.place(layout.demand(keys_from, fk), fk)
        roots = with_shuffle_reuse(df).where(F.col(fk).isNull())
        root_values = roots.select(
            PART, F.col(pk).alias(fk), value.alias(output_col)
        ).dropna(subset=output_col)
        referenced_roots = root_values.join(partitions_by_fk.hint("merge"), [PART, fk])
        replicated_df = layout.supply(referenced_roots).dropDuplicates([PART, fk])
        return df.join(replicated_df.hint("merge"), [PART, fk], "left")
    is_root = F.col(fk).isNull()
    group_key = F.coalesce(fk, pk)
    n_buckets = (
        F.lit(1)
        if estimate_fits_broadcast(keys_from)
        else salt_bucket_count(group_key, keys_from, fk)
    )
    salts = F.when(is_root, all_salts(n_buckets)).otherwise(
        F.array(row_salt(df, n_buckets))
    )
    salted_df = df.select("*", group_key.alias(_FAMILY), F.explode(salts).alias(_SALT))
    # Repartition first to keep `value`, which duplicates other root columns, out of the shuffle.
    partitioned_df = salted_df.repartition(_FAMILY, _SALT)
    root_value = F.first(F.when(is_root, value), ignorenulls=True)
    inherited_value = F.when(
        ~is_root, root_value.over(Window.partitionBy(_FAMILY, _SALT))
    )
    is_replica = is_root & (F.col(_SALT) > 0)
    return (
        partitioned_df.withColumn(output_col, inherited_value)
        .where(~is_replica)
        .drop(_FAMILY, _SALT)
    )
