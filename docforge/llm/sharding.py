"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored by a hash of the row's key and the child's name, scaled by its
weight, and the highest score is selected. Each child therefore receives rows in proportion to its
weight, and its score is independent of its siblings. When weights change, a row moves only into a
subtree that gained weight or out of one that lost weight; in particular, adding a region moves rows
only into that region. This is the "straw2" bucket algorithm from CRUSH (Weil et al., 2006).
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docforge.functions.columns import let, quote_identifier
from docforge.llm.corpus import unique_column_name, with_unpacked_columns
from docforge.operators.sequence import assign_sequence
from docforge.storage import stage

# Shard weights, keyed by region, rack and shard number.
Topology = Mapping[str, Mapping[str, Mapping[int, float]]]
LEVELS = ("region", "rack", "shard")

_FRACTION_BITS = 52


def regular_topology(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> Topology:
    """Build a topology of `n_shards` equal-weight shards, filling racks and regions in order."""
    topology = {}
    for shard in range(n_shards):
        region, rack = divmod(shard // shards_per_rack, racks_per_region)
        topology.setdefault(f"region-{region}", {}).setdefault(f"rack-{rack}", {})[
            shard
        ] = 1.0
    return topology


def _build_weighted_children(subtree: Mapping) -> list[dict]:
    children = []
    for name, value in subtree.items():
        if isinstance(value, Mapping):
            nested = _build_weighted_children(value)
            child = {
                "weight": sum(node["weight"] for node in nested),
                "children": nested,
            }
        else:
            child = {"weight": float(value)}
        if child["weight"] > 0:
            children.append({"name": str(name), **child})
    return children


def _build_topology_literal(topology: Topology) -> Column:
    """Validate the topology and encode it as a nested literal, omitting zero-weight subtrees."""
    racks = [rack for region in topology.values() for rack in region.values()]
    weights = {shard: weight for rack in racks for shard, weight in rack.items()}
    if len(weights) < sum(map(len, racks)):
        raise ValueError("A shard may stand in only one rack")
    if not any(weights.values()) or min(weights.values()) < 0:
        raise ValueError("No weight may be negative, and at least one must be positive")
    schema = "array<struct<name: string, weight: double>>"
    for _ in LEVELS[1:]:
        schema = f"array<struct<name: string, weight: double, children: {schema}>>"
    return F.from_json(F.lit(json.dumps(_build_weighted_children(topology))), schema)


def _select_shard_path(
    children: Column, key: Column, levels: tuple[str, ...]
) -> Column:
    """Return an array with the name of the selected node at each remaining level."""

    def score_child(child: Column, index: Column) -> Column:
        hashed = F.xxhash64(key, F.lit(levels[0]), child["name"])
        uniform = (
            F.shiftrightunsigned(hashed, 64 - _FRACTION_BITS) + 0.5
        ) / 2**_FRACTION_BITS
        return F.struct(F.log(uniform) / child["weight"], index.alias("place"))

    def build_path(selected: Column) -> Column:
        if len(levels) == 1:
            return F.array(selected["name"])
        return F.concat(
            F.array(selected["name"]),
            _select_shard_path(selected["children"], key, levels[1:]),
        )

    return let(
        children[F.array_max(F.transform(children, score_child))["place"]], build_path
    )


def assign_shards(df: DataFrame, topology: Topology, key: str = "doc_id") -> DataFrame:
    """Add `region`, `rack` and `shard` columns without a shuffle.

    Placement depends only on `key` and the topology, not on the text. Rows with the same key are
    co-located, as are all rows with a null key. Keys are hashed as strings, so their type does not
    matter. Zero-weight shards receive no rows. Empty input returns no rows.
    """

    def unpack(path: Column) -> dict[str, Column]:
        return dict(zip(LEVELS, (path[0], path[1], path[2].cast("int")), strict=True))

    path = _select_shard_path(
        _build_topology_literal(topology),
        F.col(quote_identifier(key)).cast("string"),
        LEVELS,
    )
    return with_unpacked_columns(df, path, unpack)


def assign_slots(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add `slot`, a zero-based row number within each `shard`, ordered by `key` with nulls first.

    Ties are broken by a hash of the row, and duplicate rows get distinct slots. Each shard is
    numbered in parallel across tasks. All columns are staged and shuffled, so drop wide ones first.
    """
    packed = df.select(
        "shard",
        F.col(quote_identifier(key)).alias("key"),
        F.xxhash64(F.to_json(F.struct("*"))).alias("content"),
        F.spark_partition_id().alias("origin"),
        F.struct("*").alias("row"),
    )
    numbered = assign_sequence(stage(packed), ["shard", "key", "content", "origin"])
    # Safe to broadcast: there is one row per shard, so the size is bounded by the topology.
    shard_offsets = F.broadcast(
        numbered.groupBy("shard").agg(F.min("seq").alias("start"))
    )
    temp_col = unique_column_name(df)
    with_slots = numbered.join(shard_offsets, "shard").select(
        "row.*", F.expr("seq - start").alias(temp_col)
    )
    return with_slots.withColumn("slot", F.col(temp_col)).drop(temp_col)


def write_shards(
    df: DataFrame, topology: Topology, path: str, key: str = "doc_id"
) -> None:
    """Write `df` to a new Parquet table at `path`, partitioned by region, rack and shard.

    Large shards are split across multiple write tasks.
    """
    sharded = assign_shards(df, topology, key).hint("rebalance", "shard")
    sharded.write.partitionBy(*LEVELS).parquet(path)
