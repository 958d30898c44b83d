"""Resolve parent-child chains of arbitrary depth by pointer jumping.

A walk starts at `node` and reaches `top_id` after `depth` steps; `next` is the parent of `top_id`.
A walk is unresolved while its `state` is null.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from docforge.operators.joins import lookup
from docforge.operators.sets import union_all
from docforge.storage import stage

_WALK_COLUMNS = ("node", "top_id", "depth", "next", "state")


def _extend_walks(walks: DataFrame, known_walks: DataFrame) -> DataFrame:
    """Extend each unresolved walk with the walk starting at its `next` node, joined as `ahead`."""
    successors = known_walks.select(
        F.col("node").alias("next"), F.struct(*_WALK_COLUMNS).alias("ahead")
    )
    dangling_state = F.when(F.col("ahead").isNull(), "dangling")
    updated_cols = {
        "top_id": F.coalesce("ahead.top_id", "top_id"),
        "depth": F.coalesce(F.col("depth") + 1 + F.col("ahead.depth"), "depth"),
        "next": F.col("ahead.next"),
        "state": F.coalesce("state", dangling_state, "ahead.state"),
    }
    return lookup(walks, successors, "next").withColumns(updated_cols)


def _resolve_walks(walks: DataFrame) -> DataFrame:
    """Double the length of the walks on each iteration until only cyclic ones are unresolved.

    Among unresolved acyclic walks, the one closest to its end always resolves in the next
    iteration. If an iteration resolves none, all remaining walks must lead into cycles.

    A walk inherits its next node from its successor, which has just looked that node up. Each
    iteration therefore needs only the walks that the previous one extended or matched, so the
    working set shrinks quickly.
    """
    is_unresolved = F.col("state").isNull()
    walks = known_walks = stage(walks)
    resolved_dfs, prev_n_unresolved = [], None
    while True:
        resolved_dfs.append(walks.where(~is_unresolved))
        progress = Observation()
        extended_df = _extend_walks(walks.where(is_unresolved), known_walks)
        extended_df = stage(
            extended_df.observe(progress, F.count_if(is_unresolved).alias("n_open"))
        )
        walks = extended_df.select(*_WALK_COLUMNS)
        if progress.get["n_open"] in (0, prev_n_unresolved):
            return union_all([*resolved_dfs, walks])
        prev_n_unresolved = progress.get["n_open"]
        known_walks = walks.unionByName(
            extended_df.select("ahead.*").where(~is_unresolved).distinct()
        )


def trace_chains(
    df: DataFrame, key: str = "id", parent_key: str = "parent_id"
) -> DataFrame:
    """Add the topmost ancestor, `top_id`, and the distance to it, `depth`, for each unique `key`.

    `state` is `rooted` if that ancestor has no parent, `dangling` if its parent does not exist,
    and `cyclic`, with null `top_id` and `depth`, if the chain leads into a cycle.

    A chain of length n takes about log2(n) iterations. Only parent rows take part in them; leaf
    rows, usually the majority, are joined once at the end.
    """
    is_unresolved = F.col("state").isNull()
    initial_cols = {
        "node": F.col(key),
        "top_id": F.col(key),
        "depth": F.lit(0).cast("bigint"),
        "next": F.col(parent_key),
        "state": F.when(F.col(parent_key).isNull(), "rooted"),
    }
    walks = df.withColumns(initial_cols)
    parent_ids = df.select(F.col(parent_key).alias("node")).distinct()
    parent_walks = _resolve_walks(
        walks.select(*_WALK_COLUMNS).join(parent_ids, "node", "left_semi")
    )
    return _extend_walks(walks, parent_walks).select(
        *df.columns,
        F.coalesce("state", F.lit("cyclic")).alias("state"),
        F.when(~is_unresolved, F.col("top_id")).alias("top_id"),
        F.when(~is_unresolved, F.col("depth")).alias("depth"),
    )
