"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Candidate pairs come from an R-tree of count vectors (`count_tree`) and are verified against their
shingle sets. A corpus does not fit in one tree, so documents first go through lossless blocking:

1. Documents that differ only in shingles unique to them are collapsed into one weighted point.
2. Two similar points share one of their rarest shingles (prefix filtering). The first point that
   contains such a shingle is its hub, and a block is all points sharing one with that hub.
3. Large blocks are split into tiles. Each pair of tiles is a cell, a bounded unit of work.

Individual links are never emitted from a cell. Each point reports only its link count and one
reachable point. Counting all links requires every cell of a block, but finding components does
not: one tile is compared with all the others, and only the points still outside the largest
component are then compared with the rest.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docforge.functions.columns import zero_if_null, quote_identifier
from docforge.llm.components import connected_components
from docforge.llm.corpus import doc_key, unique_column_name
from docforge.llm.count_tree import CountTree, Pairs, count_vectors
from docforge.llm.shingle_profiles import shingle_profiles
from docforge.llm.shingles import Ragged, threshold_to_fraction
from docforge.operators.joins import salted_join
from docforge.storage import LARGE_ROW_OPTIONS, stage

# Approximate maximum number of points and shingles per tile.
TILE_POINTS, TILE_SHINGLES = 512, 2**18

_LINK_SUMMARY_SCHEMA = pa.schema(
    {"node": pa.int64(), "reaches": pa.int64(), "n_links": pa.int64()}
)
_LINK_SUMMARIES_PER_BATCH = 10_000
_WORDS_PER_BATCH = 2**20


class _BitSets:
    """Sets encoded as bitmaps, with one bit per element that occurs in at least two sets."""

    def __init__(self, sets: Ragged):
        _, inverse, counts = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        is_shared = counts > 1
        bits = Ragged(np.cumsum(is_shared)[inverse] - 1, sets.offsets).where(
            is_shared[inverse]
        )
        self._rows = np.zeros((len(sets.sizes), is_shared.sum() // 64 + 1), np.uint64)
        word, bit_offset = np.divmod(bits.values, 64)
        np.add.at(
            self._rows,
            (bits.owners(), word),
            np.uint64(1) << bit_offset.astype(np.uint64),
        )

    def overlaps(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the intersection size for each pair of distinct set indices."""
        sizes = np.zeros(len(a), np.int64)
        batch_size = _WORDS_PER_BATCH // self._rows.shape[1] + 1
        for start in range(0, len(a), batch_size):
            batch = slice(start, start + batch_size)
            sizes[batch] = np.bitwise_count(
                self._rows[a[batch]] & self._rows[b[batch]]
            ).sum(axis=1)
        return sizes


def _to_ragged(rows: Iterable[np.ndarray]) -> Ragged:
    rows = list(rows)
    return Ragged.of(np.concatenate(rows), np.array([len(row) for row in rows]))


def _find_similar_pairs(
    cell: list[dict], threshold: Fraction, groups: int
) -> Iterator[Pairs]:
    """Yield batches of a cell's similar pairs, skipping those covered by an earlier hub's block."""
    sets = _to_ragged(np.frombuffer(point["shared"], np.uint64) for point in cell)
    sizes = np.array([point["n_shingles"] for point in cell])
    tiles = np.array([point["tile"] for point in cell])
    sides = [np.flatnonzero(tiles == tile) for tile in set(cell[0]["tiles"])]
    if not all(map(len, sides)):
        return
    vectors = count_vectors(sets, groups)
    n_unshared = sizes - sets.sizes
    trees = [CountTree(vectors[side], n_unshared[side]) for side in sides]
    shingles = _BitSets(sets)
    hubs = _BitSets(
        _to_ragged(np.array(point["earlier_hubs"], np.int64) for point in cell)
    )
    for a, b in trees[0].candidates(trees[-1], threshold):
        a, b = sides[0][a], sides[-1][b]
        is_new_pair = hubs.overlaps(a, b) == 0
        a, b = a[is_new_pair], b[is_new_pair]
        overlap = shingles.overlaps(a, b)
        union_size = sizes[a] + sizes[b] - overlap
        is_similar = overlap * threshold.denominator >= union_size * threshold.numerator
        yield a[is_similar], b[is_similar]


def _union_pairs(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge all pairs in a fully path-compressed union-find forest, keeping it compressed."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _summarize_links(
    cell: list[dict], threshold: Fraction, groups: int
) -> Iterator[dict]:
    n_copies = np.array([point["n_copies"] for point in cell])
    roots = np.arange(len(cell))
    n_links = np.zeros(len(cell), np.int64)
    for a, b in _find_similar_pairs(cell, threshold, groups):
        np.add.at(n_links, a, n_copies[b])
        np.add.at(n_links, b, n_copies[a])
        _union_pairs(roots, a, b)
    for point, root, n in zip(cell, roots.tolist(), n_links.tolist(), strict=True):
        if n:
            yield {"node": point["node"], "reaches": cell[root]["node"], "n_links": n}


def _search_cells(cells: DataFrame, threshold: Fraction, groups: int) -> DataFrame:
    """Return one row per cell and linked point: `node`, its local root (`reaches`), `n_links`."""
    cell_keys = "hub", "tiles"

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = (point for batch in batches for point in batch.to_pylist())
        summaries = (
            summary
            for _, cell_points in groupby(points, itemgetter(*cell_keys))
            for summary in _summarize_links(list(cell_points), threshold, groups)
        )
        while output_rows := list(islice(summaries, _LINK_SUMMARIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, _LINK_SUMMARY_SCHEMA)

    partitioned = cells.repartition(*cell_keys).sortWithinPartitions(*cell_keys)
    return partitioned.mapInArrow(
        search_partition, "node bigint, reaches bigint, n_links bigint"
    )


def _build_postings(points: DataFrame, threshold: Fraction) -> DataFrame:
    """Emit each point's rarest shingles once per size band that could contain a smaller match.

    Size bands avoid comparing a long document with every short one that it quotes. A similar pair
    is guaranteed to share a posting key for which the smaller point has `leads` set.
    """
    size = F.col("n_shingles")
    min_size = F.greatest(F.floor(size * float(threshold)), F.lit(1))
    min_band = F.floor(F.log2(min_size))
    max_band = F.floor(F.log2(size))
    is_leading = (F.col("place") < F.col("n_leading")) & (F.col("band") == max_band)
    return (
        points.withColumn("band", F.explode(F.sequence(min_band, max_band)))
        .select("*", F.posexplode("prefix").alias("place", "hash"))
        .withColumns({"shingle": F.xxhash64("hash", "band"), "leads": is_leading})
        .select("node", "n_shared", "shingle", "leads")
    )


def _assign_blocks(postings: DataFrame) -> DataFrame:
    """Return one row per point and block: `node`, `n_shared`, `hub` and `earlier_hubs`."""
    can_link = (F.count("*") > 1) & F.bool_or("leads")
    hubs = (
        postings.groupBy("shingle")
        .agg(F.when(can_link, F.min("node")).alias("hub"))
        .dropna()
    )
    return (
        salted_join(postings.drop("leads"), hubs, "shingle", "inner")
        .groupBy("node", "n_shared")
        .agg(F.sort_array(F.collect_set("hub")).alias("hubs"))
        .select("*", F.posexplode("hubs").alias("place", "hub"))
        .select(
            "node", "n_shared", "hub", F.slice("hubs", 1, "place").alias("earlier_hubs")
        )
    )


def _count_tiles(condition: Column) -> Column:
    """Build an aggregate counting the tiles needed for a block's points that match `condition`."""
    n_points = F.count_if(condition)
    n_shingles = F.sum(F.when(condition, F.col("n_shared")))
    return F.least(
        F.ceil(F.greatest(n_points / TILE_POINTS, n_shingles / TILE_SHINGLES)), n_points
    )


def _hash_to_tile(n_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_tiles)


def _assign_tiles(assignments: DataFrame) -> DataFrame:
    """Assign each point a `tile` in [0, `n_tiles`), dropping blocks covered by an earlier block."""
    first_hub = F.coalesce(F.get("earlier_hubs", 0), "hub")
    is_redundant = (F.min(first_hub) == F.max(first_hub)) & (
        F.min(first_hub) < F.col("hub")
    )
    blocks = assignments.groupBy("hub").agg(
        F.when(~is_redundant, _count_tiles(F.lit(True))).alias("n_tiles")
    )
    with_tile_counts = salted_join(assignments, blocks.dropna(), "hub", "inner")
    return with_tile_counts.withColumn("tile", _hash_to_tile(F.col("n_tiles")))


def _reassign_tiles(assignments: DataFrame, roots: DataFrame) -> DataFrame:
    """Retile each block, with points outside its largest component in the first `n_open` tiles."""
    with_roots = assignments.drop("n_tiles", "tile").join(
        roots.hint("merge"), "node", "left"
    )
    with_roots = stage(with_roots.withColumn("root", F.coalesce("root", "node")))
    component_sizes = with_roots.groupBy("hub", "root").count()
    main_roots = component_sizes.groupBy("hub").agg(
        F.max(F.struct("count", "root"))["root"].alias("main")
    )
    is_open = F.col("root") != F.col("main")
    n_open = F.col("n_open")
    n_tiles = F.col("n_tiles")
    with_main_root = stage(salted_join(with_roots, main_roots, "hub", "inner"))
    blocks = with_main_root.groupBy("hub").agg(
        _count_tiles(is_open).alias("n_open"),
        (_count_tiles(is_open) + _count_tiles(~is_open)).alias("n_tiles"),
    )
    tile = F.when(is_open, _hash_to_tile(n_open)).otherwise(
        n_open + _hash_to_tile(n_tiles - n_open)
    )
    return salted_join(
        with_main_root, blocks.where(n_open > 0), "hub", "inner"
    ).withColumn("tile", tile)


def _build_cells(
    points: DataFrame, assignments: DataFrame, n_open: Column
) -> DataFrame:
    """Replicate each point and its set to its tile pairs that include a tile below `n_open`."""
    n_partners = F.when(F.col("tile") < n_open, F.col("n_tiles")).otherwise(n_open)
    point_tiles = assignments.select(
        "node", "hub", "earlier_hubs", "tile", n_partners.alias("n_partners")
    )
    return (
        points.select("node", "n_shingles", "n_copies", "shared")
        .join(point_tiles.hint("shuffle_hash"), "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_partners") - 1)))
        .withColumn("tiles", F.sort_array(F.array("tile", "other")))
        .drop("n_partners", "other")
    )


def _find_components(
    points: DataFrame, threshold: Fraction, groups: int, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the per-cell link summaries and the component `root` of each non-root `node`."""

    def search(assignments: DataFrame, n_open: Column) -> DataFrame:
        return stage(
            _search_cells(_build_cells(points, assignments, n_open), threshold, groups)
        )

    postings = stage(_build_postings(points, threshold))
    assignments = stage(_assign_tiles(stage(_assign_blocks(postings))))
    summaries = search(assignments, F.col("n_tiles") if count_links else F.lit(1))
    roots = connected_components(summaries.select("node", "reaches"))
    multi_tile_blocks = assignments.where(F.col("n_tiles") > 1)
    if count_links or multi_tile_blocks.isEmpty():
        return summaries, roots
    extra_summaries = search(_reassign_tiles(multi_tile_blocks, roots), F.col("n_open"))
    return summaries.union(extra_summaries), connected_components(
        roots.union(extra_summaries.select("node", "reaches"))
    )


def _group_exact_duplicates(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Group rows by `digest`, choosing a representative `node` and counting intra-group links."""
    union_size = 2 * F.col("n_shingles") - F.col("n_shared")
    meets_threshold = (
        F.col("n_shared") * threshold.denominator >= union_size * threshold.numerator
    )
    sort_key = F.struct(F.col("doc.id").isNull().alias("has_no_id"), "doc")
    with_digest = profiles.where(F.col("digest").isNotNull())
    return with_digest.groupBy("digest").agg(
        F.min("node").alias("node"),
        F.count("*").alias("n_copies"),
        F.greatest(F.count_if(meets_threshold) - 1, F.lit(0)).alias("n_inner_links"),
        F.min(sort_key).alias("first"),
    )


def _cluster_documents(
    docs: DataFrame, threshold: float, width: int, groups: int, count_links: bool
) -> DataFrame:
    """Return each row's `doc`, `n_shingles`, `n_links` found and, if linked, component `leader`."""
    if width < 1 or groups < 1:
        raise ValueError("width and groups must be at least 1")
    min_similarity = threshold_to_fraction(threshold)
    profiles = stage(
        shingle_profiles(docs, width, min_similarity), options=LARGE_ROW_OPTIONS
    )
    duplicate_groups = stage(_group_exact_duplicates(profiles, min_similarity))
    points = profiles.join(
        duplicate_groups.select("node", "n_copies").hint("shuffle_hash"), "node"
    )
    summaries, roots = _find_components(points, min_similarity, groups, count_links)
    cross_group_links = summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = stage(
        duplicate_groups.hint("merge")
        .join(cross_group_links, "node", "left")
        .join(roots.hint("merge"), "node", "left")
        .withColumn("n_links", F.col("n_inner_links") + zero_if_null("n_links"))
        .where(F.col("n_links") > 0)
        .select("digest", "first", "n_links", F.coalesce("root", "node").alias("root"))
    )
    leaders = linked.groupBy("root").agg(F.min("first")["doc"].alias("leader"))
    results = salted_join(linked, leaders, "root", "inner").select(
        "digest", "n_links", "leader"
    )
    clustered = salted_join(
        profiles.select("doc", "node", "n_shingles", "digest"), results, "digest"
    )
    return clustered.select(
        "doc", "n_shingles", zero_if_null("n_links").alias("n_links"), "leader"
    )


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    groups: int = 64,
    count_links: bool = True,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row of `docs`.

    Two rows are linked if the Jaccard similarity of their `width`-word shingle sets is at least
    `threshold`. `component_id` is the minimum id in the row's connected component, including its
    own. `groups` is the dimension of the count vectors and only affects performance. Disabling
    `count_links` omits `n_links`, which skips most of the work on huge near-duplicate clusters.

    A text with fewer than `width` words is a single shingle. A text that is null or has no words
    has no shingles or links. Texts are never truncated. Duplicate rows are linked to each other,
    but sharing an id does not link rows. Rows with null ids are linked as usual, and `component_id`
    is null only if every id in the component is null. Other columns are ignored, and empty input
    returns no rows.
    """
    component_id = F.coalesce("leader.id", "doc.id").alias("component_id")
    clustered = _cluster_documents(docs, threshold, width, groups, count_links)
    result = clustered.select(
        F.col("doc.id").alias("doc_id"), "n_shingles", component_id, "n_links"
    )
    return result if count_links else result.drop("n_links")


def _drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by id and text. Each task shuffles only its first row for each key."""
    rank_col = unique_column_name(docs)
    non_text_cols = F.struct(
        *(quote_identifier(name) for name in docs.columns if name.lower() != "text")
    )
    window = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(
        F.to_json(non_text_cols)
    )
    return (
        docs.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, groups: int = 64
) -> DataFrame:
    """Keep the row with the minimum id in each `jaccard_join` component, preserving all columns.

    Ties on id are broken by row content, so exactly one row is kept. Rows whose text is null or
    has no words are always kept. Only tied rows have their texts sorted.
    """
    linked = _cluster_documents(
        docs, threshold, width, groups, count_links=False
    ).dropna(subset="leader")
    doc_counts = stage(linked.groupBy("doc", "leader").count())
    is_leader = F.col("doc") == F.col("leader")
    key_col = unique_column_name(docs)
    is_tied = is_leader & (F.col("count") > 1)

    def filter_docs(condition: Column, how: str) -> DataFrame:
        keys = (
            doc_counts.where(condition).select("doc").toDF(key_col).hint("shuffle_hash")
        )
        return docs.join(keys, doc_key() == F.col(key_col), how)

    unique_docs = filter_docs(~is_leader | is_tied, "left_anti")
    if doc_counts.where(is_tied).isEmpty():
        return unique_docs
    return unique_docs.union(_drop_exact_duplicates(filter_docs(is_tied, "left_semi")))
