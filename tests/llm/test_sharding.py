from collections import Counter

import pytest

from docforge.llm.sharding import (
    assign_shards,
    assign_slots,
    regular_topology,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    has_clashing_columns,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_row_counts

N_KEYS = 20_000
UNEVEN_TOPOLOGY = {
    "east": {"a": {0: 1, 1: 3}, "b": {2: 2, 3: 0}},
    "west": {"a": {4: 2, 5: 2}},
}


def get_shard_assignments(spark, topology):
    return [
        row[1:] for row in assign_shards(spark.range(N_KEYS), topology, "id").collect()
    ]


def get_shard_reassignments(spark, old_topology, new_topology):
    pairs = zip(
        get_shard_assignments(spark, old_topology),
        get_shard_assignments(spark, new_topology),
        strict=True,
    )
    return [(old, new) for old, new in pairs if old != new]


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = Counter(
        shard for _, _, shard in get_shard_assignments(spark, UNEVEN_TOPOLOGY)
    )
    fractions = [counts[shard] / N_KEYS for shard in range(6)]
    assert (
        fractions == pytest.approx([0.1, 0.3, 0.2, 0, 0.2, 0.2], abs=0.01)
        and not counts[3]
    )


def test_adding_region_reassigns_rows_only_to_new_region(spark):
    reassignments = get_shard_reassignments(
        spark, regular_topology(8), regular_topology(9)
    )
    assert {new for _, new in reassignments} == {("region-2", "rack-0", 8)}
    assert len(reassignments) / N_KEYS == pytest.approx(1 / 9, abs=0.01)


def test_rows_are_reassigned_only_to_subtrees_with_increased_weight(spark):
    reweighted_topology = {
        **UNEVEN_TOPOLOGY,
        "east": {**UNEVEN_TOPOLOGY["east"], "a": {0: 2, 1: 3}},
    }
    target_subtrees = {
        next(new[:depth] for depth in (1, 2, 3) if old[:depth] != new[:depth])
        for old, new in get_shard_reassignments(
            spark, UNEVEN_TOPOLOGY, reweighted_topology
        )
    }
    assert target_subtrees == {("east",), ("east", "a"), ("east", "a", 0)}


def test_edge_case_rows_are_sharded_by_key_with_contiguous_slots(spark, as_if_large):
    docs_df = with_clashing_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    rows = assign_slots(assign_shards(docs_df, UNEVEN_TOPOLOGY)).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
        map(has_clashing_columns, rows)
    )
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    for shard, size in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(size)
        )


def test_empty_input_returns_no_rows(spark):
    assert assign_slots(
        assign_shards(create_documents_df(spark, []), UNEVEN_TOPOLOGY)
    ).isEmpty()


def test_shard_assignment_avoids_shuffles_and_python_udfs(spark):
    plan = get_physical_plan(assign_shards(spark.range(10), UNEVEN_TOPOLOGY, "id"))
    assert "Exchange" not in plan and "Python" not in plan


def test_written_shards_match_assignments(spark, output):
    write_shards(spark.range(100), UNEVEN_TOPOLOGY, output, "id")
    assert collect_row_counts(spark.read.parquet(output)) == collect_row_counts(
        assign_shards(spark.range(100), UNEVEN_TOPOLOGY, "id")
    )


@pytest.mark.parametrize(
    "racks", [{}, {"a": {0: 0}}, {"a": {0: 1, 1: -1}}, {"a": {0: 1}, "b": {0: 1}}]
)
def test_rejects_invalid_topologies(spark, racks):
    with pytest.raises(ValueError):
        assign_shards(spark.range(1), {"only": racks}, "id")
