import random

from docforge.operators.chains import trace_chains
from tests.support import create_df


def trace_parent_chain(parents, node_id):
    visited = {node_id}
    while parents[node_id] in parents:
        node_id = parents[node_id]
        if node_id in visited:
            return "cyclic", None, None
        visited.add(node_id)
    return (
        "rooted" if parents[node_id] is None else "dangling",
        node_id,
        len(visited) - 1,
    )


def assert_chains_match_reference(spark, parents):
    rows = trace_chains(
        create_df(spark, parents.items(), "id bigint, parent_id bigint")
    ).collect()
    assert len(rows) == len(parents)
    assert {row.id: (row.state, row.top_id, row.depth) for row in rows} == {
        node_id: trace_parent_chain(parents, node_id) for node_id in parents
    }


def test_long_chains_and_cycles_match_reference(spark):
    rooted = {0: None, **{node_id: node_id - 1 for node_id in range(1, 600)}}
    dangling = {node_id: node_id - 1 for node_id in range(1000, 1040)}
    cycle_with_tail = {
        2000: 2036,
        **{node_id: node_id - 1 for node_id in range(2001, 2100)},
    }
    assert_chains_match_reference(
        spark, {**rooted, **dangling, **cycle_with_tail, 3000: 3000}
    )


def test_random_graph_with_hot_parent_key_matches_reference(spark, as_if_large):
    rng = random.Random(1)
    parent_choices = [None, 7, 7, "any", "any", "any"]
    parents = {node_id: rng.choice(parent_choices) for node_id in range(3000)}
    parents = {
        node_id: rng.randrange(3100) if parent == "any" else parent
        for node_id, parent in parents.items()
    }
    assert_chains_match_reference(spark, parents)
