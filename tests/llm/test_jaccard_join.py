import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from docforge.llm import jaccard_join as module
from docforge.llm import shingle_profiles
from docforge.llm.components import connected_components
from docforge.llm.count_tree import CountTree
from docforge.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    replace_random_words,
    has_clashing_columns,
    generate_text,
    compute_shingle_set,
    with_clashing_columns,
)
from tests.support import (
    collect_as_dict,
    get_physical_plan,
    create_df,
    collect_row_counts,
)


def brute_force_clusters(rows, threshold=Fraction(3, 4), width=5):
    shingle_sets = [compute_shingle_set(text, width) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    n_links = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            n_links.update((a, b))
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    component_ids = [
        min({rows[m][0] for m in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return Counter(
        (row[0], len(shingle_sets[k]), component_ids[k], n_links[k])
        for k, row in enumerate(rows)
    )


def make_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def test_edge_cases_duplicates_chains_and_ties_match_brute_force(spark):
    texts = [
        *(
            replace_random_words(generate_text(100 + seed % 4, 120), seed, seed % 7)
            for seed in range(60)
        ),
        *(make_numbered_words(5 * step, 5 * step + 50) for step in range(30)),
        *(make_numbered_words(1000, 1000 + n_words) for n_words in (33, 34, 44)),
        *(f"{generate_text(200)} stamp{number}" for number in range(20)),
        *(
            f"{generate_text(201, 44)} {generate_text(300 + number, 10)}"
            for number in range(20)
        ),
    ]
    random.Random(0).shuffle(texts)
    rows = EDGE_CASE_DOCUMENTS + list(enumerate(texts, 100))
    assert collect_row_counts(
        jaccard_join(with_clashing_columns(create_documents_df(spark, rows)))
    ) == brute_force_clusters(rows)


def test_tiled_group_has_no_missing_or_duplicate_links(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(module, "TILE_POINTS", 20)
    rows = [
        (seed, replace_random_words(generate_text(0, 40), seed, seed % 9))
        for seed in range(200)
    ]
    result_df = jaccard_join(
        create_documents_df(spark, rows), threshold=0.6, width=2, groups=8
    )
    assert collect_row_counts(result_df) == brute_force_clusters(
        rows, Fraction(3, 5), width=2
    )


def test_points_not_covered_by_first_tile_get_correct_components(spark, monkeypatch):
    monkeypatch.setattr(module, "TILE_POINTS", 6)
    variants = [
        replace_random_words(generate_text(0, 80), seed, seed % 8) for seed in range(40)
    ]
    rows = [
        (seed, replace_random_words(text, 100 + seed, 2))
        for seed, text in enumerate(variants * 3)
    ]
    components = {
        doc_id: component
        for doc_id, _, component, _ in brute_force_clusters(rows, width=2)
    }
    assert 3 < len(set(components.values())) < 30
    result_df = jaccard_join(
        create_documents_df(spark, rows), width=2, count_links=False
    )
    assert collect_as_dict(result_df, "doc_id", "component_id") == components


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    docs_df = with_clashing_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    deduped_df = drop_near_duplicates(docs_df)
    rows = deduped_df.collect()
    assert deduped_df.columns == docs_df.columns and all(
        map(has_clashing_columns, rows)
    )
    expected_ids = [1, 3, 3, None, None, 5, 5, 6, 7, 8, 10, 11, 12, 13, -(2**63)]
    assert Counter(row.doc_id for row in rows) == Counter(expected_ids)


def test_heavily_duplicated_row_is_spread_across_chunks_without_losing_links(
    spark, monkeypatch
):
    monkeypatch.setattr(shingle_profiles, "CHUNK_BYTES", 10_000)
    rows = (
        [(7, generate_text(0))] * 300
        + [(None, None)] * 300
        + [(3, f"{generate_text(0)} more"), (1, generate_text(1))]
    )
    chunks_df, _ = shingle_profiles.assign_chunks(create_documents_df(spark, rows))
    assert max(collect_row_counts(chunks_df, "chunk").values()) < 100
    assert collect_row_counts(
        jaccard_join(create_documents_df(spark, rows))
    ) == brute_force_clusters(rows)


def test_duplicates_of_retained_row_are_pruned_before_shuffle(spark):
    rows = [(1, generate_text(0), f"source {number:03}") for number in range(200)]
    null_text_rows = [(None, None, "a")] * 50
    duplicates = [(2, generate_text(0), "b")] * 50
    docs_df = create_df(
        spark,
        rows + null_text_rows + duplicates,
        "doc_id bigint, text string, source string",
    )
    deduped_df = drop_near_duplicates(docs_df.repartition(3))
    assert "row_number(), 1, Partial" in get_physical_plan(deduped_df)
    assert collect_row_counts(deduped_df) == Counter([rows[0], *null_text_rows])


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_documents_df(spark, [])).isEmpty()


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(create_documents_df(spark, []), threshold=0)


@pytest.mark.parametrize("sizes", [(1, 1), (1, 90), (70, 9), (600, 600)])
def test_count_tree_returns_exactly_the_pairs_whose_bound_meets_threshold(sizes):
    rng = np.random.default_rng(0)
    points = [rng.integers(0, 12, (n, 4)).tolist() for n in sizes]
    unique_counts = [rng.integers(0, 3, n) for n in sizes]
    trees = [
        CountTree(np.array(vectors), n_unique)
        for vectors, n_unique in zip(points, unique_counts, strict=True)
    ]

    def is_candidate_pair(a, side, b):
        p, q = points[0][a], points[side][b]
        return 4 * sum(map(min, p, q)) >= 3 * (
            sum(map(max, p, q)) + unique_counts[0][a] + unique_counts[side][b]
        )

    for side, pairs in enumerate(
        [combinations(range(sizes[0]), 2), product(*map(range, sizes))]
    ):
        batches = trees[0].candidates(trees[side], Fraction(3, 4))
        actual = [
            pair if side else tuple(sorted(pair))
            for a, b in batches
            for pair in zip(a, b)
        ]
        assert sorted(actual) == [
            (a, b) for a, b in pairs if is_candidate_pair(a, side, b)
        ]


def test_connected_components_resolves_randomly_ordered_path(spark):
    path = random.Random(0).sample(range(40), 40)
    edges_df = create_df(
        spark, [*pairwise(path), (50, 51), (51, 50), (60, 60)], "a bigint, b bigint"
    )
    roots = collect_as_dict(connected_components(edges_df), "node", "root")
    assert roots == dict.fromkeys(range(1, 40), 0) | {51: 50}
