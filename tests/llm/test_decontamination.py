import pyarrow as pa
import pytest

from docforge.llm.decontamination import (
    ContainmentIndex,
    drop_contaminated,
    find_benchmark_items,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    replace_random_words,
    has_clashing_columns,
    generate_text,
    compute_shingle_set,
    with_clashing_columns,
)
from tests.support import get_physical_plan, create_df

ITEM_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEMS = [
    (n_words, generate_text(1000 + n_words, n_words))
    for n_words in (5, 6, 8, 14, 30, 60, 400)
]
EDGE_CASE_ITEMS = [
    (-1, None),
    (-2, " "),
    (-3, "TWO words"),
    (-4, generate_text(4)),
    (-4, generate_text(4)),
    (-4, generate_text(3)),
]


def brute_force_contamination(text, items):
    doc_shingles = compute_shingle_set(text)
    containments = (
        (i, len(s & doc_shingles) / len(s))
        for i, item in items
        if (s := compute_shingle_set(item))
    )
    return sorted(
        {
            (item_id, containment)
            for item_id, containment in containments
            if containment >= 0.75
        }
    )


@pytest.mark.parametrize("block_bytes", [2**20, 2000])
def test_injected_items_and_edge_cases_match_brute_force(spark, block_bytes):
    injected_rows = [
        (
            n_words,
            f"{generate_text(n_words, n_words)} {replace_random_words(item, n_words, n_edits)} {generate_text(2, 9)}",
        )
        for _, item in BENCHMARK_ITEMS
        for n_words in (0, 50, 700, 9000)
        for n_edits in (0, 1, 3)
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS + injected_rows)
    )
    items = BENCHMARK_ITEMS + EDGE_CASE_ITEMS
    rows = find_benchmark_items(
        docs_df, create_df(spark, items, ITEM_SCHEMA), block_bytes=block_bytes
    ).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS + injected_rows) and all(
        map(has_clashing_columns, rows)
    )
    for row in rows:
        assert row.benchmark_items == brute_force_contamination(row.text, items)


def test_miss_rate_stays_within_bound_for_short_signatures():
    items = [generate_text(seed, 20) for seed in range(400)]
    texts = [
        f"{item.rsplit(maxsplit=4)[0]} {generate_text(1000 + seed, 700)}"
        for seed, item in enumerate(items)
    ]
    index = ContainmentIndex(
        pa.table({"item_id": range(400), "text": items}), 0.75, 5, miss_rate=0.2
    )
    n_missed = sum(not matches for matches in index.search(pa.array(texts)).to_pylist())
    assert 0 < n_missed < 0.2 * len(texts)


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark):
    docs_df = with_clashing_columns(
        create_df(spark, EDGE_CASE_DOCUMENTS, "doc_id bigint, text string")
    )
    clean_df = drop_contaminated(
        docs_df, create_df(spark, [(None, generate_text(1, 20))], ITEM_SCHEMA)
    )
    assert clean_df.collect() == [
        row for row in docs_df.collect() if row.text != generate_text(1)
    ]
    assert clean_df.columns == docs_df.columns and "Exchange" not in get_physical_plan(
        clean_df
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert drop_contaminated(
        create_documents_df(spark, []), create_df(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
    ).isEmpty()
    assert (
        drop_contaminated(
            create_documents_df(spark, BENCHMARK_ITEMS),
            create_df(spark, [], ITEM_SCHEMA),
        ).count()
        == 7
    )
