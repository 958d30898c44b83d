import random
from collections import Counter
from itertools import combinations_with_replacement, pairwise

import pytest

from docforge.llm.corpus import doc_key
from docforge.llm.line_dedup import remove_duplicate_runs
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    has_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_as_dict, collect_row_counts


def brute_force_line_dedup(texts, min_lines, min_words):
    """Yield each text in order, removing previously seen runs of at least `min_lines` lines or `min_words` words."""
    seen = set()
    for text in texts:
        lines, removed = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for first, last in combinations_with_replacement(nonblank_indices, 2):
            run = tuple(
                line.strip() for line in lines[first : last + 1] if line.strip()
            )
            if run in seen and (
                len(run) >= min_lines or len(" ".join(run).split()) >= min_words
            ):
                removed.update(range(first, last + 1))
            seen.add(run)
        for prev_index, next_index in pairwise(nonblank_indices):
            if {prev_index, next_index} <= removed:
                removed.update(range(prev_index, next_index))
        yield "\n".join(line for i, line in enumerate(lines) if i not in removed)


@pytest.mark.parametrize("min_lines, min_words", [(1, 50), (3, 50), (5, 7)])
def test_random_lines_match_brute_force(spark, min_lines, min_words):
    rng = random.Random(0)
    lines = ["a", " a\r", "b", "c", "d d", "e e e", "f f f f f f f", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(16))) for _ in range(80)]
    deduped_df = remove_duplicate_runs(
        create_documents_df(spark, list(enumerate(texts))), min_lines, min_words
    )
    assert collect_as_dict(deduped_df, "doc_id", "text") == dict(
        enumerate(brute_force_line_dedup(texts, min_lines, min_words))
    )


def test_removes_duplicate_passage_from_later_documents_for_any_line_length(spark):
    rows = [
        (
            10 * per_line + copy_index,
            f"Home\nabove {copy_index}\n{generate_text(per_line, 51, per_line)}\nbelow {copy_index}",
        )
        for per_line in (5, 30, 60)
        for copy_index in range(3)
    ]
    deduped_texts = collect_as_dict(
        remove_duplicate_runs(create_documents_df(spark, rows)), "doc_id", "text"
    )
    for doc_id, text in rows:
        copy_index = doc_id % 10
        assert deduped_texts[doc_id] == (
            f"Home\nabove {copy_index}\nbelow {copy_index}" if copy_index else text
        )


def test_returns_all_edge_case_rows(spark):
    docs_df = with_clashing_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    rows = remove_duplicate_runs(docs_df).collect()
    last_line = generate_text(14).rpartition("\n")[2]
    changed_texts = {
        (2, generate_text(1)): "",
        (3, generate_text(3)): "",
        EDGE_CASE_DOCUMENTS[-1]: f"{last_line} more",
    }
    expected = Counter(
        (row[0], changed_texts.get(row, row[1])) for row in EDGE_CASE_DOCUMENTS
    )
    assert Counter((row.doc_id, row.text) for row in rows) == expected
    assert all(map(has_clashing_columns, rows))


def test_breaks_doc_id_ties_by_text_hash(spark):
    docs_df = create_documents_df(
        spark, [(1, f"{generate_text(0)}\n{suffix}") for suffix in "ab"]
    )
    first, second = (row.text for row in docs_df.orderBy(doc_key()).collect())
    assert collect_row_counts(remove_duplicate_runs(docs_df), "text") == {
        (first,): 1,
        (second[-1],): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_runs(create_documents_df(spark, [])).isEmpty()
