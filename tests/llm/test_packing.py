from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docforge.llm.packing import fill_batches, optimal_boundaries, plan_batches
from docforge.llm.tokens import Tokenizer
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import evaluate_expression, collect_row_counts

ROWS = EDGE_CASE_DOCUMENTS + [
    (100 + seed, generate_text(seed, seed)) for seed in range(150)
]
PACKING_LIMITS = {"max_length": 256, "n_buckets": 4, "token_budget": 1000}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="module")
def plan(spark, tokenizer):
    return plan_batches(
        with_clashing_columns(create_documents_df(spark, ROWS)),
        tokenizer,
        **PACKING_LIMITS,
    )


def compute_padded_size(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 50), min_size=1, max_size=10),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    *shorter, longest = sorted(histogram)
    candidates = combinations(shorter, min(n_buckets - 1, len(shorter)))
    boundaries = optimal_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets and boundaries == sorted(set(boundaries))
    min_padded_size = min(
        compute_padded_size(histogram, [*candidate, longest])
        for candidate in candidates
    )
    assert compute_padded_size(histogram, boundaries) == min_padded_size


def test_per_word_token_count_matches_full_text_encoding(spark, tokenizer):
    fragments = [
        "",
        " ",
        "  ",
        "\n",
        "a",
        "'s",
        "é",
        "1",
        "!",
        " ",
        " ",
        "<|endoftext|>",
    ]
    texts = [
        None,
        *(
            f"{a}{b} {c}{d}"
            for a in fragments
            for b in fragments
            for c in fragments
            for d in fragments
        ),
    ]
    encode = tokenizer.encoding().encode_ordinary
    assert evaluate_expression(spark, tokenizer.count, texts) == [
        len(encode(text or "")) + 1 for text in texts
    ]


def test_very_long_words_and_whitespace_runs_round_trip(spark, tokenizer):
    texts = ["a " + "ab" * 600_000, "\n" * 1_100_000 + "a"]
    encoded = evaluate_expression(spark, tokenizer.encode, texts)
    assert [tokenizer.encoding().decode(ids[:-1]) for ids in encoded] == texts
    assert evaluate_expression(spark, tokenizer.count, texts) == list(map(len, encoded))


def test_batches_are_filled_to_budget_and_numbered_consecutively(plan):
    rows = plan.collect()
    boundaries = optimal_boundaries(
        Counter(row.n_tokens for row in rows), PACKING_LIMITS["n_buckets"]
    )
    first_batch_id = 0
    for bucket, boundary in enumerate(boundaries):
        bucket_rows = [
            row
            for row in rows
            if boundary == min(b for b in boundaries if b >= row.n_tokens)
        ]
        assert {(row.bucket, row.padded_length) for row in bucket_rows} == {
            (bucket, boundary)
        }
        positions = sorted(
            (row.batch_id - first_batch_id, row.slot) for row in bucket_rows
        )
        assert positions == [
            divmod(k, PACKING_LIMITS["token_budget"] // boundary)
            for k in range(len(bucket_rows))
        ]
        first_batch_id += positions[-1][0] + 1


def test_filled_batches_contain_every_token_exactly_once(spark, plan, tokenizer):
    encode = tokenizer.encoding().encode_ordinary
    eot_token = tokenizer.end_of_text
    max_length = PACKING_LIMITS["max_length"]
    expected, actual = Counter(), Counter()
    for doc_id, text in ROWS:
        ids = (*encode(text or ""), eot_token)
        expected.update(
            (doc_id, ids[start : start + max_length])
            for start in range(0, len(ids), max_length)
        )
    for batch in fill_batches(
        create_documents_df(spark, ROWS), plan, tokenizer
    ).collect():
        assert len(set(map(len, batch.tokens))) == 1
        for doc_id, length, tokens in zip(
            batch.doc_ids, batch.lengths, batch.tokens, strict=True
        ):
            assert set(tokens[length:]) <= {eot_token}
            actual[doc_id, tuple(tokens[:length])] += 1
    assert actual == expected


def test_plan_is_independent_of_row_order(spark, plan, tokenizer):
    docs_df = create_documents_df(spark, ROWS).orderBy(F.desc("text"))
    assert collect_row_counts(
        plan_batches(docs_df, tokenizer, **PACKING_LIMITS)
    ) == collect_row_counts(plan)


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert plan_batches(create_documents_df(spark, []), tokenizer).isEmpty()
