import json
import random

import pytest

from docforge.operators import batching
from tests.support import (
    collect_as_dict,
    get_physical_plan,
    create_df,
    collect_row_counts,
)

LONG_MAX = 2**63 - 1
ACTION_LINE = '{ "create": { "_index": "cards" } }\n'


def create_docs_df(spark, rows):
    return create_df(spark, rows, "id bigint, jsn string")


@pytest.mark.parametrize(
    ("ids", "expected"),
    [
        ([5, 4, 3, 2, 1], [(0, 1, 2), (1, 3, 4), (2, 5, 5)]),
        ([11, 12, 13, 14], [(0, 11, 12), (1, 13, 14)]),
        ([1, 2, 5, 6, 7], [(0, 1, 2), (2, 5, 6), (3, 7, 7)]),
        (
            [-LONG_MAX, LONG_MAX],
            [(0, -LONG_MAX, -LONG_MAX), (LONG_MAX, LONG_MAX, LONG_MAX)],
        ),
    ],
)
def test_batches_are_disjoint_id_ranges(spark, ids, expected):
    requests_df = batching.request_batches(
        create_docs_df(spark, [(i, "{}") for i in ids]), "cards", 2
    )
    assert (
        sorted(
            collect_row_counts(
                requests_df, "batch_id", "first_id", "last_id"
            ).elements()
        )
        == expected
    )


def test_request_body_contains_documents_verbatim_in_id_order(spark):
    docs_df = create_docs_df(
        spark, [(10, "{}"), (9, "two\nlines"), (1, None), (11, "")]
    )
    (batch,) = batching.request_batches(docs_df, "cards").collect()
    assert (
        batch.request == f"{ACTION_LINE}two\nlines\n{ACTION_LINE}{{}}\n{ACTION_LINE}\n"
    )
    assert batch.n_docs == 3


def test_index_names_and_ids_are_escaped(spark):
    docs_df = create_df(
        spark, [('a"\n', "{\r\n}"), ("b", None)], "key string, jsn string"
    )
    framed = collect_as_dict(
        batching.frame_actions(docs_df, "jsn", 'x"\\', "key"), "key", "framed"
    )
    action, document, remainder = framed['a"\n'].split("\n")
    assert json.loads(action) == {"create": {"_index": 'x"\\', "_id": 'a"\n'}}
    assert (document, remainder, framed["b"]) == ("{  }", "", None)


def test_delete_action_has_no_document_line(spark):
    rows = [("1", "delete", None), ("2", "index", "{}")]
    changes_df = create_df(spark, rows, "key string, action string, jsn string")
    assert collect_as_dict(
        batching.frame_changes(changes_df, "cards", "key"), "key", "framed"
    ) == {
        "1": '{ "delete": { "_index": "cards", "_id": "1" } }\n',
        "2": '{ "index": { "_index": "cards", "_id": "2" } }\n{}\n',
    }


@pytest.mark.parametrize("size", [0, -1])
def test_rejects_non_positive_batch_size(spark, size):
    with pytest.raises(ValueError, match="batch_size"):
        batching.request_batches(create_docs_df(spark, []), "cards", size)


def test_progress_is_clamped_to_max_id(spark):
    progress_df = batching.batch_progress(
        create_docs_df(spark, [(i, None) for i in (1, 2, 5, 6, 7)]), 2
    )
    actual = collect_row_counts(
        progress_df, "batch_id", "first_id", "last_id", "n_rows", "n_empty_before"
    )
    assert sorted(actual.elements()) == [
        (0, 1, 2, 2, 0),
        (2, 5, 6, 2, 1),
        (3, 7, 7, 1, 0),
    ]


def test_requests_are_packed_greedily_up_to_byte_limit(spark):
    rng, max_bytes = random.Random(0), 200
    rows = [
        (doc_id, "é" * rng.choice([0, 5, 31, 32, 63, 150])) for doc_id in range(120)
    ]
    expected = {}
    for doc_id, text in rows:
        bodies, lines = expected.setdefault(doc_id // 50, []), f"{ACTION_LINE}{text}\n"
        if bodies and len((bodies[-1] + lines).encode()) <= max_bytes:
            bodies[-1] += lines
        else:
            bodies.append(lines)
    requests_df = batching.byte_limited_batches(
        create_docs_df(spark, rows), "cards", max_bytes, batch_size=50
    )
    assert collect_row_counts(requests_df, "batch_id", "piece", "request") == {
        (batch_id, piece_index, body): 1
        for batch_id, bodies in expected.items()
        for piece_index, body in enumerate(bodies)
    }


def test_keyset_page_skips_id_gaps_without_full_sort(spark):
    docs_df = create_docs_df(spark, [(doc_id, None) for doc_id in (90, 1, 7, 50, 3)])
    page_df = batching.keyset_page(docs_df, ["id", "pos"], start=2, count=3)
    assert "TakeOrderedAndProject" in get_physical_plan(page_df)
    assert collect_as_dict(page_df, "id", "pos") == {3: 1, 7: 2, 50: 3}
