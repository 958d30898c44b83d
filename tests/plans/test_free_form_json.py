"""Test jobs that process schemaless JSON against pure-Python reference implementations."""

import json
import math
from collections import Counter, defaultdict

import pytest

from docforge.plans import other_documents, staged_documents, steps
from docforge.plans.predictions import predict_rejections
from tests import brute_force
from tests.support import (
    collect_as_dict,
    is_valid_json,
    read_table_rows,
    strict_loads,
    collect_row_counts,
    write_tables,
)


@pytest.fixture(params=["medium", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_valid_docs(data_dir):
    rows = read_table_rows(data_dir, "docs")
    return {
        row["id"]: json.loads(row["jsn"]) for row in rows if is_valid_json(row["jsn"])
    }


def test_null_fields_are_dropped_from_valid_documents_only(spark, folder):
    valid_docs = read_valid_docs(folder)
    rows = staged_documents.sparse_json(spark, folder).collect()
    assert len(rows) == len(read_table_rows(folder, "docs"))
    for doc_id, stripped, n_removed in rows:
        if doc_id in valid_docs:
            assert json.loads(stripped) == brute_force.without_null_fields(
                valid_docs[doc_id]
            )
            assert n_removed == brute_force.count_null_fields(valid_docs[doc_id])
        else:
            assert stripped is None and n_removed is None
    stored_docs = collect_as_dict(
        steps.store_sparse_documents(spark, folder), "id", "jsn"
    )
    assert stored_docs == {row.id: row.stripped for row in rows}


def index_values_by_path_and_type(data_dir):
    """Return document IDs by (path, JSON type), one per value, and the JSON types at each path."""
    doc_ids_by_path_type = defaultdict(list)
    types_by_path = defaultdict(set)
    for doc_id, document in read_valid_docs(data_dir).items():
        for path, value in brute_force.walk(
            document if isinstance(document, dict) else {}
        ):
            doc_ids_by_path_type[path, brute_force.json_type(value)].append(doc_id)
            types_by_path[path].add(brute_force.json_type(value))
    return doc_ids_by_path_type, types_by_path


def test_type_conflicts_reports_documents_with_minority_types(spark, folder):
    doc_ids_by_path_type, types_by_path = index_values_by_path_and_type(folder)
    expected = Counter()
    for path, json_types in types_by_path.items():
        ranked_types = sorted(
            json_types - {"null"},
            key=lambda t: (-len(set(doc_ids_by_path_type[path, t])), t),
        )
        for json_type in ranked_types[1:]:
            expected.update(
                (doc_id, path, json_type, ranked_types[0])
                for doc_id in set(doc_ids_by_path_type[path, json_type])
            )
    assert (
        collect_row_counts(staged_documents.type_conflicts(spark, folder)) == expected
    )


def test_mapping_profile_counts_every_path_and_type(spark, folder):
    doc_ids_by_path_type, types_by_path = index_values_by_path_and_type(folder)
    assert collect_row_counts(staged_documents.mapping_profile(spark, folder)) == {
        (
            path,
            json_type,
            len(doc_ids),
            len(set(doc_ids)),
            min(doc_ids),
            len(types_by_path[path] - {"null"}) > 1,
        ): 1
        for (path, json_type), doc_ids in doc_ids_by_path_type.items()
    }


def test_deeply_nested_document_is_profiled_and_scored(spark, output):
    depth = 12_000
    nested_json = '{"a":%s%s}' % ("[" * depth, "]" * depth)
    data_dir = write_tables(
        output, docs=[(1, nested_json), (2, '{"a":1}'), (3, '{"a":2}')], responses=[]
    )
    path_lengths_df = staged_documents.mapping_profile(spark, data_dir).selectExpr(
        "length(path)", "json_type"
    )
    expected_array_rows = ((len("$.a") + 2 * level, "array") for level in range(depth))
    assert collect_row_counts(path_lengths_df) == Counter(
        [(len("$.a"), "number"), *expected_array_rows]
    )
    assert collect_row_counts(staged_documents.type_conflicts(spark, data_dir)) == {
        (1, "$.a", "array", "number"): 1
    }
    assert collect_as_dict(predict_rejections(spark, data_dir), "id", "risk") == {
        1: 0.5,
        2: 0.5,
        3: 0.5,
    }


def event_document(event):
    timestamp, value = event["ts"], event["value"]
    props = json.loads(event["props"]) if is_valid_json(event["props"]) else None
    fields = {
        "at": timestamp
        and timestamp.isoformat(timespec="microseconds").rstrip("0").rstrip("."),
        "user": event["user_id"],
        "type": event["event_type"],
        "value": value if value is None or math.isfinite(value) else json.dumps(value),
        "props": props if isinstance(props, dict) else None,
    }
    document = brute_force.without_null_fields(fields)
    return event["event_id"], fields["at"], repr(document), len(document)


def test_events_are_serialized_as_single_line_json(spark, folder):
    rows = other_documents.event_documents(spark, folder).collect()
    assert not any("\n" in row.jsn for row in rows)
    actual = Counter(
        (event_id, timestamp, repr(strict_loads(doc_json)), n_fields)
        for event_id, timestamp, doc_json, n_fields in rows
    )
    assert actual == Counter(map(event_document, read_table_rows(folder, "events")))


def test_each_posted_document_has_exactly_one_response_item(spark, folder):
    responses = steps.post_staged_documents(spark, folder).collect()
    items = [
        item["create"] for row in responses for item in json.loads(row.content)["items"]
    ]
    expected_ids = [
        row["id"] for row in read_table_rows(folder, "docs") if row["jsn"] is not None
    ]
    assert sorted(int(item["_id"]) for item in items) == sorted(expected_ids)
