from datetime import datetime

from pyspark.sql import functions as F

from docforge.operators import nesting, shaping
from tests.support import collect_as_dict, create_df, collect_row_counts


def test_nested_values_are_deduplicated_and_sorted_nulls_last(spark):
    rows = [
        (1, "b"),
        (1, None),
        (1, "B"),
        (1, "b"),
        (1, None),
        (2, None),
        (None, "lost"),
    ]
    nested_df = nesting.nest_values(
        create_df(spark, rows, "key int, tag string"), "key", "tag"
    )
    assert collect_as_dict(nested_df, "key", "tag") == {1: ["B", "b", None], 2: [None]}


def test_nested_objects_are_sorted_by_value_with_null_fields_first(spark):
    rows = [(1, "a", 10), (1, "a", 9), (1, "a", 9), (1, None, 99), (1, "a", None)]
    docs_df = shaping.build_documents(
        create_df(spark, rows, "key int, name string, n int"),
        {"name": "name", "n": "n"},
    )
    nested_df = shaping.serialize_documents(nesting.nest_objects(docs_df, "key", "doc"))
    expected = '[{"n":99},{"name":"a"},{"name":"a","n":9},{"name":"a","n":10}]'
    assert collect_as_dict(nested_df, "key", "jsn") == {1: expected}


def test_bridge_join_drops_null_and_dangling_foreign_keys(spark):
    bridge_df = create_df(
        spark, [("a", 1), ("b", 2), ("c", None)], "owner string, tag_id int"
    )
    tags_df = create_df(spark, [(1, None)], "id int, value string")
    joined_df = nesting.join_bridge_table(bridge_df, tags_df, "tag_id")
    assert collect_row_counts(joined_df, "owner", "value") == {("a", None): 1}


def test_children_can_be_required_or_optional(spark):
    parents_df = create_df(spark, [(1,), (2,)], "key int")
    children_df = create_df(
        spark, [(1, ["x"]), (3, ["y"])], "key int, tags array<string>"
    )
    assert collect_as_dict(
        nesting.attach_required(parents_df, children_df, "key"), "key", "tags"
    ) == {1: ["x"]}
    optional_df = nesting.attach_optional(parents_df, children_df, "key")
    assert collect_as_dict(optional_df, "key", "tags") == {1: ["x"], 2: None}


def test_serialization_preserves_microseconds_in_nested_timestamps(spark):
    df = create_df(spark, [(datetime(2024, 1, 2, 3, 4, 5, 60),)], "at timestamp_ntz")
    fields = {
        "list": F.array(F.struct("at"), F.lit(None)),
        "by_name": F.create_map(F.lit("k"), "at"),
        "absent": F.when(F.lit(False), F.struct("at")),
    }
    doc_json = (
        shaping.serialize_documents(shaping.build_documents(df, fields)).first().jsn
    )
    timestamp_json = '"2024-01-02T03:04:05.00006"'
    assert doc_json == '{"list":[{"at":%s},null],"by_name":{"k":%s}}' % (
        timestamp_json,
        timestamp_json,
    )
