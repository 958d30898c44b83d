"""Tests for replaying and tracing archived requests, checked against a pure-Python reference."""

import json
from collections import Counter, defaultdict

import pytest

from docforge.plans.replays import replay_bulk_files, trace_refused_actions
from tests.awkward_tables import at, item, reply
from tests.support import (
    collect_as_dict,
    is_valid_json,
    read_table_rows,
    collect_row_counts,
    write_tables,
)


def make_action_line(action, doc_id=None):
    return json.dumps({action: {"_index": "i", "_id": doc_id}})


# Synthetic, deliberately corrupted bulk files and their responses.
BULK_FILES = {
    1: [
        make_action_line("create", "a"),
        '{"v":1}',
        make_action_line("create", "a"),
        '{"v":2}',
        make_action_line("index", "b"),
        "{}",
        "",
    ],
    2: [
        make_action_line("delete", "b") + "\r",
        make_action_line("create", "b"),
        '{"v":3}\r',
        make_action_line("index", 7),
        "{}",
        "",
    ],
    3: [
        "{}",
        make_action_line("index", "a"),
        make_action_line("delete"),
        "{}",
        "",
        make_action_line("index", "a"),
        "[]",
        make_action_line("delete", "a"),
    ],
    4: [
        ' {"\\u0069ndex":{"_id":"c","_index":"i"}}',
        '{"index":{"_index":5}}',
        make_action_line("create", "d"),
        "",
    ],
}
RESPONSES = [
    (
        1,
        "i",
        2,
        at(0),
        200,
        reply(item("b", 404), item("x", 429), item("made up", 400, {"type": "bad"})),
    ),
    (2, "i", 2, at(0), 200, reply(item("b", 503), item("x", 503), {})),
    (3, "i", 3, at(0), 200, reply(item("a", 400), item(None, 409), item("a", 400))),
    (4, "i", 1, at(0), 200, reply(item("a", 400))),
    (5, "i", 99, at(0), 200, reply(item("a", 400))),
    (6, "i", 1, at(0), 503, None),
]


@pytest.fixture(scope="module")
def damaged(tmp_path_factory):
    files = [
        (5, None),
        (6, ""),
        *((file_id, "\n".join(lines)) for file_id, lines in BULK_FILES.items()),
    ]
    return write_tables(
        tmp_path_factory.mktemp("damaged"),
        bulk_files=files,
        file_responses=RESPONSES * 2,
    )


@pytest.fixture(params=["medium", "damaged", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def parse_json_object(text):
    value = json.loads(text) if is_valid_json(text) else None
    return value if isinstance(value, dict) else None


def only_member(value):
    entries = list(value.items()) if isinstance(value, dict) else []
    return (
        entries[0]
        if len(entries) == 1 and isinstance(entries[0][1], dict)
        else (None, {})
    )


def get_string_field(value, key):
    return (
        value[key]
        if isinstance(value, dict) and isinstance(value.get(key), str)
        else None
    )


def parse_action(line):
    action, metadata = only_member(parse_json_object(line))
    if (
        action in ("create", "index", "delete")
        and get_string_field(metadata, "_index") is not None
    ):
        return action, metadata["_index"], get_string_field(metadata, "_id")
    return None


def read_actions_by_file(input_dir):
    actions_by_file = defaultdict(list)
    for file in sorted(
        read_table_rows(input_dir, "bulk_files"), key=lambda row: row["file_id"]
    ):
        lines = (file["body"] or "").split("\n")[:-1]
        for line_no, (line, next_line) in enumerate(zip(lines, [*lines[1:], None]), 1):
            if action := parse_action(line):
                jsn = (
                    None
                    if action[0] == "delete" or parse_action(next_line)
                    else next_line
                )
                actions_by_file[file["file_id"]].append(
                    (file["file_id"], line_no, *action, jsn)
                )
    return actions_by_file


def test_replay_matches_applying_actions_sequentially(spark, folder):
    index = {}
    for actions in read_actions_by_file(folder).values():
        for file_id, line_no, action, index_name, doc_id, jsn in actions:
            key = (file_id, line_no) if doc_id is None else (index_name, doc_id)
            if action == "delete":
                index.pop(key, None)
            elif parse_json_object(jsn) is not None and (
                action == "index" or key not in index
            ):
                index[key] = file_id, line_no, index_name, doc_id, jsn
    assert collect_row_counts(replay_bulk_files(spark, folder)) == Counter(
        index.values()
    )


def test_rejected_actions_are_matched_by_position(spark, folder):
    actions_by_file = read_actions_by_file(folder)
    results_by_action = defaultdict(list)
    responses = read_table_rows(folder, "file_responses")
    for response in sorted(
        responses, key=lambda row: (row["received_at"], row["response_id"])
    ):
        items = (parse_json_object(response["content"]) or {}).get("items")
        actions = actions_by_file[response["batch_id"]]
        if (
            response["status"] == 200
            and isinstance(items, list)
            and len(items) == len(actions)
        ):
            for action, (_, result) in zip(actions, map(only_member, items)):
                if type(result.get("status")) is int:
                    error_fields = (
                        get_string_field(result.get("error"), key)
                        for key in ("type", "reason")
                    )
                    results_by_action[action].append((result["status"], *error_fields))
    expected = Counter()
    for action, results in results_by_action.items():
        success_statuses = (200, 404) if action[2] == "delete" else (200, 201, 409)
        if all(status not in success_statuses for status, _, _ in results):
            expected[(*action[:-1], *results[-1], action[-1])] += 1
    assert collect_row_counts(trace_refused_actions(spark, folder)) == expected


def test_skipped_lines_and_unmatched_responses_are_reported(spark, damaged, output):
    replay_bulk_files(spark, damaged, output)
    skipped_df = spark.read.parquet(f"{output}/skipped_lines")
    assert set(collect_row_counts(skipped_df, "file_id", "line_no", "problem")) == {
        (3, 1, "unpaired_document"),
        (3, 2, "unpaired_action"),
        (3, 4, "unpaired_document"),
        (3, 5, "unreadable"),
        (3, 6, "unpaired_action"),
        (3, 7, "unreadable"),
        (3, 8, "cut_off"),
        (4, 3, "unpaired_action"),
    }
    trace_refused_actions(spark, damaged, output)
    unmatched_df = spark.read.parquet(f"{output}/unmatched_responses")
    assert collect_as_dict(unmatched_df, "response_id", "n_actions") == {4: 3, 5: None}
