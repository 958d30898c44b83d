import pytest

from docforge.operators import responses as triage
from docforge.operators.delivery_history import error_reason_groups
from docforge.sources.schemas import RESPONSES
from tests.awkward_tables import at, item, reply
from tests.support import collect_as_dict, create_df, collect_row_counts

# All responses in this module, including the malformed ones, are synthetic test data.
OUTCOME_CASES = [
    (200, '{"errors":false,"items":[{"create":{"status":400}}]}', "ok"),
    (200, ' {\n"errors" : true }', "item_errors"),
    (200, '{"\\u0065rrors":true}', "item_errors"),
    (200, '{"errors":true,"took":1,"took":2}', "item_errors"),
    (200, '{"errors":"true"}', "ok"),
    (200, '{"errors":[true]}', "ok"),
    (200, '{"Errors":true}', "ok"),
    (200, '{"inner":{"errors":true}}', "ok"),
    (200, '[{"errors":true}]', "ok"),
    (200, "true", "ok"),
    (200, None, "ok"),
    (200, "", "unparseable"),
    (200, "<html>", "unparseable"),
    (200, '{"errors":true,"items":[', "unparseable"),
    (200, '{"errors":true} {}', "unparseable"),
    (201, "{}", "http_error"),
    (503, "<html>", "http_error"),
    (None, None, "http_error"),
]


def create_response_log(spark, *responses):
    """Create a response log with ascending response IDs and descending batch IDs."""
    rows = [
        (i, "cards", 100 - i, at(i), *response) for i, response in enumerate(responses)
    ]
    return create_df(spark, rows, RESPONSES)


def test_responses_are_classified_by_first_matching_outcome(spark):
    classified_df = triage.classify_responses(
        create_response_log(spark, *(case[:2] for case in OUTCOME_CASES))
    )
    assert set(
        collect_row_counts(classified_df, "status", "content", "outcome")
    ) == set(OUTCOME_CASES)


def test_require_success_reports_fatal_response_with_lowest_batch_id(spark):
    log_df = create_response_log(spark, (503, "later"), (200, "<html>"), (200, "{}"))
    with pytest.raises(
        triage.BulkResponseError, match="status 200: <html>\n.*rerun"
    ) as exc_info:
        triage.require_success(log_df)
    assert exc_info.value.batch_id == 99


def test_require_success_allows_item_errors(spark):
    log_df = create_response_log(spark, (200, reply(item("1", 400))), (200, None))
    assert triage.require_success(log_df) is log_df


def test_response_items_require_single_action_with_integer_status(spark):
    raw_items = [
        '"{\\"create\\":{\\"status\\":201}}"',
        '[{"create":{"status":201}}]',
        '{"create":{"status":201.0}}',
        '{"create":{"status":2e2}}',
        '{"create":{"status":true}}',
        '{"create":{"Status":201}}',
        '{"create":{"status":201},"index":null}',
        '{"create":null}',
        '{"":{"status":-1,"_id":"\\u00e9"}}',
        '{"update":{"_id":{"a":"1"},"status":200}}',
    ]
    items_df = triage.response_items(
        create_response_log(spark, (200, '{"items":[%s]}' % ",".join(raw_items)))
    )
    assert collect_row_counts(items_df, "pos", "action", "doc_id", "item_status") == {
        (8, "", "é", -1): 1,
        (9, "update", None, 200): 1,
    }


def test_duplicate_json_keys_do_not_drop_items(spark):
    duplicate_key_item = '{"create":{"_id":"1","status":201,"shards":{"n":1,"n":1}}}'
    body = (
        '{"took":1,"took":2,"items":[%s,{"create":{"_id":"2","status":409}}]}'
        % duplicate_key_item
    )
    items_df = triage.response_items(create_response_log(spark, (200, body)))
    assert collect_as_dict(items_df, "doc_id", "item_status") == {"1": 201, "2": 409}


def test_item_and_error_json_is_preserved_verbatim(spark):
    numeric_fields = '"huge":1e400,"long":%s,"fine":-0.10000000000000000001' % (
        "9" * 45
    )
    errors = [
        '{"type":"t","reason":"~r \\"#1.5\\"","k":1,"k":2,%s}' % numeric_fields,
        '"#1"',
        "1.50",
        "[]",
    ]
    raw_items = [
        '{"index":{"_index":"i","_id":"d","status":400,"error":%s}}' % error
        for error in errors
    ]
    log_df = create_response_log(
        spark, (200, '{"errors":true,"items":[%s]}' % ",".join(raw_items))
    )
    items = triage.failed_items(log_df).orderBy("pos").collect()
    assert [(row.item, row.error) for row in items] == list(
        zip(raw_items, errors, strict=True)
    )
    assert (items[0].error_type, items[0].error_reason) == ("t", '~r "#1.5"')


def test_failed_items_includes_all_actions_unless_filtered(spark):
    log_df = create_response_log(
        spark,
        (200, reply(item("1", 201), item("2", 400), item("3", 200, None, "index"))),
    )
    assert collect_as_dict(triage.failed_items(log_df), "doc_id", "pos") == {
        "2": 1,
        "3": 2,
    }
    assert collect_as_dict(triage.failed_items(log_df, ["index"]), "doc_id", "pos") == {
        "3": 2
    }


def test_error_reasons_are_grouped_by_template(spark):
    reasons = [
        "field [score] can't hold 'high'",
        "field [size.w] can't hold 'wide'",
        "no copy of shard 1 on node-6.search.invalid",
        "no copy of shard 12 on node-1.search.invalid:9300",
        "the index is closed",
    ]
    rejected_items = [
        item(str(i), 400, {"reason": reason}) for i, reason in enumerate(reasons)
    ]
    log_df = create_response_log(
        spark,
        (200, reply(*rejected_items, item("5", 400, reasons[-1]), item("6", 400))),
    )
    groups_df = error_reason_groups(triage.failed_items(log_df))
    assert collect_row_counts(groups_df, "template", "n_items", "example_reason") == {
        ("field [<value>] can't hold <text>", 2, reasons[0]): 1,
        ("no copy of shard <number> on <host>", 2, reasons[2]): 1,
        ("the index is closed", 2, reasons[4]): 1,
    }
