"""Bulk API helpers for building action lines and classifying responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docforge.functions.columns import ColumnOrName, as_column, is_true
from docforge.functions.json_text import STRICT_JSON_OPTIONS, is_json, json_string

# Bulk API status codes, used for both whole requests and individual response items.
OK = 200
CREATED = 201
BAD_REQUEST = 400
NOT_FOUND = 404
CONFLICT = 409
TOO_MANY_REQUESTS = 429
SERVER_ERROR = 500
STORED_STATUSES = (OK, CREATED, CONFLICT)

OUTCOMES = ("ok", "item_errors", "unparseable", "http_error")
FATAL_OUTCOMES = ("unparseable", "http_error")


def build_action_line(
    index: str | Column,
    doc_id: ColumnOrName | None = None,
    action: str | Column = "create",
) -> Column:
    """A line such as `{ "create": { "_index": "cards", "_id": "17" } }`, with its line feed.

    `index` and `action` are values, or columns where they differ from row to row.
    """
    parts = [
        F.lit('{ "'),
        F.lit(action),
        F.lit('": { "_index": '),
        json_string(F.lit(index)),
    ]
    if doc_id is not None:
        parts += [F.lit(', "_id": '), json_string(as_column(doc_id).cast("string"))]
    return F.concat(*parts, F.lit(" } }\n"))


def is_http_error(status: ColumnOrName) -> Column:
    """Check whether the whole request failed: any status but 200, even 201 or null (timeout)."""
    return ~as_column(status).eqNullSafe(OK)


def has_item_errors(content: ColumnOrName) -> Column:
    """Check whether a valid JSON body's top-level `errors` is true (not the string "true")."""
    errors_flag = F.from_json(content, "errors boolean", STRICT_JSON_OPTIONS)["errors"]
    # Check for the substring first to avoid parsing fully successful responses.
    return is_true(as_column(content).contains("true") & errors_flag)


def classify_response(status: ColumnOrName, content: ColumnOrName) -> Column:
    """Classify a response as one of `OUTCOMES`. The body is only parsed for status 200."""
    return (
        F.when(is_http_error(status), "http_error")
        .when(as_column(content).isNull(), "ok")
        .when(~is_json(content), "unparseable")
        .when(has_item_errors(content), "item_errors")
        .otherwise("ok")
    )


def is_fatal(outcome: ColumnOrName) -> Column:
    """Check whether an outcome leaves the indexing status of the request's documents unknown."""
    return as_column(outcome).isin(*FATAL_OUTCOMES)


def is_stored(item_status: ColumnOrName) -> Column:
    """Check whether an item's document is in the index: created, replaced or already present."""
    return as_column(item_status).isin(*STORED_STATUSES)


def is_action_applied(action: ColumnOrName, item_status: ColumnOrName) -> Column:
    """Check whether the document is absent after a delete, or present after any other action."""
    is_absent = as_column(item_status).isin(OK, NOT_FOUND)
    return F.when(as_column(action) == "delete", is_absent).otherwise(
        is_stored(item_status)
    )


def is_transient(status: ColumnOrName) -> Column:
    """Check whether a status is retryable."""
    return (as_column(status) == TOO_MANY_REQUESTS) | (
        as_column(status) >= SERVER_ERROR
    )


def is_client_error(status: ColumnOrName) -> Column:
    """Check whether a status is a non-retryable client error."""
    return (as_column(status) >= BAD_REQUEST) & ~is_transient(status)
