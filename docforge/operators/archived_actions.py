"""Parse, validate and replay archived bulk requests, including malformed ones.

Each archive has a `body` and a unique `file_id` that increases in write order. Lines are
newline-terminated and numbered from 1. An action line is a valid JSON object whose only key,
`create`, `index` or `delete`, maps to an object with a string `_index`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docforge.functions.bulk import is_action_applied
from docforge.functions.columns import is_true, let
from docforge.functions.json_text import (
    is_json_object,
    parse_single_key_object,
    tag_scalars,
    parse_tagged_string,
)
from docforge.operators.joins import lookup

ACTIONS = ("create", "index", "delete")
LINE_KEY = ["file_id", "line_no"]

# Avoids parsing most documents: the first key must be an action or contain an escape sequence,
# which could encode one.
_ACTION_PREFILTER_PATTERN = rf'\A\s*+\{{\s*+"(?:(?:{"|".join(ACTIONS)})"|[^"\\]*+\\)'


def _parse_action(line: Column) -> Column:
    """Parse an action line into `action`, `index_name` and `doc_id`. Other lines yield null."""

    def to_action_struct(entry: Column) -> Column:
        action = F.struct(
            entry["key"].alias("action"),
            parse_tagged_string(entry["value"]["_index"]).alias("index_name"),
            parse_tagged_string(entry["value"]["_id"]).alias("doc_id"),
        )
        return F.when(
            action["action"].isin(*ACTIONS) & action["index_name"].isNotNull(), action
        )

    parsed = let(
        parse_single_key_object(tag_scalars(line), "_index", "_id"), to_action_struct
    )
    return F.when(line.rlike(_ACTION_PREFILTER_PATTERN) & is_json_object(line), parsed)


def _split_lines(files: DataFrame) -> DataFrame:
    """Split each file into complete `lines`, their `parsed` actions and the unterminated `rest`."""
    segments = F.col("pieces")
    return (
        files.select(
            "file_id", F.split(F.coalesce("body", F.lit("")), "\n").alias("pieces")
        )
        .withColumns(
            {
                "lines": F.slice(segments, 1, F.size(segments) - 1),
                "rest": F.element_at(segments, -1),
            }
        )
        .select(
            "file_id",
            "lines",
            "rest",
            F.transform("lines", _parse_action).alias("parsed"),
        )
    )


def _get_document_line(pos: Column) -> Column:
    """Return the line after the create or index action at `pos`, unless it is also an action."""
    expects_document = F.get("parsed", pos)["action"] != "delete"
    return F.when(
        expects_document & F.get("parsed", pos + 1).isNull(), F.get("lines", pos + 1)
    )


def actions_by_file(files: DataFrame) -> DataFrame:
    """Return the ordered `actions` array per `file_id`, including actions with no valid document.

    Each action has `line_no`, `action`, `index_name`, `doc_id`, and the following line as `jsn`.
    """

    def add_line_fields(action: Column, pos: Column) -> Column:
        return action.withField("line_no", pos + 1).withField(
            "jsn", _get_document_line(pos)
        )

    actions = F.array_compact(F.transform("parsed", add_line_fields))
    return _split_lines(files).select("file_id", actions.alias("actions"))


def validate_lines(files: DataFrame) -> DataFrame:
    """Return one row per valid action, with its document in `jsn`, and one per invalid line.

    An invalid line has its text in `line` and a `problem`: `unpaired_action`, `unpaired_document`,
    `unreadable` or, for text after the last newline, `cut_off`.
    """

    def is_document(line: Column, action: Column) -> Column:
        return action.isNull() & is_json_object(line)

    def validate_line(line: Column, pos: Column) -> Column:
        action = F.get("parsed", pos)
        is_delete = action["action"] == "delete"
        is_valid = is_delete | is_true(F.get("documents", pos + 1))
        problem = (
            F.when(pos == F.size("lines"), F.when(line != "", "cut_off"))
            .when(action.isNotNull(), F.when(~is_valid, "unpaired_action"))
            .when(~F.get("documents", pos), "unreadable")
            .when(_get_document_line(pos - 1).isNull(), "unpaired_document")
        )
        return F.struct(
            (pos + 1).alias("line_no"),
            *(action[name].alias(name) for name in ("action", "index_name", "doc_id")),
            F.when(is_valid, _get_document_line(pos)).alias("jsn"),
            problem.alias("problem"),
            line.alias("line"),
        )

    split_df = _split_lines(files).withColumn(
        "documents", F.zip_with("lines", "parsed", is_document)
    )
    all_lines = F.array_append("lines", F.col("rest"))
    lines_df = split_df.select(
        "file_id", F.inline(F.transform(all_lines, validate_line))
    )
    has_problem = F.col("problem").isNotNull()
    result_df = lines_df.where(has_problem | F.col("action").isNotNull())
    return result_df.withColumn("line", F.when(has_problem, F.col("line")))


def replay_actions(actions: DataFrame) -> DataFrame:
    """Replay valid actions in order on an empty index and return those whose documents remain.

    An index or delete supersedes all earlier actions on a document. The effective action is the
    last of these if it is an index, or otherwise the first create after it. Both are computed by
    aggregation, so frequently written documents cause no skew. Documents with no id are all kept.
    """
    position = F.struct(*LINE_KEY).alias("place")
    action = F.col("action")
    doc_key = F.to_json(F.struct("index_name", "doc_id")).alias("document")
    has_doc_id = F.col("doc_id").isNotNull()
    is_write = action != "delete"
    history = actions.where(has_doc_id).select(doc_key, position, action)
    last_reset = F.max("place").alias("reset")
    resets = history.where(action != "create").groupBy("document").agg(last_reset)
    candidates = lookup(history.where(is_write), resets, "document")
    candidates = candidates.where(~is_true(F.col("place") < F.col("reset")))
    effective_keys = (
        candidates.groupBy("document")
        .agg(F.min("place").alias("place"))
        .select("place.*")
    )
    writes_with_id = actions.where(has_doc_id & is_write).join(
        effective_keys.hint("shuffle_hash"), LINE_KEY, "left_semi"
    )
    return writes_with_id.unionByName(actions.where(~has_doc_id & is_write))


def find_unapplied_actions(files: DataFrame, items: DataFrame) -> DataFrame:
    """Return actions that got a response but were never applied, each with its latest response.

    `files` is the output of `actions_by_file`. An item matches the action at its `pos` in file
    `batch_id`, provided that its response's `n_elements` equals that file's action count.
    """
    response_cols = ("item_status", "error_type", "error_reason")
    # Success depends on the archived action type, so compute both cases before the join.
    outcomes = items.groupBy("batch_id", "n_elements", "pos").agg(
        F.bool_or(is_action_applied(F.lit("delete"), "item_status")).alias("deleted"),
        F.bool_or(is_action_applied(F.lit("index"), "item_status")).alias("stored"),
        F.max(F.struct("received_at", "response_id", *response_cols)).alias("latest"),
    )
    actions = files.select(
        F.col("file_id").alias("batch_id"),
        F.size("actions").alias("n_elements"),
        F.posexplode("actions").alias("pos", "sent"),
    )
    matched_df = actions.join(
        outcomes.hint("shuffle_hash"), ["batch_id", "n_elements", "pos"]
    )
    is_applied = F.when(F.col("sent.action") == "delete", F.col("deleted")).otherwise(
        F.col("stored")
    )
    return matched_df.where(~is_applied).select(
        F.col("batch_id").alias("file_id"),
        *(f"sent.{name}" for name in ("line_no", "action", "index_name", "doc_id")),
        *(f"latest.{name}" for name in response_cols),
        "sent.jsn",
    )
