"""Jobs that read `bulk_files`, an archive of bulk requests sent by other producers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.operators import archived_actions
from docforge.operators.balance import spread
from docforge.operators.joins import lookup
from docforge.operators.responses import (
    count_item_elements,
    deduplicate_responses,
    response_items,
)
from docforge.session import run_concurrently
from docforge.sinks.tables import refresh_table
from docforge.sources.tables import read_table, read_tables
from docforge.storage import LARGE_ROW_OPTIONS, join_path, output_folder, stage

__all__ = ["replay_bulk_files", "trace_refused_actions"]


def replay_bulk_files(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Replay the archived actions and write each index's final documents to `<output>/restored`.

    Unpaired, unparseable and truncated lines are skipped and written to `<output>/skipped_lines`.
    """
    output = output_folder(spark, output)
    key_cols = archived_actions.LINE_KEY
    lines = stage(
        archived_actions.validate_lines(
            spread(read_table(spark, location, "bulk_files"))
        )
    )
    is_valid = F.col("problem").isNull()
    skipped = lines.where(~is_valid).select(*key_cols, "problem", "line")
    refresh_table(skipped, join_path(output, "skipped_lines"))
    restored = archived_actions.replay_actions(lines.where(is_valid))
    return refresh_table(
        restored.select(*key_cols, "index_name", "doc_id", "jsn"),
        join_path(output, "restored"),
    )


def trace_refused_actions(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write archived actions that were always rejected in `file_responses` to `<output>/refused`.

    Response items are matched to actions by position, so documents without an id are included.
    Responses whose file is missing or has a different action count cannot be matched and are
    written to `<output>/unmatched_responses`.
    """
    output = output_folder(spark, output)
    archive, response_log = read_tables(spark, location, "bulk_files", "file_responses")
    files, responses = run_concurrently(
        spark,
        lambda: stage(
            archived_actions.actions_by_file(spread(archive)), options=LARGE_ROW_OPTIONS
        ),
        lambda: stage(
            count_item_elements(spread(deduplicate_responses(response_log))),
            options=LARGE_ROW_OPTIONS,
        ),
    )
    action_counts = files.select(
        F.col("file_id").alias("batch_id"), F.size("actions.line_no").alias("n_actions")
    )
    item_counts = responses.select("response_id", "batch_id", "n_elements").dropna()
    unmatched = lookup(item_counts, action_counts, "batch_id").where(
        "NOT n_actions <=> n_elements"
    )
    refresh_table(unmatched, join_path(output, "unmatched_responses"))
    rejected = archived_actions.find_unapplied_actions(files, response_items(responses))
    return refresh_table(rejected, join_path(output, "refused"))
