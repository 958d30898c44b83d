"""Every job that has SQL beside it returns the same rows as that SQL does in DuckDB."""

from functools import partial

import pytest

from docforge.plans import (
    archives,
    archives_sql,
    document_reports,
    document_reports_sql,
    document_tables,
    document_tables_sql,
    exports,
    exports_sql,
    other_documents,
    other_documents_sql,
    recovery,
    recovery_sql,
    response_reports,
    response_reports_sql,
    retweets,
    retweets_sql,
    staged_documents,
    staged_documents_sql,
    steps,
    steps_sql,
    tweet_model_sql,
    updates,
    updates_sql,
)
from docforge.session import run_concurrently
from docforge.streaming import delivery, delivery_sql, documents, documents_sql
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    archives.daily_index_batches: archives_sql.DAILY_INDEX_BATCHES,
    archives.tweet_bulk_files: archives_sql.TWEET_BULK_FILES,
    delivery.stream_delivery_state: delivery_sql.DELIVERY_STATE,
    delivery.stream_response_health: delivery_sql.RESPONSE_HEALTH,
    document_reports.duplicate_documents: document_reports_sql.DUPLICATE_DOCUMENTS,
    document_reports.field_coverage: document_reports_sql.FIELD_COVERAGE,
    document_tables.account_documents: tweet_model_sql.ACCOUNT_DOCUMENTS,
    document_tables.hashtags_by_tweet: tweet_model_sql.HASHTAGS_BY_TWEET,
    document_tables.mentions_by_tweet: tweet_model_sql.MENTIONS_BY_TWEET,
    document_tables.paginate_tables: document_tables_sql.FULL_PAGES,
    document_tables.parent_documents: tweet_model_sql.PARENT_DOCUMENTS,
    document_tables.tweet_documents: tweet_model_sql.TWEET_DOCUMENTS,
    document_tables.verify_rebuild: document_tables_sql.TABLE_SIZES,
    documents.stream_account_documents: documents_sql.CURRENT_ACCOUNT_DOCUMENTS,
    documents.stream_hashtag_arrays: tweet_model_sql.HASHTAGS_BY_TWEET,
    documents.stream_parent_match: documents_sql.PARENT_MATCHES,
    documents.stream_tweet_documents: documents_sql.UNNUMBERED_TWEET_DOCUMENTS,
    exports.export_documents: exports_sql.DOCUMENT_ANSWERS,
    exports.export_tweets: exports_sql.TWEET_REQUEST_REPORT,
    other_documents.account_timeline_documents: other_documents_sql.ACCOUNT_TIMELINES,
    other_documents.hashtag_documents: other_documents_sql.HASHTAG_DOCUMENTS,
    other_documents.order_documents: other_documents_sql.ORDER_DOCUMENTS,
    recovery.dead_letter_tweets: recovery_sql.DEAD_LETTER_TWEETS,
    recovery.delivery_progress: recovery_sql.DELIVERY_PROGRESS,
    recovery.orphaned_documents: recovery_sql.ORPHANED_DOCUMENTS,
    recovery.reconcile_delivery: recovery_sql.RECONCILED_DELIVERY,
    recovery.resume_unsent_batches: recovery_sql.UNSENT_BATCHES,
    recovery.retry_rejected_documents: recovery_sql.DOCUMENTS_TO_RETRY,
    response_reports.batch_attempts: response_reports_sql.BATCH_ATTEMPTS,
    response_reports.classify_responses: response_reports_sql.CLASSIFIED_RESPONSES,
    response_reports.error_summary: response_reports_sql.ERROR_SUMMARY,
    response_reports.failed_items: response_reports_sql.FAILED_INDEX_ITEMS,
    response_reports.flag_bad_responses: response_reports_sql.BAD_STATUS_FLAGS,
    response_reports.flag_item_errors: response_reports_sql.ITEM_ERROR_FLAGS,
    response_reports.gate_report: response_reports_sql.FATAL_RESPONSE_REPORT,
    response_reports.item_error_report: response_reports_sql.ITEM_ERROR_REPORT,
    response_reports.outage_periods: response_reports_sql.OUTAGE_PERIODS,
    response_reports.response_items: response_reports_sql.RESPONSE_ITEMS,
    retweets.cascade_sizes: retweets_sql.CASCADE_SIZES,
    retweets.retweet_roots: retweets_sql.RETWEET_ROOTS,
    retweets.tweet_documents_all_roots: retweets_sql.DOCUMENTS_WITH_ANY_ROOT,
    retweets.tweet_documents_with_origin: retweets_sql.DOCUMENTS_WITH_ORIGIN,
    staged_documents.batch_progress: staged_documents_sql.BATCH_PROGRESS,
    staged_documents.byte_limited_batches: staged_documents_sql.BYTE_LIMITED_BATCHES,
    staged_documents.frame_actions: staged_documents_sql.FRAMED_ACTIONS,
    staged_documents.id_gaps: staged_documents_sql.ID_GAPS,
    staged_documents.key_bounds: staged_documents_sql.KEY_BOUNDS,
    staged_documents.keyset_page: staged_documents_sql.MIDDLE_PAGE,
    staged_documents.request_batches: staged_documents_sql.REQUEST_BATCHES,
    staged_documents.validate_documents: staged_documents_sql.DOCUMENT_VALIDATION,
    steps.countries_by_author: steps_sql.COUNTRIES_BY_AUTHOR,
    steps.flat_tweet_documents: steps_sql.FLAT_TWEET_DOCUMENTS,
    steps.full_profiles: steps_sql.FULL_PROFILES,
    steps.json_line_pages: steps_sql.JSON_LINE_PAGES,
    steps.mentioned_names: steps_sql.MENTIONED_NAMES,
    steps.original_tweets: steps_sql.ORIGINAL_TWEETS,
    steps.resolved_hashtag_links: steps_sql.RESOLVED_HASHTAG_LINKS,
    steps.tagged_tweets: steps_sql.TAGGED_TWEETS,
    steps.tweets_with_authors: steps_sql.TWEETS_WITH_AUTHORS,
    steps.tweets_with_countries: steps_sql.TWEETS_WITH_COUNTRIES,
    steps.tweets_with_mentions: steps_sql.TWEETS_WITH_MENTIONS,
    steps.tweets_with_parents: steps_sql.TWEETS_WITH_PARENTS,
    updates.incremental_export: updates_sql.CHANGED_DOCUMENTS,
    updates.merge_tweet_changes: updates_sql.MERGED_TWEETS,
    updates.stale_documents: updates_sql.STALE_DOCUMENTS,
}
# JSON text whose spelling is free. All other JSON must match to the byte.
JSON_COLUMNS = ("item", "error")


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_its_sql(spark, small, awkward, empty, job):
    def compare(folder):
        assert_matches_sql(job(spark, folder), SQL_BY_JOB[job], folder, JSON_COLUMNS)

    run_concurrently(
        spark, *(partial(compare, folder) for folder in (small, awkward, empty))
    )
