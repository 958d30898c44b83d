"""Tests that run the corpus jobs against the generated tables."""

import zlib
from collections import Counter
from statistics import mean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docforge import cli
from docforge.llm import jobs, jobs_sql
from docforge.llm.tokens import Tokenizer
from tests.llm.corpora import compute_shingle_set
from tests.support import (
    assert_matches_sql,
    collect_as_dict,
    read_table_rows,
    collect_row_counts,
)


@pytest.fixture(scope="module")
def texts(medium):
    return {row["doc_id"]: row["text"] for row in read_table_rows(medium, "documents")}


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.similar_documents, jobs_sql.SIMILAR_DOCUMENTS),
        (jobs.filter_urls, jobs_sql.URL_VERDICTS),
        (jobs.archive_pages, jobs_sql.ARCHIVED_PAGES),
    ],
    ids=["similar_documents", "filter_urls", "archive_pages"],
)
def test_job_matches_reference_sql(spark, medium, job, sql):
    assert_matches_sql(job(spark, medium), sql, medium)


def test_every_document_gets_a_slot_and_moves_only_to_a_new_shard(spark, medium, texts):
    rows = jobs.shard_documents(spark, medium).collect()
    size_and_crc_by_id = {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: (row.size, row.text_crc32) for row in rows
    } == size_and_crc_by_id
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in range(8) for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}


def test_find_contamination_matches_brute_force(spark, medium, texts):
    item_shingles = [
        compute_shingle_set(row["text"]) for row in read_table_rows(medium, "benchmark")
    ]
    doc_shingles = {doc_id: compute_shingle_set(text) for doc_id, text in texts.items()}
    expected = {
        doc_id: any(len(doc & item) >= 0.75 * len(item) for item in item_shingles)
        for doc_id, doc in doc_shingles.items()
    }
    assert any(expected.values())
    assert (
        collect_as_dict(
            jobs.find_contamination(spark, medium), "doc_id", "contaminated"
        )
        == expected
    )


def test_held_out_labels_are_predicted_without_leaking_into_training(
    spark, medium, tmp_path
):
    rows_by_id = {
        row.doc_id: row for row in jobs.score_documents(spark, medium).collect()
    }
    labels = read_table_rows(medium, "labels")
    held_out = [label for label in labels if rows_by_id[label["doc_id"]].held_out]
    assert all(zlib.crc32(str(label["doc_id"]).encode()) % 4 == 2 for label in held_out)
    assert (
        mean(
            rows_by_id[label["doc_id"]].predicted == label["quality"]
            for label in held_out
        )
        > 0.9
    )
    for label in held_out:
        label["quality"] = 1 - label["quality"]
    pq.write_table(
        pa.Table.from_pylist(labels, pq.read_schema(f"{medium}/labels.parquet")),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium}/documents.parquet")
    assert {
        row.doc_id: row for row in jobs.score_documents(spark, str(tmp_path)).collect()
    } == rows_by_id


def test_archived_pages_are_restored_exactly(spark, small, output):
    jobs.archive_pages(spark, small, output)
    pages_df = jobs.read_corpus_table(spark, small, "pages")
    assert collect_row_counts(jobs.restore_pages(spark, output)) == collect_row_counts(
        pages_df
    )


def test_training_batches_contain_all_document_tokens(spark, small):
    tokenizer = Tokenizer.load()
    encode = tokenizer.encoding().encode_ordinary
    eot_token = tokenizer.end_of_text
    expected = Counter(
        (row["doc_id"], token)
        for row in read_table_rows(small, "documents")
        for token in [*encode(row["text"]), eot_token]
    )
    actual = Counter(
        (doc_id, token)
        for batch in jobs.training_batches(spark, small).collect()
        for doc_id, length, tokens in zip(
            batch.doc_ids, batch.lengths, batch.tokens, strict=True
        )
        for token in tokens[:length]
    )
    assert actual == expected


def test_every_job_is_a_subcommand():
    parser = cli.build_parser([jobs])
    options = parser.parse_args(["pack-documents", "tables", "--max-length", "512"])
    assert (options.job, options.max_length) == (jobs.pack_documents, 512)
