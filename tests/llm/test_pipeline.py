from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from docforge.llm.jobs import SCHEMAS
from docforge.storage import exists, stage
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    has_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, collect_row_counts

CLEAN_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 60 + doc_id % 50, 200 if doc_id % 2 else 12))
    for doc_id in range(100, 400)
]
BENCHMARK_TEXT = generate_text(999, 30)
# Synthetic low-quality documents, duplicates and a benchmark leak.
LOW_QUALITY_DOCUMENTS = [
    (doc_id, "!! ".join(generate_text(doc_id).upper().split()))
    for doc_id in range(400, 460)
]
COPY = (500, generate_text(100))
QUOTING = (501, f"{generate_text(501)}\n{generate_text(100)}")
NEAR_COPY = (502, f"{CLEAN_DOCUMENTS[1][1]} more")
LEAK = (503, f"{generate_text(503)} {BENCHMARK_TEXT} {generate_text(504)}")


def write_corpus(spark, data_dir, docs, labels=(), items=()):
    rows = [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in docs
    ]
    for table, table_rows in {
        "documents": rows,
        "labels": labels,
        "benchmark": items,
    }.items():
        create_df(spark, table_rows, SCHEMAS[table]).write.parquet(
            f"{data_dir}/{table}.parquet"
        )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, output):
    rows = CLEAN_DOCUMENTS + LOW_QUALITY_DOCUMENTS + [COPY, QUOTING, NEAR_COPY, LEAK]
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_DOCUMENTS] + [(None, 1), (100, None)]
    docs_df = with_clashing_columns(
        write_corpus(spark, output, rows, labels, [(1, BENCHMARK_TEXT)])
    )
    schema = docs_df.dtypes
    remaining_docs = dict(rows)
    dropped_ids_by_stage = []
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(run_stage(spark, docs_df, output))
        output_rows = docs_df.collect()
        assert docs_df.dtypes == schema
        assert all(
            has_clashing_columns(row) and row.n_chars == len(row.text)
            for row in output_rows
        )
        dropped_ids_by_stage.append(
            set(remaining_docs) - {row.doc_id for row in output_rows}
        )
        remaining_docs = {row.doc_id: row.text for row in output_rows}
    assert dropped_ids_by_stage == [
        set(dict(LOW_QUALITY_DOCUMENTS)),
        {500},
        {502},
        {503},
    ]
    assert remaining_docs == dict(CLEAN_DOCUMENTS) | {501: generate_text(501)}
    packed_df = corpus_pipeline.pack_into_batches(spark, docs_df, output)
    assert Counter(row.doc_id for row in packed_df.collect()) == Counter(
        list(remaining_docs)
    )


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("quality_classifier", 15),
        ("line_dedup", 18),
        ("jaccard_join", 15),
        ("decontamination", 17),
    ],
)
def test_filter_stage_handles_edge_case_rows(spark, output, name, n_rows):
    docs_df = with_clashing_columns(
        write_corpus(
            spark, output, EDGE_CASE_DOCUMENTS, items=[(1, generate_text(1, 20))]
        )
    )
    assert (
        len(dict(corpus_pipeline.STAGES)[name](spark, docs_df, output).collect())
        == n_rows
    )


def test_packs_all_edge_case_rows(spark, output):
    packed_df = corpus_pipeline.pack_into_batches(
        spark, write_corpus(spark, output, EDGE_CASE_DOCUMENTS), output
    )
    assert packed_df.where(F.col("start") == 0).count() == len(EDGE_CASE_DOCUMENTS)


def test_empty_tables_pass_through_all_stages(spark, output):
    write_corpus(spark, output, [])
    assert corpus_pipeline.run(spark, output).isEmpty()


def test_rerun_resumes_from_failed_stage_and_staging_tables_are_cleaned_up(
    spark, tmp_path, output, monkeypatch
):
    data_dir = str(tmp_path / "tables")
    staging_files = []
    conditions = [
        F.raise_error("stopped halfway").cast("boolean"),
        F.col("doc_id") > 101,
    ]

    def first_stage(spark, docs_df, sf_dir):
        staged_df = stage(docs_df.coalesce(1))
        staging_files.extend(staged_df.inputFiles())
        return staged_df.where("doc_id > 100")

    def second_stage(spark, docs_df, sf_dir):
        return docs_df.where(conditions.pop(0))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    write_corpus(spark, data_dir, CLEAN_DOCUMENTS[:3])
    with pytest.raises(Exception, match="stopped halfway"):
        corpus_pipeline.run(spark, data_dir, output)
    assert corpus_pipeline.read_stage_output(spark, output, "second") is None
    for _ in range(2):
        assert collect_row_counts(
            corpus_pipeline.run(spark, data_dir, output), "doc_id"
        ) == {(102,): 1}
    assert corpus_pipeline.read_stage_output(spark, output, "first").count() == 2
    assert [exists(spark, path) for path in staging_files] == [False]
