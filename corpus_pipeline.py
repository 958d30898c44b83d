"""Pipeline that filters, deduplicates, decontaminates and packs documents into training batches.

Each stage takes a SparkSession, the previous stage's output and the directory of the other input
tables. All stages but the last preserve their input columns: those of `documents` plus any extra
columns, regardless of name.

Every stage handles texts of any length without truncation, accepts nulls in any column and
duplicate ids, and returns no rows for empty input. Each stage documents how it handles empty texts
and duplicate rows.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.llm import decontamination, jaccard_join, jobs, line_dedup, packing
from docforge.llm.corpus import unique_column_name
from docforge.llm.tokens import Tokenizer
from docforge.storage import (
    join_path,
    list_committed_folders,
    output_folder,
    short_lived_scratch,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the trusted `labels` table.

    Texts that are null or have no words are dropped. Scores depend only on the text, so duplicate
    rows get the same result. If the input has no trusted documents, every text with words is kept.
    """
    model = jobs.fit_on_labels(docs, jobs.read_corpus_table(spark, sf_dir, "labels"))
    return docs.where(model.score("text") >= jobs.QUALITY_THRESHOLD)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen runs of lines and drop documents left with no words.

    `n_chars` is recomputed for modified texts. Rows with nothing removed pass through unchanged,
    including null and empty texts. Duplicate rows get the same result.
    """
    removed_col = unique_column_name(docs, "removed")
    is_unchanged = F.size(removed_col) == 0
    deduped_df = line_dedup.remove_duplicate_runs(docs, name=removed_col)
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = deduped_df.where(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).drop(removed_col)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Identical rows count as duplicates. Texts that are null or have no words never match and are
    always kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    benchmark = jobs.read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs, benchmark)


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token of every row, including duplicate rows, to a batch.

    A null or empty text produces a single end-of-text token.
    """
    return packing.plan_batches(docs, Tokenizer.load())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_into_batches),
]


def read_stage_output(spark: SparkSession, output: str, name: str) -> DataFrame | None:
    """Read the committed result of stage `name` from `output`, or return None if there is none."""
    committed = list_committed_folders(spark, join_path(output, name))
    return (
        spark.read.parquet(join_path(output, name, committed[0])) if committed else None
    )


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the batch plan.

    Each stage writes its result to `output` (default: a scratch folder under
    `spark.checkpoint.dir`), after which its intermediate tables are deleted. A rerun with the same
    `output` skips completed stages, so use a different `output` for different input tables. Every
    stage attempt writes to a new folder. Empty input runs through all stages and returns no rows.
    """
    output = output_folder(spark, output)
    docs = jobs.read_corpus_table(spark, sf_dir)
    for name, stage_fn in STAGES:
        result = read_stage_output(spark, output, name)
        if result is None:
            attempt_path = join_path(output, name, uuid.uuid4().hex)
            with short_lived_scratch():
                stage_fn(spark, docs, sf_dir).write.parquet(attempt_path)
            result = spark.read.parquet(attempt_path)
        docs = result
    return docs
