"""Batch documents for training, using length buckets that minimise padding.

Every sequence is padded to its bucket's boundary, so the model sees only a few input shapes. The
boundaries are computed from the corpus-wide length histogram, which has one row per length.
"""

from collections.abc import Mapping
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docforge.llm.corpus import doc_key
from docforge.llm.tokens import Tokenizer
from docforge.operators.sequence import assign_sequence
from docforge.storage import stage


def _add_bucket(
    costs: np.ndarray, lengths: np.ndarray, cum_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Update the minimum padded size of each prefix of `lengths` to allow one more bucket.

    Also returns the start index of the last bucket for each prefix. That index is non-decreasing,
    so divide and conquer limits each search to between the starts of a shorter and a longer prefix.
    """
    new_costs = np.zeros_like(costs)
    starts = np.zeros(len(costs), np.int64)
    stack = [(1, len(lengths), 0, len(lengths))]
    while stack:
        min_end, max_end, low, high = stack.pop()
        if min_end <= max_end:
            end = (min_end + max_end) // 2
            splits = slice(low, min(high, end - 1) + 1)
            totals = (
                costs[splits]
                + (cum_counts[end] - cum_counts[splits]) * lengths[end - 1]
            )
            new_costs[end], starts[end] = totals.min(), low + totals.argmin()
            stack.append((min_end, end - 1, low, starts[end]))
            stack.append((end + 1, max_end, starts[end], high))
    return new_costs, starts


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most `n_buckets` ascending bucket boundaries that minimise total padding."""
    lengths = np.array(sorted(histogram), np.int64)
    cum_counts = np.array(
        [0, *accumulate(histogram[length] for length in lengths.tolist())]
    )
    costs = cum_counts * np.append(0, lengths)
    backpointers = [np.zeros(len(cum_counts), np.int64)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        costs, starts = _add_bucket(costs, lengths, cum_counts)
        backpointers.append(starts)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(int(lengths[end - 1]))
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _split_into_sequences(
    docs: DataFrame, tokenizer: Tokenizer, max_length: int
) -> DataFrame:
    token_counts = stage(docs.select(doc_key(), tokenizer.count("text").alias("total")))
    starts = F.sequence(F.lit(0), F.col("total") - 1, F.lit(max_length))
    n_tokens = F.least(F.col("total") - F.col("start"), F.lit(max_length))
    return token_counts.select("*", F.explode(starts).alias("start")).withColumn(
        "n_tokens", n_tokens
    )


def plan_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Return one row per sequence, with its source document, token range and batch assignment.

    A sequence covers `n_tokens` tokens from offset `start` of the document identified by `doc_id`
    and `text_hash`. It is assigned a `bucket`, `batch_id` and `slot`, and is padded to
    `padded_length`. Each batch holds as many padded sequences as fit in `token_budget`; only the
    last batch of a bucket may be partial. Batch ids are consecutive from 0, and batches are filled
    in a deterministic pseudo-random order.

    Texts longer than `max_length` tokens are split into several sequences, never truncated. A null
    or empty text yields only the end-of-text token. Null ids, duplicate ids and duplicate rows are
    packed normally. Other columns are ignored, and empty input returns no rows.
    """
    if n_buckets < 1 or not 1 <= max_length <= token_budget:
        raise ValueError(
            "There must be a bucket, and max_length must be from 1 to token_budget"
        )
    sequences = _split_into_sequences(docs, tokenizer, max_length)
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, n_buckets) or [max_length]
    bucket_sizes = [
        sum(n for length, n in histogram.items() if low < length <= high)
        for low, high in pairwise([0, *boundaries])
    ]
    batch_sizes = [token_budget // boundary for boundary in boundaries]
    n_batches = [
        -(-size // batch_size)
        for size, batch_size in zip(bucket_sizes, batch_sizes, strict=True)
    ]

    def lookup_by_bucket(values) -> str:
        return f"array({', '.join(f'{value}L' for value in values)})[bucket]"

    bucket = F.size(
        F.filter(F.lit(boundaries), lambda boundary: boundary < F.col("n_tokens"))
    )
    sort_keys = {
        "bucket": bucket,
        "lot": F.xxhash64("doc", "start"),
        "origin": F.spark_partition_id(),
    }
    index_in_bucket = (
        f"(seq - 1 - {lookup_by_bucket(accumulate(bucket_sizes, initial=0))})"
    )
    first_batch_id = lookup_by_bucket(accumulate(n_batches, initial=0))
    return assign_sequence(
        sequences.withColumns(sort_keys), list(sort_keys)
    ).selectExpr(
        "doc.id AS doc_id",
        "doc.text_hash",
        "start",
        "n_tokens",
        "bucket",
        f"{lookup_by_bucket(boundaries)} AS padded_length",
        f"{first_batch_id} + {index_in_bucket} div {lookup_by_bucket(batch_sizes)} AS batch_id",
        f"{index_in_bucket} % {lookup_by_bucket(batch_sizes)} AS slot",
    )


def fill_batches(docs: DataFrame, plan: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Build the training batches that `plan` describes for `docs`, one row per batch.

    Each row has a `batch_id` and the arrays `doc_ids`, `lengths` and `tokens`, ordered by slot.
    Token sequences are padded with the end-of-text token.
    """
    texts = docs.select(doc_key(), "text").distinct()
    encoded = texts.select("doc", tokenizer.encode("text").alias("ids"))
    join_key = F.struct(F.col("doc_id").alias("id"), "text_hash")
    token_ids = F.slice(
        "ids", (F.col("start") + 1).cast("int"), F.col("n_tokens").cast("int")
    )
    n_padding = (F.col("padded_length") - F.col("n_tokens")).cast("int")
    padded = F.concat(
        token_ids, F.array_repeat(F.lit(tokenizer.end_of_text), n_padding)
    )
    slots = F.collect_list(
        F.struct("slot", "doc_id", "n_tokens", padded.alias("tokens"))
    )
    return (
        encoded.join(plan.withColumn("doc", join_key).hint("shuffle_hash"), "doc")
        .groupBy("batch_id")
        .agg(F.sort_array(slots).alias("slots"))
        .selectExpr(
            "batch_id",
            "slots.doc_id AS doc_ids",
            "slots.n_tokens AS lengths",
            "slots.tokens",
        )
    )
