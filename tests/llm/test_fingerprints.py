import hashlib
import struct

import pytest
from pyspark.sql import functions as F

from docforge.llm.fingerprints import (
    DENSE_LANES,
    LANES,
    SPARSE_LANES,
    fingerprint,
    fingerprint_similarity,
    aggregate_fingerprints,
    update,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    with_clashing_columns,
)
from tests.support import collect_as_dict, evaluate_expression


def brute_force_fingerprint(text):
    lanes = [0] * LANES
    for paragraph in filter(None, (text or "").split("\n")):
        digest = hashlib.shake_128(paragraph.encode()).digest(4 * (DENSE_LANES + 2))
        *dense, lane, value = struct.unpack(f">{DENSE_LANES + 2}I", digest)
        for index, increment in [
            *enumerate(dense),
            (DENSE_LANES + lane % SPARSE_LANES, value | 1),
        ]:
            lanes[index] = (lanes[index] + increment) % 2**32
    return struct.pack(f">{LANES}I", *lanes)


def test_edge_case_texts_match_brute_force(spark):
    docs_df = with_clashing_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    rows = docs_df.select("text", fingerprint("text")).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert all(actual == brute_force_fingerprint(text) for text, actual in rows)


def test_fingerprint_ignores_paragraph_order_but_not_repetition(spark):
    texts = ["a\nb", "b\n\na\n", "a\nb\na", "a\n" * 65_537 + "b", "ab"]
    baseline, reordered, *others = evaluate_expression(spark, fingerprint, texts)
    assert baseline == reordered and len({baseline, *others}) == 4


def test_incremental_update_matches_recomputed_fingerprint(spark):
    def apply_edit(text):
        return update(fingerprint(text), inserted=F.lit("new\nb"), deleted=F.lit("a"))

    assert evaluate_expression(spark, apply_edit, ["a\nb\na", "a"]) == [
        brute_force_fingerprint("a\nb\nb\nnew"),
        brute_force_fingerprint("b\nnew"),
    ]
    null_col = F.lit(None).cast("string")
    from_nulls = evaluate_expression(
        spark, lambda text: update(null_col.cast("binary"), text, null_col), ["a", None]
    )
    assert from_nulls == [brute_force_fingerprint("a"), brute_force_fingerprint("")]


def test_similarity_approximates_fraction_of_shared_paragraphs(spark):
    def similarity_to_reference(text):
        return fingerprint_similarity(
            fingerprint(text), fingerprint(F.lit("\n".join("abcdefgh")))
        )

    texts = [
        "\n".join(paragraphs) for paragraphs in ("hgfedcba", "abcdef", "ab", "xyz", "")
    ]
    assert evaluate_expression(spark, similarity_to_reference, texts) == pytest.approx(
        [1, 0.75, 0.25, 0, 0], abs=0.15
    )
    assert evaluate_expression(
        spark,
        lambda null_col: fingerprint_similarity(null_col, null_col),
        [None],
        "binary",
    ) == [1]


def test_aggregate_matches_fingerprint_of_concatenated_texts(spark):
    docs_df = create_documents_df(
        spark, [(1, "a\nb"), (1, "a"), (1, None), (None, "c"), (None, "d")]
    )
    fingerprints_df = docs_df.withColumn("fingerprint", fingerprint("text"))
    aggregates = collect_as_dict(
        aggregate_fingerprints(fingerprints_df, ["doc_id"]), "doc_id", "fingerprint"
    )
    assert aggregates == {
        1: brute_force_fingerprint("a\na\nb"),
        None: brute_force_fingerprint("d\nc"),
    }


def test_empty_input_aggregates_to_empty_fingerprint(spark):
    fingerprints_df = create_documents_df(spark, []).withColumn(
        "fingerprint", fingerprint("text")
    )
    assert fingerprints_df.isEmpty() and aggregate_fingerprints(
        fingerprints_df
    ).first()[0] == brute_force_fingerprint("")
