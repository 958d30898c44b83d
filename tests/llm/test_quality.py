import numpy as np
import pytest

from docforge.llm.quality import (
    best_bin_prior,
    fit_quality_model,
    non_negative_risk_gradient,
    score_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    has_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_as_dict


def generate_high_quality_text(seed):
    return generate_text(seed, 30 + seed % 200)


def generate_low_quality_text(seed):
    """Generate deliberately degraded synthetic text."""
    words = generate_high_quality_text(seed).split()
    return [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 80][seed % 3]


def generate_web_corpus(seeds):
    """Generate `(doc_id, text)` rows in which every fourth document is low quality."""
    return [
        (
            seed,
            (
                generate_high_quality_text(seed)
                if seed % 4
                else generate_low_quality_text(seed)
            ),
        )
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    trusted = [(seed, generate_high_quality_text(seed)) for seed in range(2000, 2600)]
    training_dfs = (
        create_documents_df(spark, rows + EDGE_CASE_DOCUMENTS[:12])
        for rows in (trusted, generate_web_corpus(range(1200)))
    )
    return fit_quality_model(*map(with_clashing_columns, training_dfs), sample_rows=500)


def test_estimates_class_prior_without_negative_labels(model):
    assert model.prior == pytest.approx(0.75, abs=0.04)


def test_classifies_held_out_documents_accurately(spark, model):
    scores = collect_as_dict(
        score_quality(
            create_documents_df(spark, generate_web_corpus(range(5000, 5400))), model
        ),
        "doc_id",
        "score",
    )
    assert (
        np.mean([(score >= 0.7) == bool(seed % 4) for seed, score in scores.items()])
        > 0.97
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = score_quality(
        with_clashing_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS)), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
        map(has_clashing_columns, rows)
    )
    assert len({(row.text, row.score) for row in rows}) == len(
        {row.text for row in rows}
    )
    assert all(0 <= row.score <= bool((row.text or "").strip()) for row in rows)


def test_all_nonblank_texts_pass_without_trusted_documents(spark):
    empty_df = create_documents_df(spark, [])
    docs_df = create_documents_df(spark, [(1, generate_low_quality_text(1)), (2, None)])
    model = fit_quality_model(empty_df, docs_df)
    assert collect_as_dict(score_quality(docs_df, model), "doc_id", "score") == {
        1: 1,
        2: 0,
    }
    assert score_quality(empty_df, fit_quality_model(docs_df, empty_df)).isEmpty()


def test_best_bin_prior_ignores_bins_containing_negatives():
    trusted_counts = np.array([1000, 4000, 5000])
    assert best_bin_prior(
        trusted_counts, 6 * trusted_counts + [40_000, 0, 0]
    ) == pytest.approx(0.6)


@pytest.mark.parametrize("prior, is_clipped", [(0.2, False), (0.9, True)])
def test_non_negative_risk_gradient_matches_finite_differences(prior, is_clipped):
    trusted = np.array([[1, 2.0], [1, 1]])
    unlabelled = np.array([[1, 1.0], [1, -3]])

    def loss(features, weights):
        return np.log1p(np.exp(-features @ weights)).mean()

    def objective(weights):
        negative_risk = loss(-unlabelled, weights) - prior * loss(-trusted, weights)
        assert (negative_risk < 0) == is_clipped
        return (
            -negative_risk
            if is_clipped
            else prior * loss(trusted, weights) + negative_risk
        )

    weights = np.array([0.5, 1.0])
    numerical_gradient = [
        (objective(weights + step) - objective(weights)) / 1e-6
        for step in np.eye(2) * 1e-6
    ]
    gradient = non_negative_risk_gradient(trusted, unlabelled, prior, weights)
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)
