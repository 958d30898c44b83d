"""A positive-unlabelled (PU) quality classifier trained on trusted documents and web text.

There are no negative labels. Web text is a mixture of positive (high-quality) and negative text,
weighted by the class prior, so the negative risk is the risk on web text minus that of its positive
component. Training minimises this unbiased risk, clipped at zero because a value below zero
indicates overfitting (Kiryo et al., 2017). The class prior comes from best-bin estimation
(Garg et al., 2021).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docforge.llm.corpus import bounded_sample, doc_key
from docforge.llm.text_features import N_FEATURES, text_features

SAMPLE_ROWS = 20_000

_STEPS, _STEP_SIZE = 400, 0.05
# Weight decay is _LEAST_DECAY + _SHARED_DECAY / (number of trusted examples).
_LEAST_DECAY, _SHARED_DECAY = 1e-4, 2.0
# Decay rates of Adam's first and second moment estimates (beta1 and beta2).
_MOMENTUM, _MEMORY = 0.9, 0.999
_MIN_SCALE = 0.01
_SCORE_BINS, _PRIOR_CONFIDENCE = 1000, 0.9


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on each feature's deviation above and below the trusted-text mean."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray | None = None
    prior: float = 1.0

    def design(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: an intercept and each feature's upper and lower deviations."""
        z_scores = (features - self.centre) / self.spread
        deviations = np.maximum(np.hstack([z_scores, -z_scores]) - 1, 0)
        return np.column_stack([np.ones(len(features)), np.log1p(deviations)]).astype(
            np.float32
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Score feature rows. Texts without words score 0; an unfitted model scores the rest 1."""
        has_words = features[:, 0]
        if self.weights is None:
            return has_words
        return has_words * _sigmoid((self.design(features) * self.weights).sum(axis=1))

    def score(self, text: Column | str) -> Column:
        """Return the probability that `text` is high quality."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(text_features(texts)))

        return quality_score(text)


def _loss_and_gradient(
    inputs: np.ndarray, weights: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    """Return the mean logistic loss and its gradient when all `inputs` have `label` (1 or -1)."""
    margins = label * (inputs @ weights.astype(inputs.dtype))
    return np.logaddexp(0, -margins).mean(), -label * _sigmoid(-margins) @ inputs / len(
        inputs
    )


def _minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray], trusted: np.ndarray
) -> np.ndarray:
    """Fit the weights with Adam.

    All weights except the intercept are clipped to at most 0, so deviations never raise a score.
    """
    weights, first_moment, second_moment = np.zeros((3, trusted.shape[1]))
    for step in range(1, _STEPS + 1):
        gradient = (
            gradient_fn(weights)
            + (_LEAST_DECAY + _SHARED_DECAY / len(trusted)) * weights
        )
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _MEMORY) * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - _MEMORY**step)) + 1e-8
        weights -= _STEP_SIZE * first_moment / (1 - _MOMENTUM**step) / scale
        weights[1:] = np.minimum(weights[1:], 0)
    return weights


def non_negative_risk_gradient(
    trusted: np.ndarray, unlabelled: np.ndarray, prior: float, weights: np.ndarray
) -> np.ndarray:
    """Return the gradient of prior * R+(trusted) + max(0, R-(unlabelled) - prior * R-(trusted)).

    If the second term is clipped, return its negated gradient instead to push it back towards zero.
    """
    _, positive_grad = _loss_and_gradient(trusted, weights, 1)
    (unlabelled_risk, unlabelled_grad), (trusted_neg_risk, trusted_neg_grad) = (
        _loss_and_gradient(inputs, weights, -1) for inputs in (unlabelled, trusted)
    )
    negative_grad = unlabelled_grad - prior * trusted_neg_grad
    return (
        -negative_grad
        if unlabelled_risk < prior * trusted_neg_risk
        else prior * positive_grad + negative_grad
    )


def best_bin_prior(trusted_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the positive fraction of the unlabelled data from two ascending score histograms.

    Above a threshold that no negative example reaches, this is the ratio of the two tail
    probabilities. The threshold is chosen to minimise the upper confidence bound of that ratio.
    """
    histograms = trusted_counts, unlabelled_counts
    trusted_tail, unlabelled_tail = (
        np.cumsum(counts[::-1]) / counts.sum() for counts in histograms
    )
    log_term = np.log(4 / (1 - _PRIOR_CONFIDENCE))
    error_bound = sum(np.sqrt(log_term / (2 * counts.sum())) for counts in histograms)
    trusted_tail, unlabelled_tail = (
        trusted_tail[trusted_tail > 0],
        unlabelled_tail[trusted_tail > 0],
    )
    best_bin = np.argmin((unlabelled_tail + error_bound) / trusted_tail)
    return float(min(unlabelled_tail[best_bin] / trusted_tail[best_bin], 1))


def _sample_features(docs: DataFrame, max_rows: int) -> np.ndarray:
    """Collect the features of at most `max_rows` texts with words, in a deterministic order."""

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_features(texts)), pa.list_(pa.float64()))

    def select_features(df: DataFrame) -> DataFrame:
        return df.select("doc", extract_features("text").alias("features"))

    sample = bounded_sample(
        docs.select(doc_key(), "text"), F.col("doc"), max_rows, select_features
    )
    values = sample.toArrow()["features"].combine_chunks().flatten().to_numpy()
    features = values.reshape(-1, N_FEATURES)
    features = features[features[:, 0] > 0]
    return features[np.lexsort(features.T)]


def _estimate_prior(
    base_model: QualityModel,
    trusted_sample: np.ndarray,
    unlabelled_sample: np.ndarray,
    unlabelled: DataFrame,
) -> float:
    """Estimate the class prior by scoring all of `unlabelled` with a trusted-vs-unlabelled model.

    Half of the trusted sample is held out from training, so overfitting cannot inflate its scores.
    """
    train = trusted_sample[::2]
    holdout = trusted_sample[len(trusted_sample) > 1 :: 2]
    x_trusted = base_model.design(train)
    x_unlabelled = base_model.design(unlabelled_sample)
    weights = _minimise(
        lambda w: _loss_and_gradient(x_trusted, w, 1)[1]
        + _loss_and_gradient(x_unlabelled, w, -1)[1],
        x_trusted,
    )
    ranker = QualityModel(base_model.centre, base_model.spread, weights)
    trusted_bins = np.ceil(ranker.probabilities(holdout) * _SCORE_BINS).astype(int)
    non_blank_docs = unlabelled.where(F.col("text").rlike(r"\S"))
    bins = non_blank_docs.select(
        F.ceil(ranker.score("text") * _SCORE_BINS).alias("bin")
    )
    counts = np.zeros(_SCORE_BINS + 1)
    for score_bin, n_docs in bins.groupBy("bin").count().collect():
        counts[score_bin] = n_docs
    return best_bin_prior(np.bincount(trusted_bins, minlength=len(counts)), counts)


def fit_quality_model(
    trusted: DataFrame,
    unlabelled: DataFrame,
    prior: float | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> QualityModel:
    """Fit a quality model on trusted (positive) documents and unlabelled documents.

    The weights are fitted on the features of at most `sample_rows` rows from each input. If `prior`
    is omitted, the fraction of high-quality documents is estimated over all of `unlabelled`. Null
    texts and texts without words are excluded, and rows are not deduplicated. If either input has
    no text with words, the result is an unfitted model that scores every text with words as 1.
    """
    if prior is not None and not 0 < prior <= 1:
        raise ValueError(f"prior must be above 0 and at most 1, not {prior}")
    trusted_sample, unlabelled_sample = (
        _sample_features(docs, sample_rows) for docs in (trusted, unlabelled)
    )
    if not len(trusted_sample) or not len(unlabelled_sample):
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES))
    base_model = QualityModel(
        trusted_sample.mean(axis=0), np.maximum(trusted_sample.std(axis=0), _MIN_SCALE)
    )
    prior = prior or _estimate_prior(
        base_model, trusted_sample, unlabelled_sample, unlabelled
    )
    x_trusted = base_model.design(trusted_sample)
    x_unlabelled = base_model.design(unlabelled_sample)
    weights = _minimise(
        lambda w: non_negative_risk_gradient(x_trusted, x_unlabelled, prior, w),
        x_trusted,
    )
    return QualityModel(base_model.centre, base_model.spread, weights, prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality `score` between 0 and 1, computed solely from the full `text`.

    Null texts and texts without words score 0. Identical texts get the same score regardless of
    their ids. Empty input returns no rows.
    """
    return docs.withColumn("score", model.score("text"))
