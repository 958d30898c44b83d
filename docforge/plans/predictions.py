"""Jobs that train and apply models. Both training jobs hold out labelled rows for evaluation."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docforge.functions import bulk, geometry
from docforge.functions.sampling import is_sampled
from docforge.models import regions, rejections
from docforge.operators.nesting import flatten_lookup
from docforge.operators.shaping import add_geojson_columns
from docforge.plans.recovery import read_logged_items, read_sendable_docs
from docforge.plans.staged_documents import DOCS_INDEX
from docforge.sources.tables import read_tables
from docforge.storage import join_path, output_folder, stage

__all__ = ["predict_rejections", "score_documents", "infer_country"]

HOLDOUT_FRACTION = 0.2


def _train_test_split(
    df: DataFrame, key: str, label_col: str, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with a `held_out` flag, and the training set of labelled rows not held out."""
    has_label = F.col(label_col).isNotNull()
    flagged = df.withColumn(
        "held_out", has_label & is_sampled(key, HOLDOUT_FRACTION, seed)
    )
    return flagged, flagged.where(has_label & ~F.col("held_out"))


def predict_rejections(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    index: str = DOCS_INDEX,
    seed: int = 0,
    n_weights: int = rejections.DEFAULT_N_WEIGHTS,
) -> DataFrame:
    """Train a rejection model on the response log and score the `risk` of each staged document.

    The model is saved to `<output>/rejection_model` for `score_documents`. Features are hashed
    into `n_weights` buckets, so none are dropped regardless of cardinality.
    """
    was_rejected = F.bool_or(F.col("item_status") == bulk.BAD_REQUEST)
    label = F.when(was_rejected, True).when(
        F.bool_or(bulk.is_stored("item_status")), False
    )
    labels = (
        read_logged_items(spark, location, index)
        .groupBy("doc_id")
        .agg(label.alias("refused"))
    )
    features = rejections.extract_features(read_sendable_docs(spark, location))
    labelled = stage(features.join(labels, "doc_id", "left").drop("doc_id"))
    docs, training = _train_test_split(labelled, "id", "refused", seed)
    model_path = join_path(output_folder(spark, output), "rejection_model")
    return rejections.score(rejections.train(training, model_path, n_weights), docs)


def score_documents(spark: SparkSession, location: str, model_path: str) -> DataFrame:
    """Score the rejection `risk` of each staged document using a saved model."""
    features = rejections.extract_features(
        read_sendable_docs(spark, location).drop("doc_id")
    )
    return rejections.score(PipelineModel.load(model_path), features)


def infer_country(spark: SparkSession, location: str, seed: int = 0) -> DataFrame:
    """Predict the country of each tweet with a Point location, training on known countries."""
    tweets, countries = read_tables(spark, location, "tweets", "countries")
    geotagged = add_geojson_columns(tweets.where(F.col("location").isNotNull()))
    positions = F.when(
        F.col("geometry_type") == "Point", geometry.extract_positions("geojson")
    )
    points = geotagged.withColumn("position", F.explode(positions)).select(
        F.col("id").alias("tweet_id"),
        "country_id",
        F.col("position")[0].alias("longitude"),
        F.col("position")[1].alias("latitude"),
    )
    labelled = flatten_lookup(
        points, countries, "country_id", {"known_country_id": "id"}
    )
    dataset, training = _train_test_split(
        stage(labelled), "tweet_id", "known_country_id", seed
    )
    model = regions.train(training, "known_country_id")
    predictions = regions.predict(model, dataset, "predicted_country_id")
    return predictions.select(
        "tweet_id", "known_country_id", "held_out", "predicted_country_id"
    )
