"""Predict the probability that the index rejects a document, based on past indexing responses.

Rejections depend on a document's structure rather than its text: malformed JSON, a field type
mismatch or excessive size. A logistic regression is trained on these features.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docforge.functions.text import byte_length
from docforge.operators.balance import spread
from docforge.operators.profiling import typed_path_hashes
from docforge.operators.quality import document_verdict
from docforge.storage import claim_output_path, stage

# Number of feature hashing buckets. Occasional collisions have little effect on accuracy.
DEFAULT_N_WEIGHTS = 2**16
# Bias feature present in every document. Its weight is the regression intercept.
BASELINE = 0


def extract_features(docs: DataFrame) -> DataFrame:
    """Replace a non-null `jsn` with `traits`: hashes of its verdict, size bin and typed paths."""
    size_bin = F.floor(F.log(4.0, byte_length("jsn") + 1))
    doc_features = F.array(
        F.lit(BASELINE), F.xxhash64(document_verdict("jsn")), F.xxhash64(size_bin)
    )
    features = F.sort_array(F.array_union(doc_features, typed_path_hashes("jsn")))
    return spread(docs, "id").withColumn("traits", features).drop("jsn")


def train(
    labelled: DataFrame, path: str, n_weights: int = DEFAULT_N_WEIGHTS
) -> PipelineModel:
    """Fit a model on `traits` and `refused`, save it to `path` and return the reloaded model.

    Documents with the same features and label are aggregated into one weighted example, so the
    optimizer iterates over distinct examples rather than documents. One bias-only example per label
    keeps the fit well defined when a class is missing or the input is empty.
    """
    examples = labelled.groupBy(
        "traits", F.col("refused").cast("double").alias("label")
    ).count()
    labels = labelled.sparkSession.range(0, 2, numPartitions=1)
    dummy_examples = labels.select(F.lit([BASELINE]), "id", F.lit(1))
    stages = [
        HashingTF(
            inputCol="traits", outputCol="features", numFeatures=n_weights, binary=True
        ),
        LogisticRegression(
            weightCol="count",
            regParam=1e-4,
            fitIntercept=False,
            standardization=False,
            maxIter=25,
        ),
    ]
    model = Pipeline(stages=stages).fit(stage(examples.union(dummy_examples)))
    model.write().overwrite().save(claim_output_path(labelled.sparkSession, path))
    # Reload because a newly fitted model references its session, which is not always serializable.
    return PipelineModel.load(path)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Replace `traits` with `risk`, the rejection probability from 0 to 1, without a shuffle."""
    risk = vector_to_array(F.col("probability"))[1].alias("risk")
    return model.transform(features).select(*features.columns, risk).drop("traits")
