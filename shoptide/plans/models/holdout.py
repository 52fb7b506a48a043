"""Time-based holdout: train on earlier days and score the latest days with the saved model."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.storage import materialize

HOLDOUT_DAYS = 5
# Feature hashing fixes the number of model weights, regardless of feature cardinality.
NUM_HASH_FEATURES = 1 << 12
# L2 penalty that shrinks weights towards zero, expressed as an equivalent number of examples.
REGULARIZATION_STRENGTH = 10.0
_MAX_PROBABILITY = 1 - 1e-6


def split_latest_days(
    examples_df: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Return ``(train, holdout)``, holding out the latest ``holdout_days`` values of ``dt``."""
    holdout_dates_df = (
        examples_df.select("dt").distinct().orderBy(F.desc("dt")).limit(holdout_days)
    )
    is_holdout = F.col("dt") >= F.lit(holdout_dates_df.agg(F.min("dt")).first()[0])
    return examples_df.filter(~is_holdout), examples_df.filter(is_holdout)


def train(
    examples_df: DataFrame, feature_cols: Sequence[str], label_col: str, model_path: str
) -> None:
    """Fit a logistic regression on the categorical ``feature_cols`` and save it.

    Identical examples are aggregated first, so each optimizer iteration reads one weighted row per
    combination of values. Adding one null-feature example per class keeps the fit well defined
    when the input is empty or has a single class.
    """
    counts_df = examples_df.groupBy(
        *feature_cols, F.col(label_col).cast("long").alias("label")
    ).count()
    prior_df = examples_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "id AS label", "1L AS count"
    )
    weighted_df = counts_df.unionByName(prior_df, allowMissingColumns=True)
    weighted_df = materialize(weighted_df.hint("rebalance"), "weighted-examples")
    total_weight = weighted_df.agg(F.sum("count")).first()[0]
    hasher = FeatureHasher(
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    classifier = LogisticRegression(
        weightCol="count",
        regParam=REGULARIZATION_STRENGTH / total_weight,
        standardization=False,
        tol=1e-4,
    )
    Pipeline(stages=[hasher, classifier]).fit(weighted_df).save(model_path)


def score(examples_df: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Add the saved model's predicted probability as ``output_col``, clipped to exclude 0 and 1."""
    scored_df = PipelineModel.load(model_path).transform(examples_df)
    probability = vector_to_array(F.col("probability"))[1]
    clipped = F.least(
        F.greatest(probability, F.lit(1 - _MAX_PROBABILITY)), F.lit(_MAX_PROBABILITY)
    )
    return scored_df.select(*examples_df.columns, clipped.alias(output_col))
