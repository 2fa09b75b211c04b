"""Logistic regression on categorical features to estimate the probability of a binary event."""

from collections.abc import Sequence
from math import ceil

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from tillbook.frames import grand_total, union_all
from tillbook.sources.scratch import checkpoint

# Feature hashing keeps the model size fixed regardless of URL or product cardinality, and handles
# values not seen during training.
_HASH_BUCKETS = 2**16

# The L2 penalty is equivalent to a Gaussian prior with this variance on each log-odds coefficient,
# which shrinks rare values towards the overall rate.
_PRIOR_VARIANCE = 0.5

_MAX_ITERATIONS = 25
_ROWS_PER_TASK = 500_000


def fit(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    date_col: str,
    half_life_days: float,
) -> PipelineModel:
    """Fit a model with sample weights that halve for every ``half_life_days`` of age.

    Examples with the same features and label are first aggregated into one weighted row, so the
    optimizer iterates over distinct value combinations rather than individual sessions or items.
    """
    age_days = datediff(grand_total(examples, F.max(date_col)), date_col)
    weight = F.pow(0.5, age_days / half_life_days).cast("decimal(8,7)")
    weighted = examples.withColumn("weight", weight)
    aggregated = weighted.groupBy(*feature_cols, label_col).agg(
        F.sum("weight").alias("weight")
    )
    # A pseudo-count of 0.5 per class keeps the fit defined when the data is empty or single-class.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").alias(label_col), lit(0.5).alias("weight")
    )
    training = checkpoint(union_all([aggregated, prior]))
    n_rows, total_weight = training.agg(count("*"), F.sum("weight")).first()
    # Avoid small partitions, since each one sends a full gradient on every iteration.
    # Exact weights and a deterministic sort make the model independent of the input file layout.
    n_partitions = ceil(n_rows / _ROWS_PER_TASK)
    training = training.repartition(n_partitions, *feature_cols).sortWithinPartitions(
        *training.columns
    )

    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        categoricalCols=list(feature_cols),
        outputCol="features",
        numFeatures=_HASH_BUCKETS,
    )
    regression = LogisticRegression(
        labelCol=label_col,
        weightCol="weight",
        family="binomial",
        regParam=1 / (_PRIOR_VARIANCE * total_weight),
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    return Pipeline(stages=[hasher, regression]).fit(training)


def with_score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted event probability as ``score``. ``df`` must have the model's features."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(df).select(*df.columns, probability.alias("score"))
