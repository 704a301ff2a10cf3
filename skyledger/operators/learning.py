"""DataFrame wrappers for Spark ML models. Iterative models train on weighted distinct rows, never raw flights."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    pmod,
    stddev_pop,
    when,
    xxhash64,
)

from skyledger.functions.measures import sum_columns, sum_or_zero
from skyledger.operators.execution import materialize, materialize_with_metrics
from skyledger.session import run_concurrently

HASHED_FEATURES = 2**14

# A tighter tolerance doubles the number of iterations and only refines the coefficients of the rarest categories.
LOGISTIC_TOLERANCE = 1e-3

# Approximate cap on the training rows per class for logistic regression.
MAX_ROWS_PER_CLASS = 1_000_000

KMEANS_SEEDS = (1, 2, 3, 4)


def add_probability(
    training: DataFrame,
    scoring: DataFrame,
    features: Sequence[str],
    label_col: str,
    output_col: str,
    l2_penalty: float,
    max_rows_per_class: int = MAX_ROWS_PER_CLASS,
) -> DataFrame:
    """Fit a logistic regression on the boolean ``label_col`` and add the predicted probability to ``scoring``.

    String features are hashed as categoricals, so null and unseen values contribute nothing. ``l2_penalty``
    does not scale with the row count, so it shrinks rare categories and has little effect on common ones.
    If either class is missing from the training data, every row gets the smoothed base rate.

    Training uses at most about ``max_rows_per_class`` rows per class. A larger class is downsampled by a
    hash of the features and reweighted, so the probabilities stay calibrated.
    """
    examples, metrics = materialize_with_metrics(
        training.groupBy(
            *features, col(label_col).cast("double").alias("label")
        ).count(),
        rows=sum_or_zero("count"),
        positives=sum_or_zero(col("count") * col("label")),
    )
    if not 0 < metrics["positives"] < metrics["rows"]:
        return scoring.withColumn(
            output_col, lit((metrics["positives"] + 1) / (metrics["rows"] + 2))
        )
    if (
        max(metrics["positives"], negatives := metrics["rows"] - metrics["positives"])
        > max_rows_per_class
    ):
        downsample_factor = (
            when(col("label") == 1, metrics["positives"]).otherwise(negatives)
            / max_rows_per_class
        )
        hash_fraction = pmod(xxhash64(*features), lit(2**32)) / 2**32
        sampled = examples.filter(
            hash_fraction * downsample_factor < col("count")
        ).withColumn("count", greatest("count", downsample_factor))
        examples = materialize(sampled.hint("rebalance"))
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=HASHED_FEATURES
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=l2_penalty / metrics["rows"],
        standardization=False,
        tol=LOGISTIC_TOLERANCE,
    )
    scored = estimator.fit(hasher.transform(examples)).transform(
        hasher.transform(scoring)
    )
    return scored.select(
        *scoring.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )


def fit_linear(
    training: DataFrame, features: Sequence[Column], label_col: str, weight_col: str
) -> Column:
    """Fit weighted least squares in one pass, and return the prediction as a plain column expression."""
    assembled = training.select(
        array_to_vector(array(*features)).alias("features"), label_col, weight_col
    )
    # Minimal regularisation keeps the normal equations solvable when features are constant or collinear.
    model = LinearRegression(
        labelCol=label_col, weightCol=weight_col, solver="normal", regParam=1e-6
    ).fit(assembled)
    terms = (
        float(coefficient) * feature
        for coefficient, feature in zip(model.coefficients, features, strict=True)
    )
    return sum_columns(terms) + model.intercept


def add_cluster(df: DataFrame, features: Sequence[Column], k: int) -> DataFrame:
    """Add a k-means ``cluster`` from standardised features, using the lowest-cost model across several seeds."""
    materialized_df, metrics = materialize_with_metrics(
        df,
        rows=count("*"),
        **{f"mean_{i}": avg(feature) for i, feature in enumerate(features)},
        **{f"spread_{i}": stddev_pop(feature) for i, feature in enumerate(features)},
    )
    if metrics["rows"] < 2:
        return materialized_df.withColumn("cluster", lit(0))
    scaled = (
        (value - metrics[f"mean_{i}"]) / (metrics[f"spread_{i}"] or 1.0)
        for i, value in enumerate(features)
    )
    points = materialized_df.withColumn("features", array_to_vector(array(*scaled)))
    estimators = (
        KMeans(k=k, seed=seed, maxIter=300, tol=1e-9, predictionCol="cluster")
        for seed in KMEANS_SEEDS
    )
    models = run_concurrently(
        df.sparkSession, *(partial(estimator.fit, points) for estimator in estimators)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )
