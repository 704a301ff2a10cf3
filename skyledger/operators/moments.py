"""Least squares and Mahalanobis distances for any number of groups of any size.

A single aggregation computes each group's means and covariance matrix. Only these summary statistics are passed
to NumPy, which runs on the executors.
"""

import itertools
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    covar_pop,
    element_at,
    get,
    lit,
    pandas_udf,
    sqrt,
)

from skyledger.functions import ColumnOrName
from skyledger.functions.measures import sum_columns
from skyledger.operators.execution import (
    broadcast_if_small,
    materialize,
    collect_metrics,
)

# Relative tolerance below which a value is treated as floating-point error.
_NUMERICAL_TOLERANCE = 1e-13

# Variance floor, so that a constant measure can still be scaled.
_MIN_VARIANCE = 1e-6


def _compute_moments(
    df: DataFrame, keys: Sequence[str], variables: Sequence[ColumnOrName]
) -> DataFrame:
    """Compute ``rows``, the variables' ``means`` and their ``covariances`` (a flattened square matrix) per key."""
    pairs = map(sorted, itertools.product(range(len(variables)), repeat=2))
    return df.groupBy(*keys).agg(
        count("*").alias("rows"),
        array(*map(avg, variables)).alias("means"),
        array(*(covar_pop(variables[i], variables[j]) for i, j in pairs)).alias(
            "covariances"
        ),
    )


def _solve_least_squares(
    means: np.ndarray, covariances: np.ndarray
) -> list[float] | None:
    """Regress the last variable on the others. Return intercept, slopes and RMSE, or None if no unique fit exists."""
    matrix = covariances.reshape(len(means), len(means))
    cov_xx = matrix[:-1, :-1]
    cov_xy = matrix[:-1, -1]
    var_y = matrix[-1, -1]
    stddevs = np.sqrt(np.diag(cov_xx))
    if (
        not np.isfinite(matrix).all()
        or (stddevs <= _NUMERICAL_TOLERANCE * np.abs(means[:-1])).any()
    ):
        return None
    correlations = cov_xx / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations).min() <= 100 * _NUMERICAL_TOLERANCE:
        return None
    slopes = np.linalg.solve(correlations, cov_xy / stddevs) / stddevs
    residual_var = var_y - slopes @ cov_xy
    return [
        means[-1] - slopes @ means[:-1],
        *slopes,
        np.sqrt(residual_var) if residual_var > _NUMERICAL_TOLERANCE * var_y else 0.0,
    ]


def least_squares(
    df: DataFrame, keys: Sequence[str], slopes: Mapping[str, str], target: str
) -> DataFrame:
    """Fit a linear regression per key, returning ``rows``, ``intercept``, each named slope and ``rmse``.

    ``slopes`` maps the name of each slope to its predictor column. Estimates are null if no unique fit exists.
    """

    @pandas_udf("array<double>")
    def fit_groups(means: pd.Series, covariances: pd.Series) -> pd.Series:
        return pd.Series(map(_solve_least_squares, means, covariances), dtype=object)

    fits = _compute_moments(df, keys, [*slopes.values(), target]).withColumn(
        "fit", fit_groups("means", "covariances")
    )
    estimates = (
        get("fit", index).alias(name)
        for index, name in enumerate(["intercept", *slopes, "rmse"])
    )
    return fits.select(*keys, "rows", *estimates)


def _estimate_group_distributions(
    df: DataFrame, keys: Sequence[str], variables: Sequence[str], prior_rows: int
) -> DataFrame:
    """Estimate ``means``, ``variances`` and ``precision`` (the flattened inverse covariance matrix) per key."""
    n_vars = len(variables)
    variances = (get("covariances", i * n_vars + i) for i in range(n_vars))
    pooled_variance_exprs = (
        F.sum(col("rows") * variance) / F.sum("rows") for variance in variances
    )
    moments = materialize(_compute_moments(df, keys, variables))
    pooled_variances = collect_metrics(
        moments, variances=array(*pooled_variance_exprs)
    )["variances"]
    prior = prior_rows * np.diag(
        [max(variance or 0, _MIN_VARIANCE) for variance in pooled_variances]
    )

    @pandas_udf("variances array<double>, precision array<double>")
    def shrink_and_invert(
        row_counts: pd.Series, covariances: pd.Series
    ) -> pd.DataFrame:
        counts = row_counts.to_numpy().reshape(-1, 1, 1)
        shrunk_cov = (
            counts * np.stack(covariances).reshape(-1, n_vars, n_vars) + prior
        ) / (counts + prior_rows)
        precision = np.linalg.inv(shrunk_cov).reshape(-1, n_vars * n_vars)
        return pd.DataFrame(
            {
                "variances": shrunk_cov.diagonal(axis1=1, axis2=2).tolist(),
                "precision": precision.tolist(),
            }
        )

    return moments.withColumn("shape", shrink_and_invert("rows", "covariances")).select(
        *keys, "means", "shape.*"
    )


def add_outlier_score(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column], prior_rows: int
) -> DataFrame:
    """Add ``score``, the Mahalanobis distance from the group mean, and ``main_deviation``, the most extreme measure.

    Each group's covariance is shrunk towards the pooled within-group variances with a weight of ``prior_rows``
    rows, which avoids zero variances and singular matrices in small groups.
    """
    n_vars = len(measures)
    variables = [f"_{name}" for name in measures]
    with_measures = df.withColumns(dict(zip(variables, measures.values(), strict=True)))
    distributions = broadcast_if_small(
        _estimate_group_distributions(with_measures, keys, variables, prior_rows)
    )

    offsets = [col(name) - get("means", i) for i, name in enumerate(variables)]
    squared_distance = sum_columns(
        (1 if i == j else 2)
        * get("precision", i * n_vars + j)
        * offsets[i]
        * offsets[j]
        for i, j in itertools.combinations_with_replacement(range(n_vars), 2)
    )
    squared_z_scores = array(
        *(offset * offset / get("variances", i) for i, offset in enumerate(offsets))
    )
    max_position = array_position(squared_z_scores, array_max(squared_z_scores)).cast(
        "int"
    )
    return with_measures.join(distributions, list(keys)).select(
        *df.columns,
        sqrt(F.abs(squared_distance)).alias("score"),
        element_at(lit(list(measures)), max_position).alias("main_deviation"),
    )
