"""Out-of-fold ridge regression, with the models for all folds fitted together.

Each row is scored by the model that held out its fold. Only a small matrix of sufficient statistics
per fold is collected to the driver.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

N_FOLDS = 5
_RIDGE_PENALTY = 0.1


def assign_fold(*key_cols: str) -> Column:
    """Assign a fold by hashing `key_cols`, so rows with the same key share a fold."""
    return pmod(xxhash64(*key_cols), N_FOLDS).cast("int")


def replicate_per_model(df: DataFrame) -> DataFrame:
    """Replicate each row once per fold model, adding the `model` index column."""
    return df.withColumn("model", explode(sequence(lit(0), lit(N_FOLDS - 1))))


def clip_feature(value: Column, limit: float) -> Column:
    """Clip a centered feature to `[-limit, limit]`, imputing nulls with 0."""
    imputed = coalesce(value.cast("double"), lit(0.0))
    return least(greatest(imputed, lit(-limit)), lit(limit))


def shrunk_mean(
    total: Column, weight: Column, prior: Column | float, prior_weight: float
) -> Column:
    """Return a group's mean shrunk toward `prior`, with more shrinkage for low-weight groups."""
    total, weight = (coalesce(value, lit(0.0)) for value in (total, weight))
    return (total + prior * prior_weight) / (weight + prior_weight)


def fit_out_of_fold(
    df: DataFrame, feature_cols: Sequence[str], max_error: float
) -> Column:
    """Fit one model per fold and return an expression predicting `target` with a row's `model`.

    `df` must have `fold` and `weight` columns. Each model is fitted twice. The second fit excludes
    rows whose initial absolute residual exceeds `max_error`, treating them as data entry errors.
    """
    train_df = replicate_per_model(df.filter(isnotnull("target"))).filter(
        "model != fold"
    )
    initial_prediction = _fit_ridge_predictor(train_df, feature_cols)
    return _fit_ridge_predictor(
        train_df.filter(F.abs(col("target") - initial_prediction) <= max_error),
        feature_cols,
    )


def _fit_ridge_predictor(train_df: DataFrame, feature_cols: Sequence[str]) -> Column:
    terms = ["1", *feature_cols, "target"]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    moment_exprs = (
        expr(f"sum(weight * {terms[i]} * {terms[j]})") for i, j in index_pairs
    )

    moments = np.zeros((N_FOLDS, len(terms), len(terms)))
    for model, *values in train_df.groupBy("model").agg(*moment_exprs).collect():
        for (i, j), value in zip(index_pairs, values):
            moments[model, i, j] = moments[model, j, i] = value
    penalty = _RIDGE_PENALTY * np.eye(len(terms) - 1)
    coefficients = np.linalg.solve(
        moments[:, :-1, :-1] + penalty, moments[:, :-1, -1:]
    )[:, :, 0]

    formulas = (
        " + ".join(f"{coef:.17e} * {term}" for coef, term in zip(row, terms))
        for row in coefficients
    )
    return expr(f"array({', '.join(formulas)})[model]")
