"""Comparison of regression models by estimates for rows that they have not seen."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_estimator(rows: DataFrame, estimator: LinearRegression | RandomForestRegressor, features: Sequence[str]) -> PipelineModel:
    """Fit on rows with a label; a missing feature counts as the mean of these rows.  Features of type
    double that have no value at all are left out."""
    counts = rows.agg(*(F.count(c).alias(c) for c in features)).first()
    known = [c for c in features if counts[c]]
    filled = [f"{c}_filled" for c in known]
    return Pipeline(stages=[Imputer(inputCols=known, outputCols=filled), VectorAssembler(inputCols=filled, outputCol="vector"), estimator]).fit(rows)


def estimates_of_unseen(rows: DataFrame, models: dict[str, tuple[LinearRegression | RandomForestRegressor, Sequence[str]]], label: str,
                        folds: int) -> DataFrame:
    """The rows with an estimate of ``label`` in ``mean_estimate`` and under each model's name, made
    only from labelled rows of other folds, which the column ``fold`` numbers from 1.

    Estimates are null if no other fold has a labelled row.  Rows are read anew for every fold, so
    pass a stored table."""
    parts = []
    for fold in range(1, folds + 1):
        seen, unseen = rows.where((F.col("fold") != fold) & F.col(label).isNotNull()), rows.where(F.col("fold") == fold)
        mean = seen.agg(F.avg(label)).first()[0]
        part = unseen.withColumn("mean_estimate", F.lit(mean).cast("double"))
        for name, (estimator, features) in models.items():
            if mean is None:
                part = part.withColumn(name, F.lit(None).cast("double"))
            else:
                scored = fit_estimator(seen, estimator, features).transform(part)
                part = scored.select(*part.columns, F.col(estimator.getPredictionCol()).alias(name))
        parts.append(part)
    return reduce(DataFrame.unionByName, parts)
