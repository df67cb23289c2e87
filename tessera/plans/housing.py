"""Housing table: profiling, correlations, sampling and the median-value regression.

The regression jobs share one definition: rows of :func:`housing_feature_vectors`, a seeded
70/30 hash split, and an elastic-net fit (10 iterations, penalty 0.3, L1 share 0.8).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import comparison, regression
from tessera.operators.relational import multiples_of
from tessera.operators.stats import numeric_columns, profile, target_correlation
from tessera.session import new_work_dir
from tessera.sources.tables import read_table

DEFAULT_FEATURES = ("nox", "rm", "dis", "rad", "tax", "ptratio", "b")
LABEL = "medv"


def load_housing(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    """The stored table, or CSV files with a header, kept cached for the steps that follow."""
    return housing_from_csv(spark, csv_path) if csv_path else read_table(spark, data_dir, "housing")


def housing_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The housing CSV with inferred types, cached for the profile, correlation and regression
    steps that follow (call ``unpersist()`` when done)."""
    from tessera.sources.files import read_inferred_csv

    return read_inferred_csv(spark, path, cache=True)


def housing_profile(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    """Count, mean, sample stddev, min and max of every numeric column, in one scan."""
    return profile(load_housing(spark, data_dir, csv_path))


def integer_figures(df: DataFrame, columns: Sequence[str], order: str) -> DataFrame:
    """Count, first value by ``order``, minimum, maximum and sum of squares of each column's
    values: all, those of 0 or more, the multiples of 3, and those over 20.

    One aggregation over the table; a subset without values has count 0 and otherwise nulls."""
    figures = []
    for name in columns:
        value = F.col(name)
        subsets = {"all": value.isNotNull(), "non_negative": value >= 0, "multiple_of_3": multiples_of(value, 3),
                   "over_20": value > 20}
        for subset, inside in subsets.items():
            chosen = F.when(inside, value)
            first = F.min(F.when(inside, F.struct(F.col(order).isNull(), F.col(order), value.alias("value"))))
            figures.append(F.struct(
                F.lit(name).alias("column"), F.lit(subset).alias("subset"), F.count(chosen).alias("count"),
                first["value"].cast("int").alias("first"), F.min(chosen).cast("int").alias("min"),
                F.max(chosen).cast("int").alias("max"),
                F.sum(chosen.cast("double") * chosen.cast("double")).alias("sum_squares")))
    return df.agg(F.array(*figures).alias("figures")).select(F.inline("figures"))


def housing_integer_figures(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    """Figures of the integer columns ``chas``, ``rad`` and ``tax``, from the stored table or from
    CSV files with a header."""
    return integer_figures(load_housing(spark, data_dir, csv_path), ("chas", "rad", "tax"), "tract_id")


def housing_target_correlation(spark: SparkSession, data_dir: str, target: str = LABEL) -> DataFrame:
    """Pearson correlation of every non-text column with the target, null when undefined."""
    return target_correlation(load_housing(spark, data_dir), target)


def housing_sample(spark: SparkSession, data_dir: str, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """A seeded sample without replacement: a row is kept when a hash of its values and the
    seed falls below ``fraction``, so the same rows come back whatever the partitioning."""
    return sample_rows(load_housing(spark, data_dir), fraction, seed)


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Numeric columns of the rows whose seeded hash falls below ``fraction``."""
    cols = numeric_columns(df)
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(1 << 30)) / float(1 << 30)
    return df.where(u < fraction).select(*cols)


def housing_feature_vectors(spark: SparkSession, data_dir: str,
                            features: Sequence[str] = DEFAULT_FEATURES, label: str = LABEL,
                            csv_path: str | None = None) -> DataFrame:
    """Feature values as one double array per complete row, beside the label."""
    return regression.feature_rows(load_housing(spark, data_dir, csv_path), features, label, "tract_id")


def fit(spark: SparkSession, data_dir: str, features: Sequence[str] = DEFAULT_FEATURES,
        label: str = LABEL, seed: int = 42, csv_path: str | None = None) -> regression.FittedRegression:
    rows = housing_feature_vectors(spark, data_dir, features, label, csv_path)
    return regression.fit_linear(rows, features, seed=seed)


def housing_linreg_fit(spark: SparkSession, data_dir: str, seed: int = 42, csv_path: str | None = None) -> DataFrame:
    """``(term, weight)``: the intercept and one weight per feature."""
    fitted = fit(spark, data_dir, seed=seed, csv_path=csv_path)
    terms = [("intercept", float(fitted.model.intercept))] + [
        (name, float(w)) for name, w in zip(fitted.feature_names, fitted.model.coefficients.toArray())]
    return spark.createDataFrame(terms, "term string, weight double")


def housing_linreg_summary(spark: SparkSession, data_dir: str, seed: int = 42, csv_path: str | None = None) -> DataFrame:
    """Training metrics from the model's own predictions, with the solver's iteration count and
    objective history."""
    fitted = fit(spark, data_dir, seed=seed, csv_path=csv_path)
    summary = fitted.model.summary
    metrics = regression.error_metrics(fitted.score(fitted.train), "n_train")
    history = [float(v) for v in summary.objectiveHistory]
    return metrics.select(
        "n_train", "rmse", "r2", F.lit(int(summary.totalIterations)).alias("iterations"),
        F.array(*[F.lit(v) for v in history]).cast("array<double>").alias("objective_history"))


def housing_linreg_residuals(spark: SparkSession, data_dir: str, seed: int = 42, csv_path: str | None = None) -> DataFrame:
    """Label, prediction and residual of every training row."""
    fitted = fit(spark, data_dir, seed=seed, csv_path=csv_path)
    scored = fitted.score(fitted.train)
    return scored.select("tract_id", "label", "prediction",
                         (F.col("label") - F.col("prediction")).alias("residual"))


def housing_linreg_predict(spark: SparkSession, data_dir: str, seed: int = 42, csv_path: str | None = None) -> DataFrame:
    """Predictions of the fitted model for every held-out row."""
    fitted = fit(spark, data_dir, seed=seed, csv_path=csv_path)
    return fitted.score(fitted.test).select("tract_id", "features", "label", "prediction")


def housing_linreg_holdout_metrics(spark: SparkSession, data_dir: str, seed: int = 42, csv_path: str | None = None) -> DataFrame:
    """Held-out row count, RMSE and R-squared of the regression."""
    return regression.error_metrics(housing_linreg_predict(spark, data_dir, seed, csv_path), "n_test")


def housing_model_comparison(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 42, store_dir: str | None = None) -> DataFrame:
    """For every tract the home value as estimated by a mean, a linear model and decision trees that have
    not seen it.  The model with the lower error is fitted to all tracts and saved in ``model``
    below the folder."""
    d = store_dir or new_work_dir(spark, "housing-models")
    housing = load_housing(spark, data_dir).dropDuplicates(["tract_id"])
    columns = [c for c in numeric_columns(housing) if c not in ("tract_id", LABEL)]
    fold = (F.pmod(F.xxhash64(F.lit(seed), "tract_id"), F.lit(folds)) + 1).cast("int")
    housing.select("tract_id", LABEL, fold.alias("fold"), *(F.col(c).cast("double") for c in columns)).write.parquet(f"{d}/tracts")
    tracts = spark.read.parquet(f"{d}/tracts")
    models = {"linear_estimate": (LinearRegression(featuresCol="vector", labelCol=LABEL, maxIter=10, regParam=0.3, elasticNetParam=0.8), DEFAULT_FEATURES),
              "tree_estimate": (RandomForestRegressor(featuresCol="vector", labelCol=LABEL, numTrees=30, maxDepth=8, seed=seed), columns)}
    comparison.estimates_of_unseen(tracts, models, LABEL, folds).select(
        "tract_id", LABEL, "fold", "mean_estimate", *models).write.parquet(f"{d}/estimates")
    estimates = spark.read.parquet(f"{d}/estimates")
    errors = estimates.agg(*(F.avg((F.col(name) - F.col(LABEL)) ** 2).alias(name) for name in models)).first().asDict()
    if None not in errors.values():
        best = min(errors, key=errors.get)
        comparison.fit_estimator(tracts.where(F.col(LABEL).isNotNull()), *models[best]).write().save(f"{d}/model")
    return estimates


# ---------------------------------------------------------------------------------------------
# Expected results as DuckDB SQL

_NUMERIC = ["tract_id", "crim", "zn", "indus", "chas", "nox", "rm", "age", "dis", "rad", "tax",
            "ptratio", "b", "lstat", "medv"]

HOUSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM housing" for c in _NUMERIC)

HOUSING_TARGET_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, CASE WHEN count(*) >= 2 AND stddev_pop({c}) > 0 AND stddev_pop(medv) > 0 "
    f"THEN greatest(-1.0, least(1.0, covar_pop({c}, medv) / (stddev_pop({c}) * stddev_pop(medv)))) END AS corr "
    f"FROM housing WHERE {c} IS NOT NULL AND medv IS NOT NULL" for c in _NUMERIC)

HOUSING_FEATURE_VECTORS_SQL = """
SELECT tract_id, [CAST(nox AS DOUBLE), rm, dis, rad, tax, ptratio, b] AS features, medv AS label
FROM housing
WHERE medv IS NOT NULL AND nox IS NOT NULL AND rm IS NOT NULL AND dis IS NOT NULL AND rad IS NOT NULL
  AND tax IS NOT NULL AND ptratio IS NOT NULL AND b IS NOT NULL
"""

HOUSING_INTEGER_FIGURES_SQL = """
WITH v AS (SELECT tract_id, unnest(['chas', 'rad', 'tax']) AS "column", CAST(unnest([chas, rad, tax]) AS INTEGER) AS v FROM housing),
s AS (SELECT *, unnest(['all', 'non_negative', 'multiple_of_3', 'over_20']) AS subset,
             unnest([true, v >= 0, v % 3 = 0, v > 20]) AS inside FROM v)
SELECT "column", subset, count(v) FILTER (WHERE inside) AS count, arg_min(v, tract_id) FILTER (WHERE inside) AS first,
       min(v) FILTER (WHERE inside) AS min, max(v) FILTER (WHERE inside) AS max,
       sum(CAST(v AS DOUBLE) * v) FILTER (WHERE inside) AS sum_squares
FROM s GROUP BY "column", subset
"""
