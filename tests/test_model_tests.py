"""Models judged on what they have not seen; the small tables are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from tessera.plans.housing import housing_model_comparison
from tessera.plans.movies import ratings_typed_load
from tessera.sources.tables import read_table


def test_estimates_of_unseen_tracts(spark, sf01, scratch):
    rows = housing_model_comparison(spark, sf01, store_dir=f"{scratch}/run").collect()
    values = dict(map(tuple, read_table(spark, sf01, "housing").select("tract_id", "medv").distinct().collect()))
    assert {r.tract_id: r.medv for r in rows} == values and len(rows) == len(values)
    assert {r.fold for r in rows} == {1, 2, 3, 4, 5}
    for fold in range(1, 6):
        others = [r.medv for r in rows if r.fold != fold and r.medv is not None]
        assert {round(r.mean_estimate, 6) for r in rows if r.fold == fold} == {round(sum(others) / len(others), 6)}

    def error(name):
        return sum((r[name] - r.medv) ** 2 for r in rows if r.medv is not None)

    assert max(error("linear_estimate"), error("tree_estimate")) < error("mean_estimate")
    used = 13 if error("tree_estimate") < error("linear_estimate") else 7
    assert PipelineModel.load(f"{scratch}/run/model").stages[-1].numFeatures == used


@pytest.mark.parametrize("labels", [0, 1, 40])
def test_own_value_plays_no_part(spark, scratch, labels):
    columns = "crim zn indus chas nox rm age dis rad tax ptratio b lstat".split()

    def estimates(name, changed):
        rows = spark.range(60).select(
            F.col("id").alias("tract_id"), *((F.col("id") * (k + 3) % 7).cast("double").alias(c) if c != "zn" else F.lit(None).cast("double").alias(c)
                                             for k, c in enumerate(columns)),
            F.when(F.col("id") == 3, F.lit(changed) if labels else None).when(F.col("id") < labels, F.col("id").cast("double")).alias("medv"))
        rows.write.parquet(os.path.join(scratch, name, "housing.parquet"))
        return {r.tract_id: r for r in housing_model_comparison(spark, os.path.join(scratch, name)).collect()}

    one, other = estimates("one", 5.0), estimates("other", 5000.0)
    assert len(one) == 60
    names = ("mean_estimate", "linear_estimate", "tree_estimate")
    assert [one[3][n] for n in names] == [other[3][n] for n in names]
    if labels == 40:
        assert None not in [r[n] for r in one.values() for n in names]
