"""Table statistics computed in one scan: profiles, correlations, distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of a numeric type (int, bigint, float, double, decimal ...), in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def non_string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if not isinstance(f.dataType, (T.StringType, T.BinaryType))]


def _long(df: DataFrame, columns: Sequence[str], target: str | None = None) -> DataFrame:
    """One row per (input row, column): ``column``, ``x`` (and ``y``, the target) as doubles.

    A statistic per column then becomes one small aggregation grouped by ``column`` -- a few
    aggregate buffers instead of dozens side by side, which keeps the aggregation inside
    whole-stage code generation; the partial aggregation per task still ships only one row
    per column and task.
    """
    structs = []
    for c in columns:
        parts = [F.lit(c).alias("column"), F.col(c).cast("double").alias("x")]
        if target is not None:
            parts.append(F.col(target).cast("double").alias("y"))
        structs.append(F.struct(*parts))
    return df.select(F.inline(F.array(*structs)))


def _every_column(df: DataFrame, columns: Sequence[str], stats: DataFrame) -> DataFrame:
    # One output row per column, even when the table is empty.
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(stats, "column", "left")


def profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column, count, mean, stddev, min, max)`` per numeric column, in one scan.

    ``stddev`` is the sample form; statistics are over non-null values, all null when a column
    has no values and ``stddev`` null with a single value.  Unlike ``describe()``, which returns
    text, every statistic is a double.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    x = F.col("x")
    stats = _long(df, cols).groupBy("column").agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("stddev"),
        F.min(x).alias("min"), F.max(x).alias("max"))
    out = _every_column(df, cols, stats)
    return out.select("column", F.coalesce("count", F.lit(0)).alias("count"), "mean", "stddev", "min", "max")


def target_correlation(df: DataFrame, target: str, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column, corr)``: Pearson correlation of each column with ``target`` over the rows where
    both are non-null, in one scan.  Null, not an error, when fewer than two such rows exist or
    either side is constant over them."""
    cols = list(columns) if columns is not None else non_string_columns(df)
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    xs, ys = F.when(both, F.col("x")), F.when(both, F.col("y"))
    stats = _long(df, cols, target).groupBy("column").agg(
        F.covar_pop(xs, ys).alias("cov"), F.stddev_pop(xs).alias("sx"), F.stddev_pop(ys).alias("sy"),
        F.count(xs).alias("n"))
    r = F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))
    corr = F.when((F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
                  F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return _every_column(df, cols, stats).select("column", corr.alias("corr"))


def distinct_counts(df: DataFrame, columns: Sequence[str | Sequence[str]]) -> DataFrame:
    """One row: ``n_rows`` plus an exact distinct count per column or column tuple (tuples
    count only combinations without nulls)."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for spec in columns:
        cols = [spec] if isinstance(spec, str) else list(spec)
        name = "n_" + "_".join(cols)
        aggs.append(F.count_distinct(*[F.col(c) for c in cols]).alias(name))
    return df.agg(*aggs)


def approx_distinct_by(df: DataFrame, group_cols: Sequence[str], value_col: str,
                       out_col: str, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct ``value_col`` per group from a DataSketches HLL sketch per group.

    Sketches are built per task and merged across tasks, so memory is bounded per group (a
    short coupon list while a group is small -- then the count is exact -- and 2^k registers
    after that, relative standard error about 1.04 / 2^(k/2), 1.6% for k = 12) however many
    distinct values there are.  Nulls are not counted; a group whose values are all null
    estimates 0.
    """
    sketch = F.hll_sketch_agg(F.col(value_col), lg_config_k)
    return (df.groupBy(*group_cols).agg(sketch.alias("_sketch"))
            .select(*group_cols, F.coalesce(F.hll_sketch_estimate("_sketch"), F.lit(0))
                    .cast("bigint").alias(out_col)))
