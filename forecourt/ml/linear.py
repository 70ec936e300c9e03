"""Linear models with interpretable coefficients."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    lit,
    unwrap_udt,
    when,
)

from forecourt.ml.features import (
    FeatureSet,
    assemble_features,
    index_values,
    sparse_vector,
)
from forecourt.sources.storage import materialize

# The maximum number of features supported by MLlib's normal equation solver.
MAX_DIRECT_UNKNOWNS = 4096
MAX_ITERATIONS = 5000

_ROUNDING_ERROR = 1e-14


def fit_bivariate_ols(
    rows: DataFrame,
    group_cols: Sequence[str],
    target_col: str,
    x1_col: str,
    x2_col: str,
) -> DataFrame:
    """Fit an OLS regression of the target on two integer columns for each group, in a single aggregation.

    Returns ``rows``, ``intercept`` and a ``<column>_slope`` per predictor. The coefficients are null unless the
    solution is unique. The singularity check uses exact sums, so rounding cannot produce a spurious solution.
    """

    def exact_sum(value: Column) -> Column:
        return F.sum(value.cast("decimal(20,0)"))

    def covariance(left: str, right: str) -> Column:
        scaled = count("*") * exact_sum(col(left) * col(right)) - exact_sum(
            col(left)
        ) * exact_sum(col(right))
        return scaled.cast("double") / count("*") / count("*")

    moments = rows.groupBy(*group_cols).agg(
        count("*").alias("rows"),
        *(avg(name).alias(name) for name in (target_col, x1_col, x2_col)),
        covariance(x1_col, x1_col).alias("aa"),
        covariance(x1_col, x2_col).alias("ab"),
        covariance(x2_col, x2_col).alias("bb"),
        covar_pop(x1_col, target_col).alias("ay"),
        covar_pop(x2_col, target_col).alias("by"),
    )
    aa, ab, bb, ay, by = map(col, ("aa", "ab", "bb", "ay", "by"))
    determinant = when(aa * bb - ab * ab > _ROUNDING_ERROR * aa * bb, aa * bb - ab * ab)
    x1_slope = (ay * bb - by * ab) / determinant
    x2_slope = (by * aa - ay * ab) / determinant
    return moments.select(
        *group_cols,
        "rows",
        (col(target_col) - x1_slope * col(x1_col) - x2_slope * col(x2_col)).alias(
            "intercept"
        ),
        x1_slope.alias(f"{x1_col}_slope"),
        x2_slope.alias(f"{x2_col}_slope"),
    )


def fit_level_effects(
    rows: DataFrame, factors: Sequence[str], target_col: str
) -> DataFrame:
    """Model the target as its ``mean`` plus one ``effect`` per ``factor`` and ``level``.

    Uses ridge regression, minimising the squared errors plus the squared effects. Rows with identical levels are
    pre-aggregated into one weighted row, which leaves the solution unchanged. The solution is unique, so MLlib's
    direct solver and the iterative one used for many levels agree. Raises ``ArithmeticError`` if the iterative
    solver does not converge.
    """
    weight = col("weight")
    aggregated = materialize(
        rows.groupBy(*factors).agg(
            count("*").alias("weight"), avg(target_col).alias("label")
        )
    )
    by_level = aggregated.unpivot("weight", list(factors), "feature", "value").groupBy(
        "feature", "value"
    )
    levels = materialize(
        index_values(
            by_level.agg(F.sum(weight).alias("rows")), "feature", "value", lit(True)
        )
    )
    mean = (
        aggregated.agg(F.sum(weight * col("label")) / F.sum(weight)).first()[0] or 0.0
    )

    indicators = FeatureSet((), tuple(factors))
    design_df = assemble_features(
        aggregated.withColumn("label", col("label") - mean), levels, indicators
    )
    # A level's effect is the prediction for a row that has this level and no other.
    single_level_df = levels.withColumns(
        {name: when(col("feature") == name, col("value")) for name in factors}
    )
    effects = _fit_predict_ridge(
        design_df, assemble_features(single_level_df, levels, indicators)
    )
    return effects.select(
        col("feature").alias("factor"),
        col("value").alias("level"),
        "rows",
        "effect",
        lit(mean).alias("mean"),
    )


def _fit_predict_ridge(design_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Fit weighted ridge regression with a penalty of 1 and no intercept, and add ``effect`` to ``scoring_df``."""
    design_df = materialize(design_df.select("features", "label", "weight"))
    weight = col("weight").cast("double")
    label = col("label")
    weight_sum, weight_sq_sum, label_sq_sum, num_features = design_df.agg(
        F.sum(weight),
        F.sum(weight * weight),
        F.sum(weight * label * label),
        F.max(unwrap_udt("features")["size"]),
    ).first()
    if not label_sq_sum:
        return scoring_df.withColumn("effect", lit(0.0))

    # MLlib ignores constant columns. An all-zero row gives every column variance without adding to the error.
    zero_vector = sparse_vector(
        num_features, array().cast("array<int>"), array().cast("array<double>")
    )
    zero_row_df = design_df.sparkSession.range(1, numPartitions=1).select(
        zero_vector, lit(0.0), lit(weight_sum)
    )
    total_weight = 2 * weight_sum
    # MLlib averages the errors and divides the penalty by the label's standard deviation: the population
    # standard deviation in the direct solver, and the sample standard deviation in the iterative one.
    use_direct_solver = num_features <= MAX_DIRECT_UNKNOWNS
    label_stddev = math.sqrt(
        label_sq_sum
        / (
            total_weight
            if use_direct_solver
            else total_weight - (weight_sq_sum + weight_sum * weight_sum) / total_weight
        )
    )
    ridge = LinearRegression(
        solver="normal" if use_direct_solver else "l-bfgs",
        regParam=label_stddev / total_weight,
        fitIntercept=False,
        standardization=False,
        weightCol="weight",
        predictionCol="effect",
        maxIter=MAX_ITERATIONS,
        tol=1e-15,
    )
    model = ridge.fit(design_df.union(zero_row_df))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"The effects of {num_features} levels did not converge in {MAX_ITERATIONS} steps."
        )
    return model.transform(scoring_df)
