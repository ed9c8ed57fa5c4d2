"""Minimum covariance determinant (MCD) estimation on DataFrames, for any number of cohorts of any size.

The estimate is the mean and covariance of the most concentrated subset of a cohort's points. It is computed with
concentration steps (C-steps; Rousseeuw and Van Driessen, 1999) from two deterministic initializations, then
reweighted. Each covariance is regularized by adding the identity matrix (following Boudt et al., 2020), so features
should be scaled such that one unit is the smallest meaningful spread. Regularization keeps the estimate well defined
when a feature is constant or a cohort is very small.

Each C-step is a single pass over all points. Tasks aggregate moments into narrow distance bins, which are selected
in order of increasing distance, so a cohort's points are never sorted or collected.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.skew import lookup_join
from tillhouse.storage.scratch import materialize

MAX_STEPS = 30
# Convergence threshold: stop when no log-determinant decreases by more than this.
_TOLERANCE = 0.01
_BINS_PER_LOG_UNIT = 64
# Quantizing to multiples of a power of two makes sums exact, so the estimate does not depend on row order.
_GRID = 32
_REWEIGHTING_QUANTILE = 0.975
_FIT_KEYS = ("cohort", "start")


def fit(points_df: DataFrame, n_dims: int, support_fraction: float = 0.75) -> DataFrame:
    """Fit the MCD estimator and return one row per ``cohort`` with its ``centre`` and ``precision``.

    Args:
        points_df: Points with ``cohort`` and an array column ``x``. Scanned once per step, so should be materialized.
        support_fraction: Fraction of each cohort's points assumed to be inliers.
    """
    if not 0.5 <= support_fraction < 1:
        raise ValueError("The support must be at least a half and below 1")
    axes = range(n_dims)
    points_df = points_df.select(
        "cohort",
        F.array(*(F.rint(F.col("x")[i] * _GRID) / _GRID for i in axes)).alias("x"),
    )
    terms = {"n": "1D"} | {f"s{i}": f"x[{i}]" for i in axes}
    terms |= {
        f"s{i}_{j}": f"x[{i}] * x[{j}]"
        for i, j in combinations_with_replacement(axes, 2)
    }
    moments = [F.expr(f"sum({term}) AS {name}") for name, term in terms.items()]

    # An exact median keeps one counter per distinct value, and quantization keeps the cardinality low.
    medians = F.array(*(F.median(F.col("x")[i]) for i in axes)).alias("median")
    stats_df = materialize(points_df.groupBy("cohort").agg(*moments, medians))
    cohort_sizes_df = stats_df.select("cohort", F.col("n").cast("long").alias("count"))
    n_models = 2 * stats_df.count()
    identity = F.lit([float(i == j) for i in axes for j in axes])
    empirical_df = _estimate_parameters(stats_df, n_dims, 1.0).select(
        "cohort", F.lit(0).alias("start"), "centre", "precision"
    )
    models_df = empirical_df.union(
        stats_df.select("cohort", F.lit(1), "median", identity)
    )
    models_df = models_df.withColumn("log_det", F.lit(math.inf))

    def compute_distances(params_df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            points_df, params_df, ["cohort"], n_models, key_rows=cohort_sizes_df
        )
        return joined_df.withColumn("distance", squared_distance(n_dims))

    for _ in range(MAX_STEPS):
        distance_bin = F.floor(F.log1p("distance") * _BINS_PER_LOG_UNIT).alias("ring")
        bins_df = (
            compute_distances(models_df)
            .groupBy(*_FIT_KEYS, distance_bin)
            .agg(*moments, F.max("log_det").alias("before"))
        )
        model_window = Window.partitionBy(*_FIT_KEYS)
        remaining_support = support_fraction * F.sum("n").over(model_window) - (
            F.sum("n").over(model_window.orderBy("ring")) - F.col("n")
        )
        support_df = bins_df.withColumn(
            "share", F.least(remaining_support / F.col("n"), F.lit(1.0))
        ).filter("share > 0")
        moments_df = support_df.groupBy(*_FIT_KEYS, "before").agg(
            *(F.expr(f"sum(share * {name}) AS {name}") for name in terms)
        )
        estimates_df = _estimate_parameters(
            moments_df, n_dims, _consistency_factor(support_fraction, n_dims)
        )
        models_df = materialize(
            estimates_df.select(*_FIT_KEYS, "centre", "precision", "log_det", "before")
        )
        if not models_df.filter(
            F.col("before") - F.col("log_det") > _TOLERANCE
        ).count():
            break

    best_models_df = models_df.groupBy("cohort").agg(
        F.min(F.struct("log_det", "start", "centre", "precision")).alias("best")
    )
    inliers_df = compute_distances(
        best_models_df.select("cohort", "best.centre", "best.precision")
    )
    inliers_df = inliers_df.filter(
        F.col("distance") <= chi_square_quantile(_REWEIGHTING_QUANTILE, n_dims)
    )
    reweighted_df = _estimate_parameters(
        inliers_df.groupBy("cohort").agg(*moments),
        n_dims,
        _consistency_factor(_REWEIGHTING_QUANTILE, n_dims),
    )
    return reweighted_df.select("cohort", "centre", "precision")


def squared_distance(n_dims: int) -> Column:
    """Compute the squared Mahalanobis distance of ``x`` from ``centre`` using the row-major ``precision`` matrix."""
    return F.expr(
        " + ".join(
            f"{1 + (i != j)} * precision[{i * n_dims + j}] * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
            for i, j in combinations_with_replacement(range(n_dims), 2)
        )
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 2 * dof
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    half = value / 2
    powers = (dof / 2 + term for term in range(400 + 2 * dof))
    return math.fsum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )


def _consistency_factor(fraction: float, n_dims: int) -> float:
    """Return the factor that scales the covariance of a Gaussian's central ``fraction`` up to its full covariance."""
    return fraction / _chi_square_cdf(chi_square_quantile(fraction, n_dims), n_dims + 2)


def _estimate_parameters(
    moments_df: DataFrame, p: int, correction_factor: float
) -> DataFrame:
    """Add ``centre``, ``precision`` and ``log_det`` columns computed from the aggregated moments.

    Applying the sweep operator to every pivot of the covariance matrix yields its negated inverse.
    """
    covariance_sql = ", ".join(
        f"{correction_factor!r}D * (s{min(i, j)}_{max(i, j)} - s{i} * s{j} / n) / n + {int(i == j)}"
        for i in range(p)
        for j in range(p)
    )
    sweep_sql = f"""
        aggregate(sequence(0, {p - 1}), named_struct('m', array({covariance_sql}), 'log_det', 0D), (a, k) -> named_struct(
            'm', transform(a.m, (v, e) -> CASE
                WHEN e = k * {p + 1} THEN -1 / v
                WHEN e div {p} = k OR e % {p} = k THEN v / a.m[k * {p + 1}]
                ELSE v - a.m[e - e % {p} + k] * a.m[k * {p} + e % {p}] / a.m[k * {p + 1}] END),
            'log_det', a.log_det + ln(a.m[k * {p + 1}])))"""
    return moments_df.withColumn("swept", F.expr(sweep_sql)).withColumns(
        {
            "centre": F.expr(f"array({', '.join(f's{i} / n' for i in range(p))})"),
            "precision": F.expr("transform(swept.m, v -> -v)"),
            "log_det": F.col("swept.log_det"),
        }
    )
