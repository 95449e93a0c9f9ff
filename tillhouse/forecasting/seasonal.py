"""Additive models of daily revenue: trend, weekly seasonality and yearly seasonality.

The model follows Taylor and Letham, "Forecasting at Scale" (2018). Spark aggregates orders to
one row per series and date, builds the Fourier terms and evaluates the fitted models. NumPy only
solves for each series' few dozen coefficients, in a task that receives one row per date.

A series has key columns plus `date` and `revenue`. Absent dates are treated as missing, not zero.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import register_module_for_executors

# Period in days and number of harmonics (Fourier order) for each seasonality.
SEASONALITIES = {"weekly": (7, 3), "yearly": (365.25, 10)}

# Number of candidate trend changepoints, and the leading fraction of the history they span.
BENDS, BENDING_SHARE = 25, 0.8

# Prior scales, as fractions of peak revenue (per two years for the trend). They are tight enough
# to fit both seasonalities on a history of any length: coefficients that a short history can't
# identify shrink towards 0. The k-th harmonic gets 1/k of its seasonality's prior scale.
TREND_DAYS = 730
LEVEL_PRIOR = 5.0
SLOPE_PRIOR = 0.25
BEND_PRIOR = 0.05
SEASONALITY_PRIORS = {"weekly": 0.5, "yearly": 0.1}
SMALLEST_BEND, SMALLEST_NOISE = 1e-3, 1e-12
REWEIGHTING_ITERATIONS = 100

MODEL_SCHEMA = """
    last_date date, level double, slope double, bend_days array<double>, bends array<double>,
    wave_weights array<double>, mean_revenue double, noise_variance double, drift double"""

# Maps (day offsets from the last date, Fourier terms, revenue) to model columns.
Solver = Callable[[np.ndarray, np.ndarray, np.ndarray], dict]


def fit_linear_trend(
    series: DataFrame, keys: Sequence[str], min_dates: int = 2
) -> DataFrame:
    """Fit one least squares model per series, with a ridge penalty of 1 on the Fourier terms."""
    return _fit(series, keys, _solve_linear, min_dates)


def fit_piecewise_trend(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit one model per series, using a piecewise linear trend with sparse changepoints."""
    return _fit(series, keys, _solve_piecewise, min_dates=1)


def with_components(models: DataFrame, date_col: str) -> DataFrame:
    """Add the `trend`, `weekly` and `yearly` components at `date_col`, and their sum, `fitted`."""
    day = F.datediff(date_col, "last_date")
    hinges = F.transform(
        "bend_days", lambda changepoint: F.greatest(day - changepoint, F.lit(0.0))
    )
    components = {
        "trend": F.col("level") + F.col("slope") * day + _dot(F.col("bends"), hinges)
    }
    start = 1
    for name, (period, harmonics) in SEASONALITIES.items():
        weights = F.slice("wave_weights", start, 2 * harmonics)
        components[name] = _dot(weights, _fourier_terms(date_col, period, harmonics))
        start += 2 * harmonics
    return models.withColumns(components).withColumn(
        "fitted", sum(map(F.col, components))
    )


def expected_variance(date_col: str) -> Column:
    """Return the variance of revenue around `fitted` at `date_col` for a piecewise trend model.

    Noise scales with order volume, and possible future changepoints add trend uncertainty.
    """
    relative_volume = F.when(
        F.col("mean_revenue") > 0, F.col("fitted") / F.col("mean_revenue")
    )
    noise = F.col("noise_variance") * F.greatest(
        relative_volume.otherwise(1.0), F.lit(0.25)
    )
    horizon_days = F.greatest(F.datediff(date_col, "last_date"), F.lit(0))
    return noise + F.col("drift") * horizon_days**3


def _fourier_terms(date_col: str, period: float, harmonics: int) -> Column:
    angle = F.unix_date(date_col) % period * (2 * math.pi / period)
    multiples = F.sequence(F.lit(1), F.lit(harmonics))
    return F.flatten(
        F.transform(multiples, lambda k: F.array(F.sin(k * angle), F.cos(k * angle)))
    )


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b
    )


def _fit(
    series: DataFrame, keys: Sequence[str], solver: Solver, min_dates: int
) -> DataFrame:
    def fit_series(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < min_dates:
            return pd.DataFrame()
        pdf = pdf.sort_values("day")
        last = pdf.iloc[-1]
        revenue = pdf["revenue"].to_numpy()
        model = solver(
            (pdf["day"] - last["day"]).to_numpy(float), np.stack(pdf["waves"]), revenue
        )
        metadata = {"last_date": last["date"], "mean_revenue": np.abs(revenue).mean()}
        return pd.DataFrame([{key: last[key] for key in keys} | metadata | model])

    register_module_for_executors(__name__)
    training_df = series.select(
        *keys,
        "date",
        F.unix_date("date").alias("day"),
        F.col("revenue").cast("double"),
        F.concat(
            *(_fourier_terms("date", *season) for season in SEASONALITIES.values())
        ).alias("waves"),
    )
    key_ddl = [f"{name} {dtype}" for name, dtype in series.select(*keys).dtypes]
    return training_df.groupBy(*keys).applyInPandas(
        fit_series, ", ".join([*key_ddl, MODEL_SCHEMA])
    )


def _solve_linear(days: np.ndarray, waves: np.ndarray, revenue: np.ndarray) -> dict:
    design = np.column_stack([np.ones_like(days), days, waves])
    weights, _ = _solve_ridge(design, revenue, np.r_[0, 0, np.ones(waves.shape[1])])
    return {
        "level": weights[0],
        "slope": weights[1],
        "bend_days": [],
        "bends": [],
        "wave_weights": weights[2:],
        "noise_variance": np.mean((revenue - design @ weights) ** 2),
        "drift": 0.0,
    }


def _solve_piecewise(days: np.ndarray, waves: np.ndarray, revenue: np.ndarray) -> dict:
    """Find MAP weights by iteratively reweighted ridge, with a Laplace prior on slope changes."""
    peak = np.abs(revenue).max() or 1.0
    changepoint_indices = np.linspace(
        0, BENDING_SHARE * (len(days) - 1), BENDS + 1
    ).astype(int)
    changepoints = np.unique(days[changepoint_indices])[1:]
    hinges = np.maximum(days[:, None] - changepoints, 0)
    design = np.column_stack(
        [np.ones_like(days), days / TREND_DAYS, hinges / TREND_DAYS, waves]
    )
    target = revenue / peak
    changepoint_slice = slice(2, 2 + len(changepoints))

    seasonal_scales = [
        np.repeat(SEASONALITY_PRIORS[name] / np.arange(1, harmonics + 1), 2)
        for name, (_, harmonics) in SEASONALITIES.items()
    ]
    scales = np.concatenate(
        [[LEVEL_PRIOR, SLOPE_PRIOR], [BEND_PRIOR] * len(changepoints), *seasonal_scales]
    )
    precision = scales**-2
    noise_variance = target.var()
    for _ in range(REWEIGHTING_ITERATIONS):
        weights, dof = _solve_ridge(
            design, target, max(noise_variance, SMALLEST_NOISE) * precision
        )
        noise_variance = np.sum((target - design @ weights) ** 2) / max(
            len(days) - dof, 1
        )
        precision[changepoint_slice] = [
            1 / (BEND_PRIOR * magnitude) if magnitude > SMALLEST_BEND else np.inf
            for magnitude in np.abs(weights[changepoint_slice])
        ]

    weights = weights * peak
    slope_changes = weights[changepoint_slice] / TREND_DAYS
    return {
        "level": weights[0],
        "slope": weights[1] / TREND_DAYS,
        "bend_days": changepoints[slope_changes != 0],
        "bends": slope_changes[slope_changes != 0],
        "wave_weights": weights[changepoint_slice.stop :],
        "noise_variance": noise_variance * peak**2,
        # Variance per cubed forecast day if changepoints recur at their historical rate and size.
        "drift": np.sum(slope_changes**2) / max(-days[0], 1) / 3,
    }


def _solve_ridge(
    design: np.ndarray, target: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Solve a ridge regression and return the weights and effective degrees of freedom.

    An infinite penalty fixes the corresponding weight at 0.
    """
    is_active = np.isfinite(penalties)
    weights = np.zeros(len(penalties))
    active_design = design[:, is_active]
    gram = active_design.T @ active_design
    penalised_gram = gram + np.diag(penalties[is_active])
    weights[is_active] = np.linalg.solve(penalised_gram, active_design.T @ target)
    return weights, np.trace(np.linalg.solve(penalised_gram, gram))
