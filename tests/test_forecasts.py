"""Test forecasts against synthetic signals, least-squares reference fits and holdout months."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support.comparison import assert_same_rows, run_duckdb_query, values
from tests.support.shops import line, make_order
from tillhouse.anomalies.revenue import revenue_anomalies, detect_anomalous_days
from tillhouse.definitions import get_reference_sql
from tillhouse.forecasting import revenue
from tillhouse.forecasting.linear import linear_forecast
from tillhouse.sales.daily import daily_sales

START_DATE = date(2024, 1, 1)
TWO_YEARS = np.arange(730)
NEXT_MONTH = np.arange(730, 760)


def series(spark, days, amounts):
    rows = [
        (START_DATE + timedelta(int(d)), float(a))
        for d, a in zip(days, amounts, strict=True)
    ]
    return spark.createDataFrame(rows, "date date, revenue double")


def make_trend_with_weekday_effects(days):
    return 1_000 + 2 * days + np.array([0, -30, -10, 5, 40, 150, 120])[days % 7]


def make_noise(stddev):
    return np.random.default_rng(0).normal(0, stddev, len(TWO_YEARS))


def to_sorted_pandas(df, *sort_columns):
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def build_design_matrix(dates):
    days = np.array([(day - date(1970, 1, 1)).days for day in dates], float)
    periods = [7 / k for k in range(1, 4)] + [365.25 / k for k in range(1, 11)]
    angles = 2 * np.pi * days[:, None] / periods
    return np.column_stack([np.ones_like(days), days, np.sin(angles), np.cos(angles)])


def test_seasonal_forecast_extrapolates_trend_and_weekday_effects_with_missing_days(
    spark,
):
    days = TWO_YEARS[TWO_YEARS % 11 != 5]
    history_df = series(spark, days, make_trend_with_weekday_effects(days))
    result = to_sorted_pandas(revenue.seasonal_forecast(history_df), "forecast_date")
    assert list(result.forecast_date) == [
        START_DATE + timedelta(int(day)) for day in NEXT_MONTH
    ]
    for column in (
        "predicted_revenue",
        "predicted_revenue_lower",
        "predicted_revenue_upper",
    ):
        np.testing.assert_allclose(
            result[column], make_trend_with_weekday_effects(NEXT_MONTH), rtol=1e-5
        )


def test_linear_forecast_uses_zero_effect_for_unseen_weekday(spark):
    days = TWO_YEARS[TWO_YEARS % 7 != 6]
    amounts = make_trend_with_weekday_effects(days)
    trend = np.polynomial.Polynomial.fit(days, amounts, 1)
    residuals = amounts - trend(days)
    effects = np.array(
        [*(residuals[days % 7 == weekday].mean() for weekday in range(6)), 0]
    )
    predicted = trend(NEXT_MONTH) + effects[NEXT_MONTH % 7]
    margin = 1.2815515655 * np.std(residuals - effects[days % 7])

    result = to_sorted_pandas(
        linear_forecast(series(spark, days, amounts), []), "forecast_date"
    )
    np.testing.assert_allclose(result.predicted_revenue, predicted, rtol=1e-9)
    np.testing.assert_allclose(
        result.predicted_revenue_upper, predicted + margin, rtol=1e-9
    )


@pytest.mark.parametrize("amounts", [[50], [0] * 40, [-5, 5, -5], [7] * 400])
def test_prediction_interval_is_finite_and_ordered_for_degenerate_history(
    spark, amounts
):
    history_df = series(spark, range(len(amounts)), amounts)
    result = to_sorted_pandas(revenue.seasonal_forecast(history_df), "forecast_date")
    intervals = result[
        ["predicted_revenue_lower", "predicted_revenue", "predicted_revenue_upper"]
    ]
    assert (
        len(intervals) == 30
        and np.isfinite(intervals).all(axis=None)
        and (np.diff(intervals) >= 0).all()
    )


def test_decomposition_is_additive_and_recovers_change_point_and_yearly_seasonality(
    spark,
):
    yearly = 200 * np.sin(2 * np.pi * TWO_YEARS / 365.25)
    amounts = (
        make_trend_with_weekday_effects(TWO_YEARS)
        + 3 * np.maximum(TWO_YEARS - 420, 0)
        + yearly
        + make_noise(5)
    )
    components = to_sorted_pandas(
        revenue.decompose(series(spark, TWO_YEARS, amounts)), "date"
    )
    fitted = components[~components.is_forecast]

    assert components.is_forecast.sum() == 30
    np.testing.assert_allclose(
        fitted.trend + fitted.weekly + fitted.yearly + fitted.remainder, amounts
    )
    np.testing.assert_allclose(fitted.yearly, yearly, atol=10)
    np.testing.assert_allclose(
        np.diff(components.trend), components.trend_slope[:-1], atol=1e-6
    )
    np.testing.assert_allclose(components.trend_slope[[100, 700]], [2, 5], atol=0.1)
    change_point_index = components.trend_slope.diff().idxmax()
    assert (
        components.is_change_point[change_point_index]
        and abs(change_point_index - 420) < 15
    )


def test_anomaly_detection_flags_outage_and_duplicate_load_but_not_weekend_peaks(spark):
    amounts = make_trend_with_weekday_effects(TWO_YEARS) + make_noise(10)
    amounts[[100, 600]] *= [0.3, 2]
    anomalies_df = detect_anomalous_days(series(spark, TWO_YEARS, amounts))
    assert values(anomalies_df, "date") == [
        START_DATE + timedelta(100),
        START_DATE + timedelta(600),
    ]
    assert detect_anomalous_days(
        series(spark, TWO_YEARS, make_trend_with_weekday_effects(TWO_YEARS))
    ).isEmpty()


def test_day_without_orders_is_flagged_with_zero_revenue(spark, shop):
    amounts = make_trend_with_weekday_effects(TWO_YEARS) + make_noise(3)
    days = [int(day) for day in TWO_YEARS if day != 400]
    shop.land(
        "raw_orders",
        [make_order(str(d), START_DATE + timedelta(d), amounts[d]) for d in days],
    )
    shop.land("raw_order_items", [line(str(day)) for day in days])
    anomalies_df = revenue_anomalies(spark, shop.path, threshold=6)
    assert values(anomalies_df, "date", "actual_revenue") == [
        (START_DATE + timedelta(400), 0)
    ]


def test_forecast_is_stable_across_history_lengths(spark, data_dir):
    history = run_duckdb_query(
        get_reference_sql(daily_sales), data_dir / "sf0.1"
    ).sort_by("date")
    history = history.select(["date", "total_revenue"]).rename_columns(
        ["date", "revenue"]
    )
    totals = {}
    for length in (6, 60, 180, 363, 364, 365, 366, len(history)):
        components = to_sorted_pandas(
            revenue.decompose(spark.createDataFrame(history[-length:])), "date"
        )
        assert components.weekly.std() > 0 and components.yearly.std() > 0
        totals[length] = components[components.is_forecast].predicted_revenue.sum()

    totals_near_one_year = [totals[length] for length in (363, 364, 365, 366)]
    assert max(totals_near_one_year) <= 1.05 * min(totals_near_one_year)
    assert all(
        total == pytest.approx(totals[len(history)], rel=0.3)
        for total in totals.values()
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_country_forecasts_match_reference_ridge_regression(spark, data_dir, scale):
    query = """
        SELECT coalesce(shipping_address_country, 'unknown') AS country, order_date::DATE AS date,
            sum(total_amount - discount_amount)::DOUBLE AS revenue
        FROM raw_orders WHERE status = 'completed' GROUP BY ALL"""
    expected = []
    for country, history in (
        run_duckdb_query(query, data_dir / scale).to_pandas().groupby("country")
    ):
        if len(history) < 28:
            continue
        augmented_matrix = np.vstack(
            [build_design_matrix(history.date), np.eye(28)[2:]]
        )
        weights = np.linalg.lstsq(
            augmented_matrix, np.r_[history.revenue, np.zeros(26)], rcond=None
        )[0]
        margin = 1.2815515655 * np.sqrt(
            np.mean(
                (build_design_matrix(history.date) @ weights - history.revenue) ** 2
            )
        )
        forecast_dates = [
            history.date.max() + timedelta(offset) for offset in range(1, 31)
        ]
        predicted = build_design_matrix(forecast_dates) @ weights
        columns = {
            "shipping_address_country": country,
            "forecast_date": forecast_dates,
            "predicted_revenue": predicted,
            "predicted_revenue_lower": predicted - margin,
            "predicted_revenue_upper": predicted + margin,
        }
        expected += pd.DataFrame(columns).to_dict("records")
    assert_same_rows(
        revenue.demand_forecast_fourier(spark, str(data_dir / scale)), expected
    )


def test_demand_forecast_is_close_to_ordinary_least_squares(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    history = run_duckdb_query(get_reference_sql(daily_sales), source_dir).to_pandas()
    weights = np.linalg.lstsq(
        build_design_matrix(history.date),
        history.total_revenue.astype(float),
        rcond=None,
    )[0]
    forecast = to_sorted_pandas(
        revenue.demand_forecast(spark, source_dir), "forecast_date"
    )
    ols_forecast = build_design_matrix(forecast.forecast_date) @ weights
    assert forecast.predicted_revenue.sum() == pytest.approx(
        ols_forecast.sum(), rel=0.25
    )


@pytest.mark.parametrize(("scale", "error_ratio"), [("sf0.01", 1.2), ("sf0.1", 0.6)])
def test_backtest_meets_error_and_coverage_thresholds(
    spark, data_dir, scale, error_ratio
):
    backtest_df = revenue.forecast_backtest(spark, str(data_dir / scale))
    summary = to_sorted_pandas(revenue.summarise_backtest(backtest_df), "origin_date")
    assert list(summary.origin_date) == [
        date(2025, 10, 2),
        date(2025, 11, 1),
        date(2025, 12, 1),
    ]
    assert summary.mean_error.mean() <= error_ratio * summary.baseline_error.mean()
    assert 0.55 <= summary.band_coverage.mean() <= 0.97


def test_backtest_does_not_leak_holdout_data(spark):
    amounts = make_trend_with_weekday_effects(TWO_YEARS) * np.where(
        TWO_YEARS < 700, 1, 100
    )
    backtest_df = revenue.backtest(
        series(spark, TWO_YEARS, amounts), horizon=30, origins=1
    )
    predicted = to_sorted_pandas(backtest_df, "forecast_date").predicted_revenue
    np.testing.assert_allclose(
        predicted, make_trend_with_weekday_effects(TWO_YEARS[700:]), rtol=1e-5
    )
