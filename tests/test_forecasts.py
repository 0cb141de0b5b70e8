"""Tests for the forecast jobs against known results and brute-force reference implementations."""

import calendar
from collections import defaultdict
from datetime import date, timedelta
from functools import cache

import numpy as np
import pandas as pd
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pacewright import Settings
from pacewright.kernels import stl
from pacewright.operators import forecast
from pacewright.plans import forecasts, media_plan, publications
from pacewright.plans.inputs import Inputs
from pacewright.sinks.table import Table
from tests import brute_force
from tests.tables import (
    ORGANIC,
    PAID,
    make_daily_row,
    history,
    get_single_row,
    make_plan_row,
    values,
    write_data,
)

FORECAST_JOBS = {
    "spend": (forecasts.forecast_spend, "pred_spend"),
    "ad_price": (forecasts.forecast_ad_revenue, "ad_pred_price"),
    "or_price": (forecasts.forecast_organic_revenue, "or_pred_price"),
}
PATTERN = np.arange(31) * 7 % 31 - 15.0


@pytest.fixture(scope="module")
def run(spark, any_dir):
    """Return a job runner that caches results per data directory, sorted by account, series and date."""

    @cache
    def run_job(job) -> pd.DataFrame:
        pdf = job(spark, any_dir).toArrow().to_pandas()
        sort_cols = [name for name in ("account_id", "series", "dates") if name in pdf]
        return pdf.sort_values(sort_cols, ignore_index=True)

    return run_job


@pytest.fixture(scope="module")
def series(run) -> dict[tuple[int, str], pd.Series]:
    groups = (
        run(forecasts.training_series)
        .set_index("dates")
        .groupby(["account_id", "series"])
    )
    return {key: group["amount"].astype(float) for key, group in groups}


def decompose_series(amounts: pd.Series, name: str) -> tuple[np.ndarray, np.ndarray]:
    seasonal, trend = stl.decompose(
        amounts.to_numpy()[None], 31, *brute_force.SPANS[name], 33
    )
    return seasonal[0], trend[0]


def days_in_month(day: date) -> int:
    return calendar.monthrange(day.year, day.month)[1]


def assert_close(actual, expected, amounts, atol=1e-6):
    """Assert approximate equality, scaling the tolerance by the largest input to allow for rounding error."""
    np.testing.assert_allclose(
        actual, expected, atol=atol + 1e-10 * np.abs(amounts).max()
    )


def test_decomposes_all_series_with_sufficient_history(run, series):
    decomposed = dict(
        list(run(forecasts.seasonal_decomposition).groupby(["account_id", "series"]))
    )
    assert set(decomposed) == {
        key for key, amounts in series.items() if len(amounts) >= 62
    }
    for key, group in decomposed.items():
        amounts = series[key]
        seasonal, trend = decompose_series(amounts, key[1])
        assert list(group["dates"]) == list(amounts.index)
        actual = group[["amount", "seasonal", "trend", "remainder"]].astype(float).T
        assert_close(
            actual,
            [amounts, seasonal, trend, amounts - seasonal - trend],
            amounts,
            atol=5.1e-5,
        )


def test_flags_large_residuals_as_outliers(run):
    decomposed = run(forecasts.seasonal_decomposition)
    rms = np.sqrt(
        (decomposed["remainder"] ** 2)
        .groupby([decomposed["account_id"], decomposed["series"]])
        .transform("mean")
    )
    direction = np.where(decomposed["remainder"] > 0, "high", "low")
    expected = decomposed.assign(
        score=decomposed["remainder"] / rms, direction=direction
    )
    expected = expected[
        decomposed["remainder"].abs() > np.maximum(3 * rms, 0.01)
    ].reset_index(drop=True)
    assert len(expected) > 0
    outliers = run(forecasts.series_outliers)
    pd.testing.assert_frame_equal(
        outliers, expected.drop(columns=["seasonal", "trend"])
    )


def test_stored_log_likelihood_matches_brute_force(run, series):
    models = run(forecasts.forecast_model_fit).set_index(["account_id", "series"])
    assert set(models.index) == {
        key for key in series if key[1] != "spend" and len(series[key]) >= 62
    }
    for key, model in models.iterrows():
        deseasonalized = (
            series[key].to_numpy() - decompose_series(series[key], key[1])[0]
        )
        parameters = model[["model_lag", "mu", "phi", "theta", "sigma2"]]
        assert (model.status, model.history_days) == (
            "flat" if np.ptp(deseasonalized) < 0.001 else "fitted",
            len(deseasonalized),
        )
        expected = (
            brute_force.log_likelihood(deseasonalized, *parameters)
            if model.status == "fitted"
            else np.nan
        )
        assert model.log_likelihood == pytest.approx(expected, abs=1e-4, nan_ok=True)


@pytest.mark.parametrize("name", FORECAST_JOBS)
def test_forecasts_match_model_through_month_end(run, series, name):
    job, column = FORECAST_JOBS[name]
    models = run(forecasts.forecast_model_fit).set_index(["account_id", "series"])
    by_account = dict(list(run(job).groupby("account_id")))
    for key, amounts in series.items():
        as_of = amounts.index[-1]
        horizon = days_in_month(as_of) - as_of.day
        if key[1] != name or horizon == 0:
            continue
        method = "last_value"
        expected = np.full(horizon, amounts.iloc[-1])
        if len(amounts) >= 62:
            seasonal, _ = decompose_series(amounts, name)
            deseasonalized = amounts.to_numpy() - seasonal
            level = deseasonalized[-1]
            if name != "spend":
                parameters = models.loc[key][["model_lag", "mu", "phi", "theta"]]
                level = brute_force.conditional_forecast(
                    deseasonalized, *parameters, horizon
                )
            method = "model"
            expected = level + seasonal[-31:][:horizon]

        group = by_account.pop(key[0])
        assert list(group["dates"]) == [
            as_of + timedelta(offset + 1) for offset in range(horizon)
        ]
        assert set(zip(group["method"], group["history_days"])) == {
            (method, len(amounts))
        }
        assert_close(group[column], np.maximum(expected, 0), amounts)
    assert not by_account


def test_curve_is_actuals_followed_by_forecasts(run, series):
    amount_lookup = defaultdict(float)
    for (account_id, name), amounts in series.items():
        amount_lookup.update(
            {
                (account_id, FORECAST_JOBS[name][1], day): amount
                for day, amount in amounts.items()
            }
        )
    for job, column in FORECAST_JOBS.values():
        amount_lookup.update(
            {
                (row.account_id, column, row.dates): row[column]
                for _, row in run(job).iterrows()
            }
        )

    accounts = run(forecasts.expected_pace).query("train_mode").set_index("account_id")
    curves = dict(list(run(forecasts.month_curve_forecast).groupby("account_id")))
    assert set(curves) == set(accounts.index)
    for account_id, curve in curves.items():
        as_of = accounts.as_of[account_id]
        days = [as_of.replace(day=day + 1) for day in range(days_in_month(as_of))]
        columns = [column for _, column in FORECAST_JOBS.values()]
        daily_values = np.array(
            [
                [amount_lookup[account_id, column, day] for column in columns]
                for day in days
            ]
        )
        daily_values = np.column_stack([daily_values, daily_values[:, 1:].sum(axis=1)])
        assert list(curve["dates"]) == days
        assert list(curve["is_forecast"]) == [day > as_of for day in days]
        assert list(curve["is_forecast"]) == list(curve["actual_price"].isna())
        expected = np.hstack([daily_values, daily_values.cumsum(axis=0)])
        assert_close(curve.loc[:, "pred_spend":], expected, daily_values)
        assert_close(
            curve["actual_price"].dropna().astype(float),
            daily_values[: as_of.day, 3],
            daily_values,
        )


def test_pace_and_projection_match_cumulative_curve(run):
    actual_curves = run(forecasts.month_curve_actual).query("period_kind == 'daily'")
    curves = pd.concat([run(forecasts.month_curve_forecast), actual_curves]).set_index(
        ["account_id", "dates"]
    )

    def get_cumulative_totals(accounts: pd.DataFrame, days: pd.Series) -> np.ndarray:
        keys = list(zip(accounts["account_id"], days))
        return curves[["cum_spend", "cum_price"]].reindex(keys).to_numpy().T

    def get_month_end_totals(accounts: pd.DataFrame) -> np.ndarray:
        return get_cumulative_totals(
            accounts,
            accounts["as_of"].map(lambda day: day.replace(day=days_in_month(day))),
        )

    def safe_divide(a, b) -> np.ndarray:
        return a / np.where(b == 0, np.nan, b)

    pace = run(forecasts.expected_pace)
    shares = safe_divide(
        get_cumulative_totals(pace, pace["as_of"]), get_month_end_totals(pace)
    )
    for result in (pace, run(publications.gross_summary_daily)):
        actual = result.loc[:, "plan_spend_complete":].T
        np.testing.assert_allclose(actual, [*shares, safe_divide(shares[1], shares[0])])

    projection = run(forecasts.month_end_projection)
    plan_keys = [
        (row.account_id, row.as_of.year, row.as_of.month)
        for row in projection.itertuples()
    ]
    plans = (
        run(media_plan.plan_targets)
        .set_index(["account_id", "plan_year", "month_no"])
        .reindex(plan_keys)
    )
    targets = (
        plans[["month_spend_target", "month_price_target"]].astype(float).to_numpy().T
    )
    month_end = get_month_end_totals(projection)
    month_to_date = get_cumulative_totals(projection, projection["as_of"])
    expected = [
        *month_to_date,
        *targets,
        *month_end,
        safe_divide(month_end[1], month_end[0]),
        *safe_divide(month_end, targets),
    ]
    assert list(projection["account_id"]) == list(
        pace.query("train_mode")["account_id"]
    )
    np.testing.assert_allclose(
        projection.loc[:, "actual_spend":].astype(float).T, expected
    )


def test_backtest_scores_forecast_from_truncated_history(spark, tmp_path):
    amounts = np.random.default_rng(1).integers(-20, 200, 120).astype(float)
    one_day_too_short = history("spend", [1] * 91, "2024-03-21")
    full_rows = [
        make_daily_row("2024-03-21"),
        *history("or_price", amounts, "2024-03-21"),
        *one_day_too_short,
    ]
    cutoff_rows = [make_daily_row("2024-02-20"), *full_rows[1:]]
    cutoff_dir = write_data(tmp_path / "then", daily_extract=cutoff_rows)
    predicted = forecasts.forecast_organic_revenue(spark, cutoff_dir)
    predicted = np.array(
        [value for _, value in values(predicted, "dates", "or_pred_price")]
    )
    actual = amounts[90:99]

    assert get_single_row(
        forecasts.forecast_backtest(
            spark, write_data(tmp_path / "now", daily_extract=full_rows)
        )
    ) == {
        "account_id": 1,
        "series": "or_price",
        "cutoff": date(2024, 2, 20),
        "test_days": 9,
        "actual_total": actual.sum(),
        "naive_mae": pytest.approx(np.abs(actual - max(amounts[89], 0)).mean()),
        "forecast_total": pytest.approx(predicted.sum()),
        "mae": pytest.approx(np.abs(actual - predicted).mean()),
    }


def test_backtest_covers_all_series_with_sufficient_history_at_cutoff(run, series):
    expected = {}
    for key, amounts in series.items():
        month_end = amounts.index[-1].replace(day=1) - timedelta(1)
        if len(amounts[: month_end.replace(day=20)]) >= 62:
            expected[key] = amounts[month_end.replace(day=21) : month_end].sum()
    result = run(forecasts.forecast_backtest).set_index(["account_id", "series"])
    assert result["actual_total"].astype(float).to_dict() == pytest.approx(expected)
    assert result.notna().all(axis=None)


def test_forecast_extrapolates_noise_free_seasonality(spark, tmp_path):
    days = np.arange(100)
    extract = [
        make_daily_row("2024-03-21"),
        *history("spend", 110 - days + PATTERN[days % 31], "2024-03-21"),
        *history("ad_price", 50 + PATTERN[days % 31], "2024-03-21"),
        *history("or_price", 80 - PATTERN[days % 31], "2024-03-21"),
    ]
    data_dir = write_data(tmp_path, daily_extract=extract)
    future_seasonal = PATTERN[np.arange(100, 110) % 31]

    curve = (
        forecasts.month_curve_forecast(spark, data_dir)
        .where("is_forecast")
        .orderBy("dates")
        .toPandas()
    )
    expected = [
        np.maximum(11 + future_seasonal, 0),
        50 + future_seasonal,
        80 - future_seasonal,
    ]
    np.testing.assert_allclose(
        curve.loc[:, "pred_spend":"or_pred_price"].T, expected, atol=1e-6
    )
    assert (
        values(forecasts.seasonal_decomposition(spark, data_dir), "remainder")
        == [0] * 300
    )
    assert forecasts.series_outliers(spark, data_dir).isEmpty()
    forecasts.forecast_model_fit(
        spark, data_dir, Settings(output_dir=f"{tmp_path}/out")
    )
    models_df = Table(spark, f"{tmp_path}/out/forecast_models").read()
    assert (
        values(models_df, "status", "phi", "log_likelihood") == [("flat", 0, None)] * 2
    )


@settings(max_examples=4, phases=[Phase.generate])
@given(
    amounts=st.lists(st.integers(-50, 500), min_size=55, max_size=75),
    as_of=st.dates(date(2023, 12, 1), date(2024, 3, 31)),
    random=st.randoms(use_true_random=True),
)
def test_curve_ignores_row_order_split_days_and_gaps(
    spark, tmp_path_factory, amounts, as_of, random
):
    amounts = [1, 0, *amounts]
    clean_rows = [make_daily_row(str(as_of)), *history("or_price", amounts, str(as_of))]
    halved_rows = history(
        "or_price", [amount / 2 for amount in amounts], str(as_of), account_id=2
    )
    messy_rows = [make_daily_row(str(as_of), account_id=2)] + [
        row for row in halved_rows if float(row["price"])
    ] * 2
    random.shuffle(messy_rows)
    data_dir = write_data(
        tmp_path_factory.mktemp("curve"), daily_extract=clean_rows + messy_rows
    )

    curves = (
        forecasts.month_curve_forecast(spark, data_dir)
        .toPandas()
        .set_index(["account_id", "dates"])
    )
    curve, messy_curve = (curves.loc[account_id].sort_index() for account_id in (1, 2))
    pd.testing.assert_frame_equal(messy_curve, curve, check_exact=True)
    assert len(curve) == days_in_month(as_of)
    assert list(curve["pred_price"].iloc[: as_of.day]) == amounts[-as_of.day :]
    assert (curve["pred_price"].iloc[as_of.day :] >= 0).all()


def test_forecast_handles_long_series_from_mistyped_year(spark, tmp_path):
    typo_rows = history("or_price", [5], "1024-03-30")
    extract = [
        make_daily_row("2024-03-30"),
        *typo_rows,
        *history("or_price", [9] * 70, "2024-03-30"),
    ]
    row = get_single_row(
        forecasts.forecast_organic_revenue(
            spark, write_data(tmp_path, daily_extract=extract)
        )
    )
    assert (row["history_days"], row["method"]) == (365_244, "model")
    assert row["or_pred_price"] == pytest.approx(9, rel=0.1)


def test_failed_fit_falls_back_without_affecting_other_series(spark):
    rows = [(1, [float("inf")] + [4.0] * 69), (2, [6.0] * 70)]
    packed_df = spark.createDataFrame(
        rows, "account_id long, amounts array<double>"
    ).selectExpr("*", "'or_price' AS series", "DATE '2024-03-30' AS as_of")
    result = forecast.explode_forecasts(forecast.with_forecast(packed_df.coalesce(1)))
    assert values(result, "method", "forecast") == [
        ("last_value", 4),
        ("model", pytest.approx(6)),
    ]


def test_forecast_supports_custom_horizon(spark):
    amounts = (100 + np.tile(PATTERN, 3)).tolist()
    packed_df = spark.createDataFrame(
        [(name, amounts) for name in FORECAST_JOBS],
        "series string, amounts array<double>",
    )
    for method, predicted in values(
        forecast.with_forecast(packed_df, days=F.lit(70)), "method", "forecast"
    ):
        assert (method, predicted) == ("model", pytest.approx(amounts[:70]))


def test_actual_curve_includes_out_of_month_rows_like_kpis(spark, tmp_path):
    spend_rows = [
        make_daily_row(day, category="spending", spending=amount)
        for day, amount in [("2024-02-29", 1000), ("2024-03-31", 1)]
    ]
    curve_df = forecasts.month_curve_actual(
        spark,
        write_data(tmp_path, daily_extract=[make_daily_row("2024-03-31"), *spend_rows]),
    )
    assert values(curve_df, "dates", "cum_spend") == [
        (date(2024, 2, 29), 1000),
        (date(2024, 3, 31), 1001),
    ]


def test_forecast_is_independent_of_partitioning(spark, sample_dir):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "11")
    other_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    expected, actual = (
        values(
            forecast.with_forecast(
                Inputs(session, sample_dir, Settings()).packed_series()
            ),
            "forecast",
        )
        for session in (spark, other_session)
    )
    assert expected == actual


def test_targets_are_reached_on_past_or_forecast_days(spark, tmp_path):
    targets = [(250, 42), (311, 0)]
    extract = []
    for account_id in range(3):
        extract.append(make_daily_row("2024-03-21", account_id=account_id))
        extract += history("spend", [10] * 30, "2024-03-21", account_id)
        extract += history("or_price", [4] * 30, "2024-03-21", account_id)
    plan = [
        make_plan_row(
            "Alpha", account_id=account_id, month_spend=spend, month_price=revenue
        )
        for account_id, (spend, revenue) in enumerate(targets)
    ]
    result = forecasts.target_reach_dates(
        spark, write_data(tmp_path, daily_extract=extract, plan_rows=plan)
    )
    assert values(result, "account_id", "budget_spent_on", "target_reached_on") == [
        (0, date(2024, 3, 25), date(2024, 3, 11)),
        (1, None, None),
        (2, None, None),
    ]


def test_actual_curve_preserves_gaps(spark, tmp_path):
    def make_actuals_row(day: int, channel_type: str, **measures) -> dict:
        return make_daily_row(
            f"2024-02-{day}", channel_type, category="spending", **measures
        )

    extract = [
        make_daily_row("2024-02-29"),
        make_actuals_row(29, PAID, spending=2, price=30),
        make_actuals_row(29, ORGANIC, spending=500, price=3),
        make_actuals_row(28, PAID, price=20),
        make_actuals_row(27, ORGANIC, price=500),
        make_actuals_row(26, PAID, spending=1, price=10),
        make_actuals_row(26, ORGANIC, price=1),
    ]
    partial_month_rows = [
        row | {"account_id": 2} for row in [make_daily_row("2024-02-26"), *extract[-2:]]
    ]
    data_dir = write_data(tmp_path, daily_extract=extract + partial_month_rows)

    curve_df = forecasts.month_curve_actual(spark, data_dir).where("account_id = 1")
    assert values(curve_df, "dates", "cum_spend", "cum_ad_price", "cum_price") == [
        (date(2024, 2, 26), 1, 10, 11),
        (date(2024, 2, 28), None, 30, None),
        (date(2024, 2, 29), 3, 60, 44),
    ]
    pace_df = forecasts.expected_pace(spark, data_dir)
    assert values(pace_df, "account_id", "plan_roi_complete") == [(1, 1), (2, None)]
