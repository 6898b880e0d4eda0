"""Tests that sketches stay within their error bounds and forecasts beat baselines on held-out data."""

from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
import pytest

from tallybook.plans import forecasts, ledger, orders
from tallybook.plans.forecasts import FORECAST_FROM, TRAIN_BEFORE
from tallybook.plans.inputs_sql import (
    CASH_ACCOUNTS,
    FACTS_CTE,
    POSTINGS_CTE,
    TERMINAL_STATUSES,
)
from tests.books import make_entry
from tests.support import run_sql, tuples


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return str(data_root / request.param)


def load_order_facts(data_dir):
    sql = f"""WITH {FACTS_CTE}
        SELECT *, (epoch_us(settled_at) - epoch_us(created_at)) / 1e6 AS seconds,
               IF(status IN {TERMINAL_STATUSES}, (status <> 'completed')::DOUBLE, NULL) AS lost
        FROM facts"""
    return run_sql(data_dir, sql).to_pandas().set_index("order_id")


def index_by_order_id(result_df, expected_orders):
    result_pdf = result_df.toArrow().to_pandas().set_index("order_id")
    assert sorted(result_pdf.index) == sorted(expected_orders.index)
    return result_pdf.loc[expected_orders.index]


def test_percentiles_are_observed_durations_within_rank_tolerance(spark, data_dir):
    settled = load_order_facts(data_dir).dropna(subset="seconds")
    groups = {("all", None): settled}
    for level in ("team", "shop"):
        groups |= {(level, key): group for key, group in settled.groupby(f"{level}_id")}

    result = tuples(orders.settlement_time_quantiles(spark, data_dir))
    assert len(result) == len(groups)
    for level, key, count, *percentiles in result:
        durations = sorted(np.floor(groups[level, key].seconds))
        assert count == len(durations) and percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = bisect_left(durations, value) + 1
            max_rank = bisect_right(durations, value)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""WITH {POSTINGS_CTE}
        SELECT team_id, month, count(*), count(DISTINCT transaction_id), count(DISTINCT shop_id)
        FROM (SELECT *, date_trunc('month', day)::DATE AS month FROM postings)
        WHERE team_id IS NOT NULL AND day IS NOT NULL
        GROUP BY GROUPING SETS ((team_id, month), team_id, month)""",
    )
    exact_counts = {row[:2]: row[2:] for row in tuples(exact)}
    result = tuples(ledger.approx_ledger_activity(spark, data_dir))
    assert len(result) == len(exact_counts)
    for level, team, month, entry_count, *estimates in result:
        assert level == "_".join(
            ["team"] * (team is not None) + ["month"] * (month is not None)
        )
        assert entry_count == exact_counts[team, month][0]
        assert estimates == pytest.approx(
            exact_counts[team, month][1:], rel=0.05, abs=2
        )


def test_settlement_forecast_beats_shop_median_baseline(spark, data_dir):
    facts = load_order_facts(data_dir).assign(days=lambda pdf: pdf.seconds / 86_400)
    train = facts[(facts.created_at < TRAIN_BEFORE) & (facts.settled_at < TRAIN_BEFORE)]
    holdout = facts[facts.created_at >= TRAIN_BEFORE]
    shop_stats = (
        train.groupby("shop_id").days.agg(["median", "size"]).query("size >= 10")
    )
    baseline = holdout.shop_id.map(shop_stats["median"]).fillna(train.days.median())

    result = index_by_order_id(
        forecasts.settlement_days_forecast(spark, data_dir), holdout
    )
    np.testing.assert_allclose(result.actual_days, holdout.days)
    assert (result.predicted_days >= 0).all()
    assert (result.predicted_days - holdout.days).abs().mean() < (
        baseline - holdout.days
    ).abs().mean()


def test_loss_risk_beats_smoothed_shop_rate_baseline(spark, data_dir):
    facts = load_order_facts(data_dir).fillna({"shop_id": -1})
    train = facts[facts.created_at < TRAIN_BEFORE].dropna(subset="lost")
    holdout = facts[facts.created_at >= TRAIN_BEFORE]
    by_shop = train.groupby("shop_id").lost
    prior = train.lost.mean()
    baseline = holdout.shop_id.map(
        (by_shop.sum() + 20 * prior) / (by_shop.size() + 20)
    ).fillna(prior)

    result = index_by_order_id(forecasts.order_loss_risk(spark, data_dir), holdout)
    np.testing.assert_array_equal(result.lost.astype(float), holdout.lost)
    assert result.risk.between(0, 1).all()
    assert ((result.risk - holdout.lost) ** 2).mean() < (
        (baseline - holdout.lost) ** 2
    ).mean()


def test_cash_forecast_beats_four_week_average_baseline(spark, data_dir):
    sql = f"""
        WITH {POSTINGS_CTE}, aged AS (SELECT *, DATE '{FORECAST_FROM}' - day AS age FROM postings)
        SELECT team_id, greatest(sum(IF(age BETWEEN 1 AND 28, debit, 0)) / 2, 0) AS simple,
               sum(IF(age BETWEEN -13 AND 0, debit, 0))::DOUBLE AS actual
        FROM aged WHERE account IN {CASH_ACCOUNTS} AND team_id IS NOT NULL
        GROUP BY ALL HAVING max(age) > 0"""
    teams = run_sql(data_dir, sql).to_pandas().set_index("team_id").sort_index()

    result = forecasts.team_cash_forecast(spark, data_dir).toArrow().to_pandas()
    totals = result.drop(columns="day").astype(float).groupby("team_id").sum()
    assert len(result) == 14 * len(teams) and (result.forecast_receipts >= 0).all()
    np.testing.assert_allclose(totals.actual_receipts, teams.actual)
    baseline_error = (teams.simple - teams.actual).abs().sum()
    assert (totals.forecast_receipts - teams.actual).abs().sum() < baseline_error


def test_cash_forecast_ignores_future_data_and_is_robust_to_outliers(spark, books):
    def run_forecast():
        forecast_df = forecasts.team_cash_forecast(spark, books.path).drop(
            "actual_receipts"
        )
        return sorted(tuples(forecast_df))

    entry_dates = pd.date_range(end="2026-04-16", periods=56).strftime("%Y-%m-%d")
    books.post(
        *(make_entry("cash", debit=100, on=entry_date) for entry_date in entry_dates),
        make_entry("shopeepay", debit=1_000_000, on="2026-04-10"),
        make_entry("cash", debit=-50, on="2026-04-10", team=2),
        make_entry("cash", credit=50, on="2025-01-01", team=3),
    )
    before = run_forecast()
    assert sum(value for team, _, value in before if team == 1) == pytest.approx(
        1400, rel=0.2
    )
    assert [value for team, _, value in before if team != 1] == [0] * 28
    books.post(make_entry("cash", debit=9_999, on="2026-04-17"))
    assert run_forecast() == before


def test_order_predictions_ignore_future_outcomes_and_handle_cold_start(spark, landing):
    def get_predictions():
        queries = (forecasts.settlement_days_forecast, forecasts.order_loss_risk)
        results = (tuples(query(spark, landing.path)) for query in queries)
        return [{row[0]: row[-1] for row in rows} for rows in results]

    landing.add(
        "shop_orders", [(1, None, None, None, "2026-03-02", None, None, False, False)]
    )
    assert get_predictions() == [{1: 0.0}, {1: 0.5}]

    landing.add(
        "shop_orders", [(2, 1, 10, 7, "2026-02-01", -5, "cancel", False, False)]
    )
    landing.add("order_timestamps", [(1, 2, "cancel", "2026-02-05")])
    days, risks = get_predictions()
    assert days[1] == pytest.approx(4, rel=0.01) and 0.5 < risks[1] < 1

    holdout_order = (3, None, None, None, "2026-03-01", None, "completed", False, False)
    landing.add("shop_orders", [holdout_order])
    landing.add("order_timestamps", [(2, 3, "completed", "2026-04-20")])
    assert get_predictions() == [{1: days[1], 3: days[1]}, {1: risks[1], 3: risks[1]}]


def test_injected_anomalies_rank_highest(spark, books):
    normal_entries = [
        make_entry("cash", debit=90 + i % 20, on="2026-01-15") for i in range(300)
    ]
    # An amount that is an outlier for team 1 is normal for team 2.
    other_team_entries = [
        make_entry("cash", debit=100_000 + i, on="2026-01-15", team=2)
        for i in range(300)
    ]
    books.post(
        make_entry("cash", debit=100_000, on="2026-01-15"),
        make_entry("cash", debit=100, on="2025-10-01"),
        make_entry("payable", credit=100, on="2026-01-15"),
        make_entry("cash", debit=None, credit=None, on=None, team=3),
        *normal_entries,
        *other_team_entries,
    )
    scores = forecasts.journal_anomaly_scores(spark, books.path).toArrow().to_pandas()
    top_anomalies = scores[(scores.team_id == 1) & (scores.place <= 3)]
    reasons = dict(top_anomalies[["entry_id", "reason"]].values)
    assert reasons == {1: "amount", 2: "timing", 3: "rare_posting"}
    assert scores[scores.team_id == 2].score.max() < top_anomalies.score.min()
    assert len(scores) == 604 and np.isfinite(scores.score).all()
    ranked = scores.sort_values(["score", "entry_id"], ascending=[False, True])
    for _, team_scores in ranked.groupby("team_id"):
        assert list(team_scores.place) == list(range(1, len(team_scores) + 1))


def test_cash_forecast_applies_time_decay_to_full_history(spark, books):
    books.post(
        make_entry("cash", 9000, on="2025-10-01"),
        make_entry("cash", 9000, on="2025-06-11", team=2),
    )
    forecast_df = forecasts.team_cash_forecast(spark, books.path)
    totals = dict(tuples(forecast_df.groupBy("team_id").sum("forecast_receipts")))
    assert totals[2] > 0 and totals[1] == pytest.approx(2 * totals[2], rel=0.01)
