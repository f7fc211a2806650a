"""Measures at a chosen grain, worked out by hand from the two-customer fixture."""

from decimal import Decimal as D

import pytest

from fixture_model import fixture_sources
from ledgerline.plans.model import FinanceModel


@pytest.fixture(scope="module")
def model(spark):
    return FinanceModel(fixture_sources(spark))


def test_financial_measures(model):
    got = {r.year: r for r in model.financial_measures(by=["year"]).collect()}
    first = got[2024]
    assert (first.revenue, first.cogs, first.operating_expense) == (D(1000), D(-400), D(-120))
    assert (first.gross_profit, first.operating_contribution) == (D(600), D(480))
    assert (first.gross_margin_pct, first.contribution_margin_pct) == (0.6, 0.48)
    assert (first.forecast, first.revenue_forecast, first.forecast_variance) == (D(900), D(1000), D(-420))
    assert first.forecast_accuracy_pct == 1.0
    assert got[2025].revenue == D(1250) and got[2025].gross_profit == D(600)


def test_prior_year_survives_a_choice_of_dates(model):
    for where in (None, "year = 2025", "period = '2025-01'"):
        got = {(r.period, r.region): r for r in model.prior_year_measures(where=where).collect()}
        west = got["2025-01", "West"]
        assert (west.revenue, west.prior_year_revenue) == (D(500), D(600))
        assert west.revenue_yoy_pct == pytest.approx(-1 / 6)
        assert (west.gross_margin_pct, west.prior_year_gross_margin_pct) == (0.6, 0.7)
        assert west.gross_margin_bps_change == pytest.approx(-1000)
        assert got["2025-01", "East"].prior_year_revenue == D(400)
        assert (where is None) == (("2024-01", "West") in got)


def test_opportunity_measures(model):
    got = {(r.period, r.region): r for r in model.opportunity_measures().collect()}
    west = got["2024-01", "West"]
    assert (west.gross_pipeline, west.weighted_pipeline, west.revenue_forecast) == (D(1000), D(350), D(660))
    assert west.pipeline_coverage == pytest.approx(350 / 660)
    assert got["2024-01", "East"].gross_pipeline == 0


def test_top_customer_share(model):
    got = {r.year: r for r in model.top_customer_share(n=1).collect()}
    assert (got[2024].top_n_revenue, got[2024].selected_revenue, got[2024].customer_count) == (D(600), D(1000), 2)
    assert (got[2024].top_n_share, got[2025].top_n_share) == (0.6, 0.6)


def test_analyses_of_two_customers(model):
    growth = {(r.year, r.customer_id): r for r in model.customer_revenue_growth().collect()}
    assert growth[2025, "C1"].revenue_growth == D(-100) and growth[2025, "C2"].revenue_growth == D(350)
    assert growth[2024, "C1"].prior_year_revenue is None
    ranks = {(r.year, r.customer_id): r.gross_profit_rank for r in model.customer_profit_ranking().collect()}
    assert ranks == {(2024, "C1"): 1, (2024, "C2"): 2, (2025, "C1"): 1, (2025, "C2"): 1}  # both earn 300 in 2025
    pareto = [(r.year, r.customer_id, r.revenue_rank, r.cumulative_revenue_share) for r in model.customer_pareto().collect()]
    assert pareto == [(2024, "C1", 1, 0.6), (2024, "C2", 2, 1.0), (2025, "C2", 1, 0.6), (2025, "C1", 2, 1.0)]
    mix = {(r.year, r.product_name): r for r in model.product_revenue_mix().collect()}
    assert mix[2025, "Product Two"].revenue == D(750)
    movers = {r.customer_id: r for r in model.profitability_movers(2025).collect()}
    assert movers["C1"].gross_profit_change == D(-120) and movers["C2"].gross_profit_change == D(120)
    assert (movers["C2"].improvement_rank, movers["C2"].deterioration_rank) == (1, 2)


def test_segments_rank_and_compare_with_the_year_before(model):
    got = {(r.year, r.customer_id): r for r in model.customer_segments.collect()}
    assert (got[2025, "C2"].revenue_rank, got[2025, "C1"].revenue_rank) == (1, 2)
    assert got[2025, "C1"].revenue_growth_pct == pytest.approx(-1 / 6)
    assert got[2025, "C1"].margin_change_bps == pytest.approx(-1000)
    assert got[2024, "C1"].revenue_concentration_pct == 0.6


def test_regional_scorecard_holds_months_with_opportunities(model):
    (row,) = model.regional_scorecard.collect()
    assert (row.period, row.region, row.revenue, row.gross_margin_pct, row.customer_count) == ("2024-01", "West", D(600), 0.7, 1)
    assert row.forecast_accuracy_pct == pytest.approx(1 - 60 / 660)
    assert row.pipeline_coverage == pytest.approx(350 / 660)
    assert (row.top_1_customer_revenue_pct, row.revenue_rank, row.revenue_yoy_pct) == (1.0, 1, None)
