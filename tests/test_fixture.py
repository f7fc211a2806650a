"""Hand-worked figures of the two-customer fixture."""

import pytest

from fixture_model import fixture_sources
from ledgerline import FinanceModel


@pytest.fixture(scope="module")
def model(spark):
    return FinanceModel(fixture_sources(spark))


def by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_finance_grain_keeps_null_keys_together(model):
    rows = model.finance_monthly.collect()
    assert len(rows) == 9
    opex = [r for r in rows if r.account_name == "Software"]
    assert len(opex) == 1 and float(opex[0].actual_amount) == -120 and float(opex[0].forecast_amount) == -100
    assert all(r.budget_variance_pct is None for r in rows)


def test_monthly_pnl(model):
    p = by(model.monthly_pnl.collect(), "period")
    assert float(p[("2024-01",)].revenue) == 1000
    assert p[("2024-01",)].gross_margin_pct == pytest.approx(0.60)
    assert float(p[("2024-01",)].operating_contribution) == 480
    assert float(p[("2025-01",)].revenue) == 1250
    assert p[("2025-01",)].gross_margin_pct == pytest.approx(0.48)


def test_coverage_divides_by_actual_in_the_mart_and_forecast_in_the_scorecard(model):
    cov = model.opportunity_coverage.collect()
    assert len(cov) == 1 and cov[0].weighted_pipeline_coverage == pytest.approx(350 / 600)
    kpis = model.executive_kpis.collect()
    assert [r.period for r in kpis] == ["2024-01"]
    assert kpis[0].pipeline_coverage == pytest.approx(350 / 1000)


def test_concentration(model):
    c = by(model.customer_concentration.collect(), "period")
    for period in ("2024-01", "2025-01"):
        assert c[(period,)].hhi == pytest.approx(5200)
        assert c[(period,)].top_10_yoy_change is None


def test_margin_bridge_sums_to_company_change(model):
    rows = [r for r in model.margin_bridge.collect() if r.dimension_type == "Product" and r.year == 2025]
    b = by(rows, "member_name")
    assert b[("Product One",)].mix_effect_bps == pytest.approx(-1400)
    assert b[("Product One",)].margin_rate_effect_bps == pytest.approx(-400)
    assert b[("Product Two",)].mix_effect_bps == pytest.approx(900)
    assert b[("Product Two",)].margin_rate_effect_bps == pytest.approx(-300)
    total = sum(r.mix_effect_bps + r.margin_rate_effect_bps for r in rows)
    assert total == pytest.approx((0.48 - 0.60) * 10000)


def test_forecast_accuracy(model):
    acc = by(model.forecast_accuracy.collect(), "period", "entity_type", "entity_name")
    assert acc[("2024-01", "Region", "West")].forecast_accuracy_pct == pytest.approx(10 / 11)
    assert acc[("2024-01", "Region", "East")].forecast_accuracy_pct == pytest.approx(14 / 17)
    company = acc[("2024-01", "Company", "Company Total")]
    assert company.forecast_accuracy_pct == pytest.approx(1 - 420 / 900)
    for name in ("West", "East"):
        assert acc[("2025-01", "Region", name)].forecast_accuracy_pct == 0.0


def test_opex_timing_issue(model):
    rows = model.opex_management.collect()
    assert len(rows) == 1
    assert float(rows[0].forecast_variance) == -20
    assert rows[0].forecast_variance_pct == pytest.approx(-0.2)
    assert rows[0].variance_classification == "Potential Timing Issue"


def test_forecast_issues_and_coverage_score(model):
    f = by(model.issues_forecast.collect(), "issue_id")
    assert f[("ISS-FORECAST-202401-EAST",)].severity == "Medium"
    assert f[("ISS-FORECAST-202501-EAST",)].severity == "High"
    assert f[("ISS-FORECAST-202501-WEST",)].severity == "High"
    assert ("ISS-FORECAST-202401-WEST",) not in f
    scored = by(model.score_issues.collect(), "issue_id")
    pipe = scored[("ISS-PIPELINE-202401",)]
    assert pipe.severity == "High"
    assert pipe.priority_score == pytest.approx(98.667)
    assert pipe.priority_reasons == ["high deterministic severity", "material threshold breach",
                                     "forward-looking relevance", "company-wide impact"]


def test_reconciliation_agrees(model):
    rec = by(model.reconciliation.collect(), "measure")
    assert float(rec[("Actuals",)].source_total) == float(rec[("Actuals",)].mart_total) == 1080
    assert rec[("Budget",)].source_total is None
    assert float(rec[("Forecast",)].fact_total) == 900
