"""Analyses, evidence and controls on a two-customer company, with figures worked out by hand."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from fixture_model import erp_row, fixture_sources
from ledgerline import FinanceModel


@pytest.fixture(scope="module")
def model(spark):
    return FinanceModel(fixture_sources(spark))


def rows(df, *columns):
    """The rows in their order, numbers as floats."""
    return [tuple(v if v is None or isinstance(v, (str, int)) else pytest.approx(float(v), abs=1e-9) for v in r)
            for r in df.select(*columns).collect()]


def test_scenarios_project_the_latest_year(model):
    # 2025: revenue 1,250 and gross profit 600, so a margin of 48%; no operating expense.
    assert rows(model.scenario_analysis().orderBy("display_order"), "scenario_name", "baseline_year", "scenario_revenue",
                "scenario_gross_margin_pct", "scenario_gross_profit", "scenario_operating_contribution") == [
        ("Base", 2025, 1312.5, 0.48, 630, 630), ("Upside", 2025, 1375, 0.495, 680.625, 680.625),
        ("Downside", 2025, 1225, 0.46, 563.5, 563.5)]


def test_actuals_against_the_plan(model):
    assert rows(model.actual_vs_forecast(), "period", "financial_statement_line", "actual_amount", "forecast_amount",
                "variance_amount", "variance_pct") == [
        ("2024-01", "Revenue", 1000, 1000, 0, 0), ("2024-01", "Cost of Revenue", -400, 0, -400, None),
        ("2024-01", "Operating Expense", -120, -100, -20, -0.2), ("2025-01", "Revenue", 1250, 0, 1250, None),
        ("2025-01", "Cost of Revenue", -650, 0, -650, None)]
    assert rows(model.actual_vs_budget().limit(1), "actual_amount", "budget_amount", "variance_pct") == [(1000, 0, None)]


def test_regional_trends(model):
    assert rows(model.regional_trend(), "period", "region", "revenue_share", "rolling_3m_revenue") == [
        ("2024-01", "East", 0.4, 400), ("2024-01", "West", 0.6, 600), ("2025-01", "East", 0.6, 1150), ("2025-01", "West", 0.4, 1100)]
    assert rows(model.forecast_error_trend(), "region", "absolute_forecast_error_pct", "rolling_3m_error_pct") == [
        ("East", 60 / 340, 60 / 340), ("East", None, 60 / 340), ("West", 60 / 660, 60 / 660), ("West", None, 60 / 660)]


def test_margins_expenses_and_opportunities(model):
    assert rows(model.customer_margin_trend(), "period", "customer_id", "gross_margin_pct", "gross_margin_3m_average") == [
        ("2024-01", "C1", 0.7, 0.7), ("2025-01", "C1", 0.6, 0.65), ("2024-01", "C2", 0.45, 0.45), ("2025-01", "C2", 0.4, 0.425)]
    assert rows(model.opex_variance_ranking(), "department_name", "forecast_variance", "rolling_3m_variance",
                "unfavorable_variance_rank") == [("Engineering", -20, -20, 1)]
    # One opportunity of 1,000 at 35% in the West, whose forecast revenue is 660.
    assert rows(model.opportunity_stage_analysis, "region", "stage", "weighted_pipeline", "stage_mix_pct",
                "weighted_pipeline_coverage") == [("West", "Qualified", 350, 1, 350 / 660)]


def test_kpi_evidence_is_ready_to_cite(model):
    found = {r.evidence_id: r.display_value for r in model.kpi_evidence().filter("period = '2024-01'").collect()}
    assert found["REVENUE"] == "$1.0K" and found["GROSS_MARGIN"] == "60.0%" and found["OPERATING_CONTRIBUTION"] == "$480"
    assert found["PIPELINE_COVERAGE"] == "0.35x"


def test_customer_keys_follow_their_ids(model):
    assert rows(model.dim_customer.orderBy("customer_key"), "customer_key", "customer_id") == [(1, "C1"), (2, "C2")]


def test_each_control_counts_its_fault(spark):
    """One fault for each control: a row lost on the way, a missing amount, a repeated plan row, an unknown customer."""
    sources = fixture_sources(spark, erp_extra=[
        erp_row("F1", "2024-01", "Software", "OpEx", None, None, "-1.00", department="Nowhere"),
        erp_row("F2", "2024-01", "Software", "OpEx", None, None, None),
        erp_row("F3", "2024-01", "Subscription Revenue", "Revenue", "C9", "P1", "5.00")])
    plan = sources.epm_plan
    faulty = FinanceModel(replace(sources, epm_plan=plan.unionByName(plan.filter("customer_id = 'C1'"))))

    def count(df, name):
        return df.filter(F.col("check_name") == name).first().failure_count

    assert count(faulty.check_row_counts(), "actual_source_fact_row_count") == 1
    assert count(faulty.check_required(), "actual_required_dimensions") == 1
    assert count(faulty.check_grain(), "plan_natural_grain_unique") == 1
    assert count(faulty.check_references(), "actual_source_customer_fk") == 1
    assert count(faulty.check_expectations(), "structural_opex_rule_surfaces_known_pattern") == 1
    wrong = faulty.executive_kpis.withColumn("gross_margin_pct", F.col("gross_margin_pct") + F.when(F.col("period") == "2024-01", 0.1).otherwise(0))
    assert count(faulty.with_marts({"executive_kpis": wrong}).check_formulas(), "executive_kpi_gross_margin_valid") == 1
