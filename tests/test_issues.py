"""Issue rules, scores and the choice of priority issues, on small made-up marts worked out by hand."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import evidence, executive, issues
from ledgerline.operators.config import Thresholds

CFG = Thresholds()


def by_id(df):
    return {r.issue_id: r for r in df.collect()}


def test_margin_rule(spark):
    kpis = spark.createDataFrame([("2025-01", -200.0, 0.1), ("2025-02", -200.5, -0.034), ("2025-03", -401.0, 0.25), ("2025-04", None, None)],
                                 "period string, gross_margin_yoy_bps double, revenue_yoy_pct double")
    got = by_id(issues.issues_margin(kpis, CFG))
    assert {k: (r.severity, r.supporting_metric) for k, r in got.items()} == {
        "ISS-MARGIN-202502": ("Medium", "Revenue YoY -3.4%"), "ISS-MARGIN-202503": ("High", "Revenue YoY 25.0%")}
    assert got["ISS-MARGIN-202503"].threshold == -200.0


def test_forecast_rule_looks_at_regions_only(spark):
    rows = [("2025-01", "Region", "West", 0.85, 0.0), ("2025-01", "Region", "East", 0.8, 0.05), ("2025-02", "Region", "East", 0.7, -0.1),
            ("2025-02", "Company", "Company Total", 0.1, 0.9)]
    df = spark.createDataFrame(rows, "period string, entity_type string, entity_name string, forecast_accuracy_pct double, bias_pct double")
    assert {k: (r.severity, r.supporting_metric) for k, r in by_id(issues.issues_forecast(df, CFG)).items()} == {
        "ISS-FORECAST-202501-EAST": ("Medium", "Bias 5.0%"), "ISS-FORECAST-202502-EAST": ("High", "Bias -10.0%")}


def test_coverage_and_concentration_rules(spark):
    kpis = spark.createDataFrame([("2025-01", 0.75, D("10.5")), ("2025-02", 0.7, D("1234.5")), ("2025-03", 0.5, D("9"))],
                                 "period string, pipeline_coverage double, weighted_pipeline decimal(35,6)")
    got = by_id(issues.issues_coverage(kpis, CFG))
    assert {k: r.severity for k, r in got.items()} == {"ISS-PIPELINE-202502": "Medium", "ISS-PIPELINE-202503": "High"}
    shares = spark.createDataFrame([("2025-01", 0.25, 900.0), ("2025-02", 0.3, 1000.4), ("2025-03", 0.36, 1500.0)],
                                   "period string, top_10_revenue_pct double, hhi double")
    got = by_id(issues.issues_concentration(shares, CFG))
    assert {k: (r.severity, r.status, r.supporting_metric) for k, r in got.items()} == {
        "ISS-CONCENTRATION-202502": ("Medium", "Monitor", "HHI 1000.0"), "ISS-CONCENTRATION-202503": ("High", "Monitor", "HHI 1500.0")}


def test_customer_rule_needs_a_top_ten_rank(spark):
    rows = [(2025, "C1", "One", 1, -500.0), (2025, "C2", "Two", 10, -500.1), (2025, "C3", "Three", 11, -5000.0), (2025, "C4", "Four", 2, -1001.0)]
    df = spark.createDataFrame(rows, "year int, customer_id string, customer_name string, revenue_rank long, margin_change_bps double")
    got = by_id(issues.issues_customer(df, CFG))
    assert {k: (r.period, r.severity, r.entity_name) for k, r in got.items()} == {
        "ISS-CUSTOMER-2025-C2": ("2025-12", "Medium", "Two"), "ISS-CUSTOMER-2025-C4": ("2025-12", "High", "Four")}


@pytest.fixture(scope="module")
def opex(spark):
    """One cost centre that overspends by 15,000 from February on, then by 25,000."""
    amounts = [0, -15000, -15000, -15000, -15000, -25000, 5000]
    rows = [(f"2025-{m:02}", "Data Science", "Cloud Hosting", D(-100000 + v), D(-100000), D(-100000), D(v), v / 100000)
            for m, v in enumerate(amounts, 1)]
    return executive.opex_management(spark.createDataFrame(
        rows, "period string, department_name string, account_name string, actual_amount decimal(38,2), budget_amount decimal(38,2), "
              "forecast_amount decimal(38,2), forecast_variance decimal(38,2), forecast_variance_pct double"), CFG)


def test_overruns_become_structural_after_four_months(opex):
    got = {r.period: r for r in opex.collect()}
    assert [got[f"2025-{m:02}"].variance_classification for m in range(1, 8)] == [
        "Within Tolerance", *["Potential Timing Issue"] * 3, *["Structural Overrun"] * 2, "Within Tolerance"]
    assert got["2025-06"].ytd_forecast_variance == D(-85000) and got["2025-06"].rolling_3m_forecast_variance == D(-55000)
    assert {k: (r.severity, r.supporting_metric, r.entity_name) for k, r in by_id(issues.issues_opex(opex, CFG)).items()} == {
        "ISS-OPEX-202505-DATA-SCIENCE-CLOUD-HOSTING": ("Medium", "4 material months in trailing 6", "Data Science / Cloud Hosting"),
        "ISS-OPEX-202506-DATA-SCIENCE-CLOUD-HOSTING": ("High", "5 material months in trailing 6", "Data Science / Cloud Hosting")}


def test_persistence_raises_the_score(opex):
    got = by_id(evidence.score_issues(issues.issues_opex(opex, CFG)))
    four, five = (got[f"ISS-OPEX-20250{m}-DATA-SCIENCE-CLOUD-HOSTING"] for m in (5, 6))
    severity = evidence.SEVERITY_POINTS["High"] - evidence.SEVERITY_POINTS["Medium"]
    # Breaches of 50 % and 150 % give 10 and (at most) 20 points, each month two.
    assert five.priority_score - four.priority_score == pytest.approx(severity + 10 + 2)
    assert "persistent trailing-period breach" in five.priority_reasons
    assert (four.minimum_priority, five.minimum_priority) == ("medium", "high")


def test_every_type_is_chosen_before_second_issues(spark):
    rows = [("2025-01", f"A{i}", "A", 90.0 - i) for i in range(5)] + [("2025-01", "B1", "B", 10.0), ("2025-01", "C1", "C", 90.0)]
    df = spark.createDataFrame(rows, "period string, issue_id string, issue_type string, priority_score double")
    for c in evidence.PRIORITY_COLUMNS:
        if c not in df.columns and c != "priority_rank":
            df = df.withColumn(c, F.lit(None).cast("string"))
    got = evidence.priority_issues(df, limit=4).orderBy("priority_rank").collect()
    assert [r.issue_id for r in got] == ["A0", "C1", "A1", "B1"]
