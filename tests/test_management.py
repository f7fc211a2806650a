"""Retention, issue episodes, the evidence document and released commentary, on small made-up tables."""

from decimal import Decimal as D

import pytest

from ledgerline.functions.text import tenths_half_up
from ledgerline.operators import commentary, evidence, issues
from ledgerline.operators.retention import revenue_retention


def test_each_change_of_revenue_has_one_part(spark):
    rows = [(202401, 1, 1, "100.00"), (202501, 1, 1, "150.00"), (202401, 2, 1, "80.00"), (202501, 2, 1, "30.00"),
            (202501, 2, 1, "30.00"), (202401, 3, 1, "40.00"), (202501, 4, 1, "7.00"), (202501, 4, 2, "999.00"),
            (202501, None, 1, "999.00"), (202501, 5, 1, None), (202502, 6, 1, "5.00")]
    actuals = spark.createDataFrame([(d, c, p, a and D(a), "Revenue") for d, c, p, a in rows],
                                    "date_key int, customer_key int, product_key int, amount decimal(18,2), account_category string")
    customers = spark.createDataFrame([(i, "SMB" if i < 6 else "Enterprise") for i in range(1, 7)], "customer_key int, segment string")
    products = spark.createDataFrame([(1, "Recurring Revenue"), (2, "Services Revenue")], "product_key int, revenue_stream string")
    dates = spark.createDataFrame([(y * 100 + m, f"{y}-{m:02}") for y in (2024, 2025) for m in (1, 2)], "date_key int, period string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in revenue_retention(actuals, customers, products, dates).collect()}
    assert got == {
        ("2025-01", "SMB"): (D(220), D(7), D(50), D(-20), D(-40), D(217), pytest.approx(210 / 220), pytest.approx(160 / 220)),
        ("2025-02", "Enterprise"): (D(0), D(5), D(0), D(0), D(0), D(5), None, None)}


def test_a_gap_starts_a_new_episode(spark):
    rows = [(issues.MARGIN, "X", p, s, v) for p, s, v in [("2024-11", "High", 9.0), ("2024-12", "Medium", 5.0), ("2025-01", "High", 7.0),
                                                         ("2025-03", "Medium", 1.0)]]
    rows += [(issues.CUSTOMER, "X", f"{y}-12", "High", 1.0) for y in (2022, 2024, 2025)]
    scored = spark.createDataFrame(rows, "issue_type string, entity_id string, period string, severity string, priority_score double")
    kpis = spark.createDataFrame([("2025-02",), ("2025-03",)], "period string")
    assert sorted(tuple(r) for r in issues.issue_episodes(scored, kpis).collect()) == [
        (issues.CUSTOMER, "X", "2022-12", "2022-12", 1, 1, 1.0, False), (issues.CUSTOMER, "X", "2024-12", "2025-12", 2, 2, 1.0, True),
        (issues.MARGIN, "X", "2024-11", "2025-01", 3, 2, 9.0, False), (issues.MARGIN, "X", "2025-03", "2025-03", 1, 0, 1.0, True)]


def test_tenths_keep_their_sign(spark):
    df = spark.createDataFrame([(-0.04,), (0.25,), (-0.25,), (12345678.0,), (None,)], "v double")
    assert [r[0] for r in df.select(tenths_half_up("v")).collect()] == ["-0.0", "0.3", "-0.3", "12345678.0", None]


@pytest.fixture(scope="module")
def package(spark):
    """Two months; only the later has evidence and an issue."""
    text = '  «Ünï» says "hi"\n\\ '
    facts = [(i, "Metric", 1.5, "1.50x", "ratio", "s", "2025-02", "E", text)
             for i in ("REGION_FORECAST_ACCURACY", "FORECAST_ACCURACY", "REVENUE", "SCENARIO_BASE_MARGIN")]
    columns = (
        "period string, evidence array<struct<evidence_id:string,metric:string,value:double,display_value:string,unit:string,"
               "source:string,period:string,entity_id:string,entity_name:string>>, priority_issues array<struct<issue_id:string>>, "
               "entities array<struct<entity_id:string>>, quality_passed boolean, failed_controls array<string>")
    return spark.createDataFrame([("2025-01", [], [], [], False, ["V1:x"]), ("2025-02", facts, [("I",)], [], False, ["V1:x"])], columns)


def test_document_reads_back_as_written(spark, package, tmp_path):
    scenarios = spark.createDataFrame([("Upside", 2), ("Base", 1)], "scenario_name string, display_order int")
    gate = spark.createDataFrame([(True,)], "reconciliation_passed boolean")
    document = evidence.evidence_document(package, scenarios, gate)
    row = evidence.publish_document(document, f"{tmp_path}/doc").first()
    assert row == document.first()
    assert sum(len(p.read_text("utf-8").splitlines()) for p in (tmp_path / "doc").glob("*.json")) == 1
    assert (row.period, row.executive_kpis, row.forecast_insights, row.customer_insights) == (
        "2025-02", ["REVENUE", "FORECAST_ACCURACY"], ["FORECAST_ACCURACY", "REGION_FORECAST_ACCURACY"], [])
    assert [tuple(s) for s in row.scenario_summary] == [("Base", None, "SCENARIO_BASE_MARGIN", None), ("Upside", None, None, None)]
    with pytest.raises(ValueError):
        evidence.publish_document(evidence.evidence_document(package.limit(0), scenarios, gate), f"{tmp_path}/none")


def test_only_accepted_text_is_released(spark, package):
    valid = spark.createDataFrame([(i, "2025-02", ("Summary.", [], ["REVENUE", "FORECAST_ACCURACY", "REVENUE"], ["Why?"], [], ["Note"]))
                                   for i in (1, 2, 3)], f"doc_id long, period string, c struct<{commentary.COMMENTARY_SCHEMA.replace(' string', ':string').replace(' array', ':array')}>")
    verdicts = spark.createDataFrame([(1, "2025-02", "accepted"), (2, "2025-02", "business_guardrail_failed"),
                                      (3, "2025-01", "no_priority_issues"), (4, "2025-02", "provider_generation_failed")],
                                     "doc_id long, period string, verdict string")
    got = {r.doc_id: r for r in commentary.released_commentary(valid, verdicts, package).collect()}
    assert [f.evidence_id for f in got[1].known_facts] == ["REVENUE", "FORECAST_ACCURACY", "REVENUE"]
    assert (got[1].executive_summary, got[1].unresolved_questions, got[1].insight_ids) == ("Summary.", ["Why?"], [])
    assert set(tuple(got[2])[3:]) == set(tuple(got[4])[3:]) == {None}
    assert tuple(got[3])[3:] == (commentary.EMPTY_SUMMARY, [], [], [], [commentary.EMPTY_ACTION], [commentary.EMPTY_NOTE])
