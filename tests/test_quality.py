"""Injected faults must be counted by their control and close the trust gate."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from fixture_model import fixture_sources
from ledgerline import FinanceModel


def failures(model):
    return {r.check_name: r.failure_count for r in model.quality_report.collect()}


@pytest.fixture(scope="module")
def clean(spark):
    return FinanceModel(fixture_sources(spark))


def test_clean_fixture_reconciles(clean):
    from collections import Counter
    layers = Counter(r.layer for r in clean.quality_report.collect())
    assert layers == {"V1": 25, "V2": 18, "SOURCE": 2, "INDEX": 6}
    f = failures(clean)
    for name in ("actual_source_fact_reconciliation", "actual_fact_mart_reconciliation", "plan_reconciliation",
                 "pipeline_probability_valid", "actual_transaction_pk_unique", "fact_plan_key_unique",
                 "plan_natural_grain_unique", "actual_source_customer_fk"):
        assert f[name] == 0, name
    gate = clean.trust_gate.collect()[0]
    # No budget rows: the Budget totals are NULL, which fails reconciliation by rule.
    assert "reconciliation:Budget" in gate.failed_controls
    assert "reconciliation:Actuals" not in gate.failed_controls


def test_raised_actual_closes_the_gate(spark, clean):
    tables = clean.model_tables()
    tables["fact_actuals"] = tables["fact_actuals"].withColumn(
        "amount", F.when(F.col("transaction_id") == "T1", F.col("amount") + F.lit(D("100.00"))).otherwise(F.col("amount")))
    faulty = FinanceModel.from_tables(tables, clean.sources)
    f = failures(faulty)
    assert f["actual_source_fact_reconciliation"] == 1
    gate = faulty.trust_gate.collect()[0]
    assert not gate.passed and "V1:actual_source_fact_reconciliation" in gate.failed_controls
    assert "reconciliation:Actuals" in gate.failed_controls


def test_probability_two_closes_the_gate(spark, clean):
    tables = clean.model_tables()
    tables["fact_opportunities"] = tables["fact_opportunities"].withColumn("probability", F.lit(D("2.0000")))
    faulty = FinanceModel.from_tables(tables, clean.sources)
    assert failures(faulty)["pipeline_probability_valid"] == 1
    assert not faulty.trust_gate.collect()[0].passed


def test_repeated_posting_is_counted(spark):
    from fixture_model import erp_row
    model = FinanceModel(fixture_sources(spark, erp_extra=[erp_row("T1", "2024-01", "Subscription Revenue",
                                                                   "Revenue", "C1", "P1", "600.00")]))
    f = failures(model)
    assert f["actual_transaction_pk_unique"] == 1
