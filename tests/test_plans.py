"""The batch jobs stay on the JVM: no Python UDF appears in their plans."""

import pytest

from fixture_model import fixture_sources
from ledgerline import FinanceModel

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.fixture(scope="module")
def model(spark):
    return FinanceModel(fixture_sources(spark))


@pytest.mark.parametrize("layer", ["finance_monthly", "executive_kpis", "customer_segments", "issue_register",
                                   "quality_report", "score_issues"])
def test_no_python_in_plan(model, layer):
    plan = getattr(model, layer)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), layer


def test_no_python_in_evidence_or_commentary_plans(model):
    for df in (model.evidence_package(), model.management_summary(), model.financial_measures()):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(node in plan for node in PYTHON_NODES)
