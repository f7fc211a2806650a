"""Stored verdicts, stored marts and successive closes.  All figures are made up."""

from decimal import Decimal as D

import pytest

from fixture_model import erp_row, fixture_sources
from ledgerline import FinanceModel
from ledgerline.plans import store


def judged(spark, sources, passed):
    """A model whose controls are given instead of run."""
    model = FinanceModel(sources)
    model.__dict__["quality_report"] = spark.createDataFrame(
        [("V1", "rows", 0 if passed else 3, passed)], "layer string, check_name string, failure_count long, passed boolean")
    total = D("10.00")
    model.__dict__["reconciliation"] = spark.createDataFrame(
        [("Actuals", total, total, total)],
        "measure string, source_total decimal(28,2), fact_total decimal(28,2), mart_total decimal(28,2)")
    return model


def test_verdict_is_kept_for_the_same_extracts_only(spark, tmp_path):
    store.store_gate(judged(spark, fixture_sources(spark), passed=False), str(tmp_path))
    same = store.stored_gate(judged(spark, fixture_sources(spark), passed=True), str(tmp_path)).first()
    assert (same.passed, same.failed_controls) == (False, ["V1:rows"])  # read, not judged again
    more = fixture_sources(spark, erp_extra=[erp_row("T0", "2024-01", "Software", "OpEx", None, None, "-1.00")])
    model = judged(spark, more, passed=True)
    model.gate_store = str(tmp_path)
    assert model.trust_gate.first().passed


def test_version_without_a_mart_is_refused(spark, tmp_path):
    for name in store.EXECUTIVE_MARTS:
        if name != "margin_bridge":
            spark.range(0 if name == "issue_register" else 3).write.parquet(f"{tmp_path}/{name}")
    held = store.held_marts(spark, str(tmp_path))
    assert held["margin_bridge"] is None and held["issue_register"] == 0 and held["executive_kpis"] == 3
    with pytest.raises(store.IncompleteModel, match="margin_bridge"):
        store.evidence_of_version(FinanceModel(fixture_sources(spark)), str(tmp_path))


def test_extracts_are_read_once_for_their_digest(spark, tmp_path, monkeypatch):
    found, digest = [], store.content_digest
    monkeypatch.setattr(store, "content_digest", lambda *a: found.append(digest(*a)) or found[-1])
    assert store.stored_gate(judged(spark, fixture_sources(spark), passed=True), str(tmp_path)).first().passed
    assert len(found) == 1
