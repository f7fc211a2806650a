"""Every query of the library as a function of (spark, directory of the raw extracts).

Each builds a model over the extracts in ``source_dir`` and returns one of its
layers, so a scheduler or notebook can run any of them by name.  Jobs that
write files put them under the session's shared checkpoint folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from ledgerline.operators.commentary import write_commentary_audit
from ledgerline.operators.evidence import publish_document, write_latest_package
from ledgerline.plans import store
from ledgerline.plans.aggregates import StoredAggregates, store_aggregates
from ledgerline.plans.model import FinanceModel
from ledgerline.session import checkpoint_root, work_folder
from ledgerline.sources.manifest import digest_tree
from ledgerline.sources.manifest import source_manifest as _manifest
from ledgerline.sources.tables import read_sources, read_table
from ledgerline.streaming import ledger_stream


def _model(spark: SparkSession, source_dir: str) -> FinanceModel:
    """A model that reads the verdict on its extracts from the shared checkpoint folder, if there is one."""
    model, root = FinanceModel.from_dir(spark, source_dir), checkpoint_root(spark)
    model.gate_store = f"{root.rstrip('/')}/ledgerline-gates" if root else None
    return model


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).dim_date

def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).dim_customer

def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).dim_product

def dim_department(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).dim_department

def dim_account(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).dim_account

def fact_actuals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).fact_actuals

def fact_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).fact_plan

def fact_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).fact_opportunities

def fact_operational_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).fact_operational_kpi

def finance_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).finance_monthly

def monthly_pnl(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).monthly_pnl

def customer_profitability_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).customer_profitability_monthly

def regional_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).regional_revenue

def opportunity_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).opportunity_coverage

def department_opex(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).department_opex

def reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).reconciliation

def executive_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).executive_kpis

def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).customer_segments

def customer_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).customer_concentration

def margin_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).margin_bridge

def forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).forecast_accuracy

def opportunity_stage_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).opportunity_stage_analysis

def opex_management(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).opex_management

def regional_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).regional_scorecard

def issues_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).issues_margin

def issues_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).issues_forecast

def issues_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).issues_coverage

def issues_opex(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).issues_opex

def issues_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).issues_customer

def issues_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).issues_concentration

def issue_register(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).issue_register

def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All controls, run anew; the verdict is stored for later evidence and commentary on the same extracts."""
    model = _model(spark, source_dir)
    if model.gate_store:
        store.store_gate(model, model.gate_store)
    return model.quality_report

def trust_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).trust_gate

def score_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).score_issues

def validate_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).validate_contract

def validate_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).validate_references

def validate_priority(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).validate_priority

def validate_prose(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).validate_prose

def scenario_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).scenario_analysis()

def pnl_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).pnl_trend()

def actual_vs_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).actual_vs_forecast()

def actual_vs_budget(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).actual_vs_budget()

def customer_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).customer_revenue_growth()

def customer_profit_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).customer_profit_ranking()

def customer_margin_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).customer_margin_trend()

def product_revenue_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).product_revenue_mix()

def regional_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).regional_trend()

def forecast_error_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).forecast_error_trend()

def coverage_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).coverage_trend()

def opex_variance_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).opex_variance_ranking()

def customer_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).customer_pareto()

def profitability_movers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).profitability_movers()

def operational_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).operational_drivers()

def check_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).check_row_counts()

def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).check_unique_keys()

def check_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).check_grain()

def check_required(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).check_required()

def check_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).check_references()

def check_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).check_domains()

def check_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).check_totals()

def check_formulas(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).check_formulas()

def check_expectations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).check_expectations()

def priority_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).priority_issues()

def kpi_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).kpi_evidence()

def issue_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).issue_evidence()

def spotlight_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).spotlight_evidence()

def scenario_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).scenario_evidence()

def entity_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).entity_catalog()

def evidence_package(spark: SparkSession, source_dir: str) -> DataFrame:
    """The package of every month; the latest is also written as one JSON document."""
    package = _model(spark, source_dir).evidence_package()
    write_latest_package(package, work_folder(spark, "evidence"))
    return package

def publish_evidence_document(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest month's evidence, written as one JSON document and read back."""
    return publish_document(_model(spark, source_dir).evidence_document(), work_folder(spark, "evidence-document"))

def management_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).management_summary()

def _commentary_audit(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Write verdicts and violations next to each other and read one of the two back."""
    model, folder = _model(spark, source_dir), work_folder(spark, "commentary-audit")
    write_commentary_audit(model.commentary_verdicts(), model.commentary_violations, folder)
    return spark.read.parquet(f"{folder}/{table}")


def commentary_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _commentary_audit(spark, source_dir, "verdicts")


def commentary_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _commentary_audit(spark, source_dir, "violations")


def publish_commentary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Released commentary, written once all validations are done, and read back."""
    released, folder = _model(spark, source_dir).released_commentary(), work_folder(spark, "commentary")
    released.write.parquet(folder)
    return spark.read.parquet(folder)


def resolve_commentary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).resolve_commentary()

def financial_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).financial_measures()

def prior_year_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).prior_year_measures()

def opportunity_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).opportunity_measures()

def top_customer_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).top_customer_share()

def measures_from_aggregates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Financial measures by year and region, answered from aggregates that are stored first."""
    model, root = _model(spark, source_dir), work_folder(spark, "aggregates")
    store_aggregates(model.star, root)
    model.aggregates = StoredAggregates(spark, root)
    return model.financial_measures()

def revenue_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).revenue_retention()

def issue_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).issue_episodes()


def stored_model_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether a whole and an incomplete stored model may serve as a source of evidence."""
    return store.check_stored_models(_model(spark, source_dir), work_folder(spark, "stored-models"))


def source_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    return _manifest(read_sources(spark, source_dir, with_commentary=False))


def ledger_digest_tree(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of the ledger, its months and ranges of posting IDs, to find where two loads differ."""
    return digest_tree(read_table(spark, source_dir, "erp_transactions"), F.col("period"), "transaction_id")


def erp_stream_monthly_pnl(spark: SparkSession, source_dir: str) -> DataFrame:
    path = os.path.join(source_dir, "erp_transactions.parquet")
    return ledger_stream.erp_stream_monthly_pnl(spark, path, work_folder(spark, "ledger-stream"))


def monthly_pnl_stream_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same totals after the stream was stopped between extract files, with the rows that both runs read."""
    return ledger_stream.stream_in_two_runs(spark, read_table(spark, source_dir, "erp_transactions"),
                                            work_folder(spark, "ledger-stream-restart"))
