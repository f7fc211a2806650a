"""What a stored model says about itself: its quality gate, and which executive marts it holds.

Gates are kept under a digest of the extracts they judge, so that evidence and commentary
read a verdict instead of running every control again, and never one on other data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from ledgerline.operators import quality
from ledgerline.plans.model import FinanceModel
from ledgerline.sources.export import export_parquet
from ledgerline.sources.manifest import content_digest
from ledgerline.sources.versions import commit_version, latest_version, new_version_id, version_path

EXECUTIVE_MARTS = {
    "executive_kpis": ["period"],
    "customer_segments": ["year", "customer_id"],
    "customer_concentration": ["period"],
    "margin_bridge": ["year", "dimension_type", "member_name"],
    "forecast_accuracy": ["period", "entity_type", "entity_name"],
    "opportunity_stage_analysis": ["period", "region", "stage"],
    "opex_management": ["period", "department_name", "account_name"],
    "regional_scorecard": ["period", "region"],
    "scenario_analysis": ["display_order"],
    "issue_register": ["period", "issue_id"],
}


class IncompleteModel(ValueError):
    """A stored version lacks marts that evidence is built from."""


def _kept_gates(model: FinanceModel, root: str) -> str:
    """The folder of the verdicts on the model's extracts; finding it reads all of them."""
    return f"{root.rstrip('/')}/{content_digest(model.sources, quality.RULES_VERSION)}"


def store_gate(model: FinanceModel, root: str) -> str:
    """Run every control on a model of whole extracts and keep the report and the gate; returns their folder."""
    return _run_controls(model, _kept_gates(model, root))


def _run_controls(model: FinanceModel, kept: str) -> str:
    version = new_version_id()
    folder = version_path(kept, version)
    model.quality_report.write.parquet(f"{folder}/quality_report")
    quality.trust_gate(model.quality_report, model.reconciliation).write.parquet(f"{folder}/trust_gate")
    commit_version(model.spark, kept, version)
    return folder


def stored_gate(model: FinanceModel, root: str) -> DataFrame:
    """The gate of the model's extracts as stored; where none is, the controls run and it is stored."""
    kept = _kept_gates(model, root)
    version = latest_version(model.spark, kept)
    folder = version_path(kept, version) if version else _run_controls(model, kept)
    return model.spark.read.parquet(f"{folder}/trust_gate")


def store_marts(model: FinanceModel, folder: str, names: list[str] | None = None) -> dict[str, int]:
    """Write executive marts in grain order; returns their rows."""
    return {name: export_parquet(model.layer(name), f"{folder}/{name}", EXECUTIVE_MARTS[name])
            for name in (names or EXECUTIVE_MARTS)}


def held_marts(spark: SparkSession, folder: str) -> dict[str, int | None]:
    """Rows of each of the ten executive marts in a stored version, None for one that it lacks."""
    held: dict[str, int | None] = {}
    for name in EXECUTIVE_MARTS:
        try:
            held[name] = spark.read.parquet(f"{folder}/{name}").count()
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            held[name] = None
    return held


def evidence_of_version(model: FinanceModel, folder: str) -> DataFrame:
    """All citable facts, from the marts of a stored version alone; ``IncompleteModel`` if it lacks one.

    A missing mart is neither computed anew nor taken from elsewhere."""
    missing = [name for name, rows in held_marts(model.spark, folder).items() if rows is None]
    if missing:
        raise IncompleteModel(f"{folder} lacks {', '.join(missing)}")
    return model.with_marts({name: model.spark.read.parquet(f"{folder}/{name}") for name in EXECUTIVE_MARTS}).all_evidence()


def check_stored_models(model: FinanceModel, root: str) -> DataFrame:
    """Store the marts once whole and once without the scorecard, check both versions, and build evidence from accepted ones.

    Returns ``version, mart_name, present, row_count, accepted``."""
    spark, rows = model.spark, []
    store_marts(model, f"{root}/complete")
    whole = model.with_marts({name: spark.read.parquet(f"{root}/complete/{name}") for name in EXECUTIVE_MARTS})
    store_marts(whole, f"{root}/incomplete", [name for name in EXECUTIVE_MARTS if name != "executive_kpis"])
    for version in ("complete", "incomplete"):
        held = held_marts(spark, f"{root}/{version}")
        try:
            evidence_of_version(model, f"{root}/{version}").write.parquet(f"{root}/{version}-evidence")
            accepted = True
        except IncompleteModel:
            accepted = False
        rows += [(version, name, n is not None, n, accepted) for name, n in held.items()]
    return spark.createDataFrame(rows, "version string, mart_name string, present boolean, row_count long, accepted boolean")
