"""Rule thresholds and what-if scenarios."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.schemas import MANAGEMENT_THRESHOLDS, SCENARIO_ASSUMPTIONS


@dataclass(frozen=True)
class Thresholds:
    """Management rule thresholds; the defaults are the shipped configuration."""

    revenue_variance_material_pct: float = 0.05
    margin_deterioration_bps: float = 200.0
    forecast_accuracy_min: float = 0.85
    pipeline_coverage_min: float = 0.75
    customer_top10_concentration_max: float = 0.25
    customer_margin_deterioration_bps: float = 500.0
    customer_low_growth_pct: float = 0.05
    opex_variance_material_pct: float = 0.05
    opex_variance_material_amount: float = 10000.0
    opex_persistence_months: float = 4.0

    @classmethod
    def from_table(cls, df: DataFrame) -> "Thresholds":
        """Read the name/value configuration table; unknown names are ignored.

        The table is configuration with one row per rule setting, so it is
        collected: the rules use the values as literals.
        """
        known = {f.name for f in fields(cls)}
        values = {r["threshold_name"]: float(r["threshold_value"])
                  for r in df.select("threshold_name", "threshold_value").collect()
                  if r["threshold_name"] in known and r["threshold_value"] is not None}
        return cls(**values)


THRESHOLD_ROWS = [
    ("revenue_variance_material_pct", 0.05, "ratio", "Revenue variance treated as material"),
    ("margin_deterioration_bps", 200.0, "bps", "Year-over-year gross margin decline that raises an issue"),
    ("forecast_accuracy_min", 0.85, "ratio", "Lowest acceptable regional forecast accuracy"),
    ("pipeline_coverage_min", 0.75, "ratio", "Lowest acceptable weighted pipeline over forecast revenue"),
    ("customer_top10_concentration_max", 0.25, "ratio", "Highest acceptable top-10 customer revenue share"),
    ("customer_margin_deterioration_bps", 500.0, "bps", "Customer margin decline that raises an issue"),
    ("customer_low_growth_pct", 0.05, "ratio", "Revenue growth below which a customer is low growth"),
    ("opex_variance_material_pct", 0.05, "ratio", "OpEx overspend share that is material"),
    ("opex_variance_material_amount", 10000.0, "currency", "OpEx overspend amount that is material"),
    ("opex_persistence_months", 4.0, "months", "Material months in trailing six for a structural overrun"),
]

# Scenario name, revenue growth, gross margin change in bps, OpEx growth, display order.
SCENARIO_ROWS = [
    ("Base", 0.05, 0.0, 0.04, 1),
    ("Upside", 0.10, 150.0, 0.03, 2),
    ("Downside", -0.02, -200.0, 0.06, 3),
]


def management_thresholds(spark: SparkSession) -> DataFrame:
    """The default threshold configuration as a table."""
    return spark.createDataFrame(THRESHOLD_ROWS, MANAGEMENT_THRESHOLDS)


def scenario_assumptions(spark: SparkSession) -> DataFrame:
    """The default what-if scenarios as a table."""
    return spark.createDataFrame(SCENARIO_ROWS, SCENARIO_ASSUMPTIONS)
