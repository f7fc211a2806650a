"""Rule-based management issues.

Each rule filters one executive mart against a threshold and shapes the rows
into the register's eleven columns.  Thresholds arrive as literals, so the
optimizer folds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import fixed, period_digits, tenths_half_up, whole_half_up
from ledgerline.operators.config import Thresholds

ISSUE_COLUMNS = ["issue_id", "period", "issue_type", "entity_type", "entity_name", "metric", "actual_value",
                 "threshold", "severity", "supporting_metric", "status"]

MARGIN = "Margin Deterioration"
FORECAST = "Forecast Accuracy Deterioration"
PIPELINE = "Pipeline Coverage Weakness"
OPEX = "Structural OpEx Overrun"
CUSTOMER = "Customer Profitability Deterioration"
CONCENTRATION = "Customer Concentration Risk"


def _issue(df: DataFrame, issue_id: Column, issue_type: str, entity_type: Column | str, entity_name: Column,
           metric: str, actual: Column, threshold: float, high: Column, note: Column, status: str = "Open",
           period: Column | None = None) -> DataFrame:
    entity_type_col = F.lit(entity_type) if isinstance(entity_type, str) else entity_type
    return df.select(
        issue_id.alias("issue_id"),
        (period if period is not None else F.col("period")).alias("period"),
        F.lit(issue_type).alias("issue_type"), entity_type_col.alias("entity_type"),
        entity_name.alias("entity_name"), F.lit(metric).alias("metric"),
        actual.cast("double").alias("actual_value"), F.lit(float(threshold)).alias("threshold"),
        F.when(high, "High").otherwise("Medium").alias("severity"),
        note.alias("supporting_metric"), F.lit(status).alias("status"),
    )


def _company() -> Column:
    return F.lit("Company Total")


def issues_margin(kpis: DataFrame, cfg: Thresholds) -> DataFrame:
    """Company gross margin down more than the threshold year over year."""
    threshold = -cfg.margin_deterioration_bps
    bps = F.col("gross_margin_yoy_bps")
    hits = kpis.filter(bps < threshold)
    note = F.concat(F.lit("Revenue YoY "), tenths_half_up(F.col("revenue_yoy_pct") * 100), F.lit("%"))
    return _issue(hits, F.concat(F.lit("ISS-MARGIN-"), period_digits("period")), MARGIN, "Company", _company(),
                  "Gross Margin YoY Change (bps)", bps, threshold, bps < 2 * threshold, note)


def issues_forecast(accuracy: DataFrame, cfg: Thresholds) -> DataFrame:
    """Regional revenue forecast accuracy below the minimum."""
    threshold = cfg.forecast_accuracy_min
    acc = F.col("forecast_accuracy_pct")
    hits = accuracy.filter((F.col("entity_type") == "Region") & (acc < threshold))
    issue_id = F.concat(F.lit("ISS-FORECAST-"), period_digits("period"), F.lit("-"), F.upper("entity_name"))
    note = F.concat(F.lit("Bias "), fixed(F.col("bias_pct") * 100, 1), F.lit("%"))
    return _issue(hits, issue_id, FORECAST, "Region", F.col("entity_name"), "Forecast Accuracy", acc, threshold,
                  acc < threshold - 0.10, note)


def issues_coverage(kpis: DataFrame, cfg: Thresholds) -> DataFrame:
    """Weighted pipeline coverage of forecast revenue below the minimum."""
    threshold = cfg.pipeline_coverage_min
    cov = F.col("pipeline_coverage")
    hits = kpis.filter(cov < threshold)
    note = F.concat(F.lit("Weighted pipeline "), whole_half_up("weighted_pipeline"))
    return _issue(hits, F.concat(F.lit("ISS-PIPELINE-"), period_digits("period")), PIPELINE, "Company", _company(),
                  "Weighted Pipeline Coverage", cov, threshold, cov < threshold - 0.15, note)


def issues_opex(opex: DataFrame, cfg: Thresholds) -> DataFrame:
    """Every cost-centre month classified as a structural overrun."""
    hits = opex.filter(F.col("variance_classification") == "Structural Overrun")
    centre = F.concat_ws("-", "department_name", "account_name")
    issue_id = F.concat(F.lit("ISS-OPEX-"), period_digits("period"), F.lit("-"),
                        F.regexp_replace(F.upper(centre), " ", "-"))
    name = F.concat_ws(" / ", "department_name", "account_name")
    note = F.concat(F.col("material_unfavorable_months_trailing_6").cast("long").cast("string"),
                    F.lit(" material months in trailing 6"))
    amount = cfg.opex_variance_material_amount
    return _issue(hits, issue_id, OPEX, "Department / Account", name, "Forecast Variance",
                  F.col("forecast_variance"), -amount, F.abs(F.col("forecast_variance")) >= 2 * amount, note)


def issues_customer(segments: DataFrame, cfg: Thresholds) -> DataFrame:
    """Top-ten revenue customers whose annual margin fell more than the threshold."""
    threshold = -cfg.customer_margin_deterioration_bps
    bps = F.col("margin_change_bps")
    hits = segments.filter((F.col("revenue_rank") <= 10) & (bps < threshold))
    year = F.col("year").cast("string")
    issue_id = F.concat(F.lit("ISS-CUSTOMER-"), year, F.lit("-"), F.col("customer_id"))
    note = F.concat(F.lit("Revenue rank "), F.col("revenue_rank").cast("long").cast("string"))
    return _issue(hits, issue_id, CUSTOMER, "Customer", F.col("customer_name"), "Gross Margin Change (bps)", bps,
                  threshold, bps < 2 * threshold, note, period=F.concat(year, F.lit("-12")))


def issues_concentration(concentration: DataFrame, cfg: Thresholds) -> DataFrame:
    """Months whose top-ten customer revenue share exceeds the maximum."""
    threshold = cfg.customer_top10_concentration_max
    share = F.col("top_10_revenue_pct")
    hits = concentration.filter(share > threshold)
    note = F.concat(F.lit("HHI "), whole_half_up("hhi"), F.lit(".0"))
    return _issue(hits, F.concat(F.lit("ISS-CONCENTRATION-"), period_digits("period")), CONCENTRATION, "Company",
                  _company(), "Top 10 Customer Revenue Share", share, threshold, share > threshold + 0.10, note,
                  status="Monitor")


def issue_register(*rules: DataFrame) -> DataFrame:
    """All rule outputs in one table."""
    out = rules[0].select(*ISSUE_COLUMNS)
    for df in rules[1:]:
        out = out.unionByName(df.select(*ISSUE_COLUMNS))
    return out


def issue_episodes(scored: DataFrame, kpis: DataFrame) -> DataFrame:
    """Runs of an issue over successive periods, from scored issues.

    Issues of one type and entity belong together.  Their periods follow each other
    month by month, or year by year for the customer rule, which runs once a year.  A
    run is open while it reaches the last executive month, or that month's year.
    """
    year, month = F.substring("period", 1, 4).cast("int"), F.substring("period", 6, 2).cast("int")
    yearly = F.col("issue_type") == CUSTOMER
    same = ["issue_type", "entity_id"]
    # Within a run, the period's number and its rank rise together.
    stepped = scored.withColumn("__step", F.when(yearly, year).otherwise(year * 12 + month))
    runs = stepped.withColumn("__run", F.col("__step") - F.dense_rank().over(Window.partitionBy(*same).orderBy("__step")))
    out = runs.groupBy(*same, "__run").agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.count(F.lit(1)).alias("issue_count"), F.count_if(F.col("severity") == "High").alias("high_count"),
        F.max("priority_score").alias("peak_score"))
    latest = kpis.agg(F.max("period").alias("__latest"))
    reached = F.when(yearly, F.substring("last_period", 1, 4) == F.substring("__latest", 1, 4)).otherwise(
        F.col("last_period") == F.col("__latest"))
    # The right side is one row.
    return out.join(F.broadcast(latest), F.lit(True), "left").select(
        *same, "first_period", "last_period", "issue_count", "high_count", "peak_score",
        F.coalesce(reached, F.lit(False)).alias("is_open"))
