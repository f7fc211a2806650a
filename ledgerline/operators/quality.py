"""Data-quality controls.

A control is a row ``(check_name, failure_count)`` where 0 passes.  Controls that
only count rows of a table are rules; ``measure`` computes all rules of a table by one
aggregate, so that a report scans each table once for them.  A comparison with NULL
never fails.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOLERANCE = 0.01
RULES_VERSION = "1"  # raise it when a control changes, so that stored verdicts are made anew


def controls(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """One aggregate over ``df`` producing one control row per entry of ``checks``."""
    agg = df.agg(*[F.coalesce(c.cast("long"), F.lit(0).cast("long")).alias(f"c{i}")
                   for i, c in enumerate(checks.values())])
    rows = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(f"c{i}").alias("failure_count"))
                     for i, name in enumerate(checks)])
    return agg.select(F.inline(rows))


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _count(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _rows() -> Column:
    return F.count(F.lit(1))


@dataclass(frozen=True)
class Rule:
    """A control's share of failures in one table; shares from several tables add up, and their sign doesn't count."""

    table: str
    check_name: str
    failures: Column


def measure(table: Callable[[str], DataFrame], rules: list[Rule]) -> DataFrame:
    """One control row per rule name; ``table`` gives the DataFrame of a name, which is scanned once."""
    parts = [controls(table(name), {r.check_name: r.failures for r in rules if r.table == name})
             for name in dict.fromkeys(r.table for r in rules)]
    return union_all(parts).groupBy("check_name").agg(F.abs(F.sum("failure_count")).alias("failure_count"))


def row_count_rules(pairs: dict[str, tuple[str, str]]) -> list[Rule]:
    """|rows(source) - rows(fact)| for each named (source, fact) pair."""
    return [rule for name, (source, fact) in pairs.items()
            for rule in (Rule(source, name, _rows()), Rule(fact, name, -_rows()))]


def check_unique_keys(tables: list[tuple[DataFrame, dict[str, str]]]) -> DataFrame:
    """Rows minus distinct non-NULL values, per (table, {check_name: column})."""
    frames = []
    for df, checks in tables:
        frames.append(controls(df, {name: _rows() - F.countDistinct(col) for name, col in checks.items()}))
    return union_all(frames)


def check_grain(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Number of grain groups holding more than one row; NULL keys group together."""
    frames = []
    for name, (df, keys) in tables.items():
        groups = df.groupBy(*keys).agg(_rows().alias("n"))
        frames.append(controls(groups, {name: _count(F.col("n") > 1)}))
    return union_all(frames)


def required_rules(actuals: str, plan: str, opportunities: str, kpis: str) -> list[Rule]:
    """Fact rows missing a mandatory key or amount, by the facts' names."""
    def any_null(*cols: str) -> Column:
        cond = F.lit(False)
        for c in cols:
            cond = cond | F.col(c).isNull()
        return cond

    rt = F.col("record_type")
    return [
        Rule(actuals, "actual_required_dimensions", _count(any_null("date_key", "account_key", "department_key", "amount"))),
        Rule(plan, "plan_required_dimensions", _count(any_null("date_key", "account_key", "department_key", "plan_amount"))),
        Rule(opportunities, "pipeline_required_dimensions",
             _count(any_null("created_date_key", "expected_close_date_key", "customer_key", "product_key"))),
        Rule(kpis, "operational_required_dimensions",
             _count(F.col("date_key").isNull() | ((rt == "Customer") & F.col("customer_key").isNull())
                    | ((rt == "Department") & F.col("department_key").isNull()))),
    ]


def missing_references(child: DataFrame, parent: DataFrame, child_keys: list[Column], parent_keys: list[str],
                       name: str, skip_null: bool = True) -> DataFrame:
    """Rows of ``child`` whose key is absent from ``parent``; NULL keys are skipped unless asked."""
    aliased = [k.alias(f"__k{i}") for i, k in enumerate(child_keys)]
    keyed = child.select(*aliased)
    if skip_null:
        for i in range(len(child_keys)):
            keyed = keyed.filter(F.col(f"__k{i}").isNotNull())
    ref = parent.select(*[F.col(p).alias(f"__k{i}") for i, p in enumerate(parent_keys)]).distinct()
    absent = keyed.join(ref, [f"__k{i}" for i in range(len(child_keys))], "left_anti")
    return absent.agg(_rows().cast("long").alias("failure_count")).select(F.lit(name).alias("check_name"),
                                                                          "failure_count")


def domain_rules(plan: str, opportunities: str, kpis: str, concentration: str, accuracy: str) -> list[Rule]:
    """Values outside their allowed domain, by the tables' names."""
    t1, t5, t10, hhi = (F.col(c) for c in ("top_1_revenue_pct", "top_5_revenue_pct", "top_10_revenue_pct", "hhi"))
    acc = F.col("forecast_accuracy_pct")
    negative = F.lit(False)
    for m in ("active_users", "support_tickets", "implementation_hours", "usage_metric", "headcount"):
        negative = negative | F.coalesce(F.col(m) < 0, F.lit(False))
    return [
        Rule(plan, "plan_versions_valid", _count(~F.col("scenario_version").isin("Budget", "Forecast"))),
        Rule(opportunities, "pipeline_probability_valid",
             _count((F.col("probability") < 0) | (F.col("probability") > 1) | (F.col("pipeline_amount") < 0))),
        Rule(kpis, "operational_kpis_nonnegative", _count(negative)),
        Rule(concentration, "concentration_metrics_valid",
             _count((t1 < 0) | (t1 > t5) | (t5 > t10) | (t10 > 1) | (hhi < 0) | (hhi > 10000))),
        Rule(accuracy, "forecast_accuracy_metrics_valid",
             _count((acc < 0) | (acc > 1) | (F.col("absolute_forecast_error") < 0) | (F.col("absolute_forecast_error_pct") < 0))),
    ]


def _differs(a: Column, b: Column) -> Column:
    return F.abs(a - b) > TOLERANCE


def check_totals(reconciliation: DataFrame, kpis: DataFrame, pnl: DataFrame, segments: DataFrame,
                 scorecard: DataFrame) -> DataFrame:
    """Totals that must agree within one cent across layers."""
    m = F.col("measure")
    s, f, t = F.col("source_total"), F.col("fact_total"), F.col("mart_total")
    recon = controls(reconciliation, {
        "actual_source_fact_reconciliation": _count((m == "Actuals") & _differs(s, f)),
        "actual_fact_mart_reconciliation": _count((m == "Actuals") & _differs(f, t)),
        "plan_reconciliation": _count(m.isin("Budget", "Forecast") & (_differs(s, f) | _differs(f, t))),
    })
    kpi_rev = kpis.select("period", "year", F.col("revenue").alias("__kpi"))
    vs_pnl = kpi_rev.join(pnl.select("period", F.col("revenue").alias("__pnl")), "period")
    by_year = (segments.groupBy("year").agg(F.sum("revenue").alias("__seg"))
               .join(kpi_rev.groupBy("year").agg(F.sum("__kpi").alias("__kpi")), "year"))
    by_period = (scorecard.groupBy("period").agg(F.sum("revenue").alias("__reg"))
                 .join(kpi_rev, "period"))
    return union_all([
        recon,
        controls(vs_pnl, {"executive_kpi_revenue_reconciles": _count(_differs(F.col("__kpi"), F.col("__pnl")))}),
        controls(by_year, {"customer_revenue_reconciles": _count(_differs(F.col("__seg"), F.col("__kpi")))}),
        controls(by_period, {"regional_revenue_reconciles": _count(_differs(F.col("__reg"), F.col("__kpi")))}),
    ])


def formula_rules(kpis: str, stages: str, scenarios: str) -> list[Rule]:
    """Recompute margin, coverage and scenario arithmetic from their parts, by the tables' names."""
    def ratio(a: str, b: str) -> Column:
        return F.when(F.col(b) != 0, F.col(a).cast("double") / F.col(b).cast("double"))

    gp = F.col("scenario_revenue") * F.col("scenario_gross_margin_pct")
    oc = F.col("scenario_gross_profit") + F.col("scenario_operating_expense")
    return [
        Rule(kpis, "executive_kpi_gross_margin_valid",
             _count(F.abs(F.col("gross_margin_pct") - ratio("gross_profit", "revenue")) > 1e-6)),
        Rule(stages, "pipeline_coverage_calculation_valid",
             _count(F.abs(F.col("weighted_pipeline_coverage") - ratio("regional_weighted_pipeline", "revenue_requirement")) > 1e-6)),
        Rule(scenarios, "scenario_calculations_valid",
             _count((F.abs(F.col("scenario_gross_profit") - gp) > TOLERANCE)
                    | (F.abs(F.col("scenario_operating_contribution") - oc) > TOLERANCE))),
    ]


def check_expectations(opex: DataFrame, scenarios: DataFrame, marts: list[DataFrame],
                       department: str = "Engineering 0001", account: str = "Cloud Hosting") -> DataFrame:
    """Expected content: a known structural overrun, the three scenarios, non-empty executive marts."""
    known = opex.filter((F.col("department_name") == department) & (F.col("account_name") == account)
                        & (F.col("variance_classification") == "Structural Overrun"))
    overrun = known.agg(_rows().alias("n")).select(
        F.lit("structural_opex_rule_surfaces_known_pattern").alias("check_name"),
        F.when(F.col("n") > 0, 0).otherwise(1).cast("long").alias("failure_count"))
    names = scenarios.agg(F.countDistinct("scenario_name").alias("n"),
                          F.count_if(~F.col("scenario_name").isin("Base", "Upside", "Downside")).alias("bad"))
    complete = names.select(F.lit("scenario_names_complete").alias("check_name"),
                            F.when((F.col("n") == 3) & (F.col("bad") == 0), 0).otherwise(1).cast("long")
                            .alias("failure_count"))
    # Each mart contributes at most one row, so emptiness is known without counting the mart.
    present = union_all([df.limit(1).select(F.lit(i).alias("mart")) for i, df in enumerate(marts)])
    nonempty = present.agg(F.countDistinct("mart").alias("n")).select(
        F.lit("v2_marts_nonempty").alias("check_name"),
        F.when(F.col("n") == len(marts), 0).otherwise(1).cast("long").alias("failure_count"))
    return union_all([overrun, complete, nonempty])


V2_CONTROLS = {
    "executive_kpi_period_unique", "issue_register_id_unique", "customer_profitability_grain_unique",
    "issue_register_valid_periods", "issue_register_valid_regions", "issue_register_valid_customers",
    "issue_register_valid_opex_entities", "concentration_metrics_valid", "forecast_accuracy_metrics_valid",
    "executive_kpi_revenue_reconciles", "customer_revenue_reconciles", "regional_revenue_reconciles",
    "executive_kpi_gross_margin_valid", "pipeline_coverage_calculation_valid", "scenario_calculations_valid",
    "structural_opex_rule_surfaces_known_pattern", "scenario_names_complete", "v2_marts_nonempty",
}
SOURCE_CONTROLS = {"actual_source_customer_fk", "actual_source_product_fk"}
INDEX_CONTROLS = {"dim_customer_id_unique", "dim_product_id_unique", "dim_department_name_unique",
                  "dim_account_name_unique", "fact_plan_key_unique", "fact_operational_kpi_key_unique"}


def quality_report(control_frames: list[DataFrame]) -> DataFrame:
    """All controls with their layer and a pass flag."""
    rows = union_all(control_frames)
    name = F.col("check_name")
    layer = (F.when(name.isin(*sorted(V2_CONTROLS)), "V2")
             .when(name.isin(*sorted(SOURCE_CONTROLS)), "SOURCE")
             .when(name.isin(*sorted(INDEX_CONTROLS)), "INDEX")
             .otherwise("V1"))
    return rows.select(layer.alias("layer"), "check_name", F.col("failure_count").cast("long"),
                       (F.col("failure_count") == 0).alias("passed"))


def trust_gate(report: DataFrame, reconciliation: DataFrame) -> DataFrame:
    """One verdict: every control passes and each measure's three totals agree."""
    q = report.select(F.lit("q").alias("kind"), F.col("passed").alias("ok"),
                      F.when(~F.col("passed"), F.concat_ws(":", "layer", "check_name")).alias("label"))
    totals = [F.col("source_total"), F.col("fact_total"), F.col("mart_total")]
    spread_ok = (F.greatest(*totals) - F.least(*totals)) <= TOLERANCE
    any_null = F.col("source_total").isNull() | F.col("fact_total").isNull() | F.col("mart_total").isNull()
    ok = F.coalesce(spread_ok & ~any_null, F.lit(False))
    r = reconciliation.select(F.lit("r").alias("kind"), ok.alias("ok"),
                              F.when(~ok, F.concat(F.lit("reconciliation:"), F.col("measure"))).alias("label"))
    kind = F.col("kind")
    out = q.unionByName(r).agg(
        F.coalesce(F.bool_and(F.when(kind == "q", F.col("ok"))), F.lit(True)).alias("quality_passed"),
        F.coalesce(F.bool_and(F.when(kind == "r", F.col("ok"))), F.lit(True)).alias("reconciliation_passed"),
        F.sort_array(F.collect_list("label")).alias("failed_controls"))
    return out.select((F.col("quality_passed") & F.col("reconciliation_passed")).alias("passed"),
                      "quality_passed", "reconciliation_passed", "failed_controls")
