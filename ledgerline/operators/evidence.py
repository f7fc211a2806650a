"""Issue scoring, priority selection and the citable evidence behind commentary.

Every period is computed at once; "the latest period" is only a filter.  Lists
inside the evidence package are bounded by the number of facts and issues a
month holds, so collecting them per period is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.materialize import materialize
from ledgerline.functions.text import display_value, slug
from ledgerline.operators import issues as rules

EVIDENCE_COLUMNS = ["period", "evidence_id", "metric", "value", "display_value", "unit", "source", "entity_id",
                    "entity_name"]
COMPANY_ENTITY_ID = "COMPANY_COMPANY_TOTAL"
COMPANY_ENTITY_NAME = "Company Total"

# Score points for each severity and each issue type; other types score 5.
SEVERITY_POINTS = {"High": 60.0, "Medium": 35.0, "Low": 15.0}
TYPE_POINTS = {rules.PIPELINE: 14.0, rules.FORECAST: 13.0, rules.MARGIN: 12.0, rules.CUSTOMER: 10.0,
               rules.OPEX: 9.0, rules.CONCENTRATION: 7.0}
OTHER_TYPE_POINTS = 5.0


def _lookup(col: Column, table: dict[str, float], default: float) -> Column:
    expr = None
    for key, points in table.items():
        expr = (F.when(col == key, F.lit(points)) if expr is None else expr.when(col == key, F.lit(points)))
    return expr.otherwise(F.lit(default))


def score_issues(register: DataFrame) -> DataFrame:
    """Add a transparent priority score, its reasons, a minimum priority and entity and evidence IDs."""
    sev, typ = F.col("severity"), F.col("issue_type")
    actual, threshold = F.col("actual_value"), F.col("threshold")
    breach = F.least(F.abs(actual - threshold) / F.greatest(F.abs(threshold), F.lit(1e-9)) * 20.0, F.lit(20.0))
    forward = typ.isin(rules.PIPELINE, rules.FORECAST)
    company = F.col("entity_type") == "Company"
    months = F.regexp_extract("supporting_metric", r"(\d+) material months", 1)
    rank = F.regexp_extract("supporting_metric", r"Revenue rank (\d+)", 1)
    persistent = (typ == rules.OPEX) & (months != "")
    concentrated = (typ == rules.CUSTOMER) & (rank != "")
    score = (_lookup(sev, SEVERITY_POINTS, 0.0) + _lookup(typ, TYPE_POINTS, OTHER_TYPE_POINTS) + breach
             + F.when(forward, 8.0).otherwise(0.0) + F.when(company, 6.0).otherwise(0.0)
             + F.when(persistent, F.least(months.cast("double"), F.lit(6.0)) * 2.0).otherwise(0.0)
             + F.when(concentrated, F.greatest(F.lit(0.0), 11.0 - rank.cast("double"))).otherwise(0.0))
    reasons = F.array_compact(F.array(
        F.concat(F.lower(sev), F.lit(" deterministic severity")),
        F.lit("material threshold breach"),
        F.when(forward, F.lit("forward-looking relevance")),
        F.when(company, F.lit("company-wide impact")),
        F.when(persistent, F.lit("persistent trailing-period breach")),
        F.when(concentrated, F.lit("revenue concentration relevance")),
    ))
    customer_id = F.substring(F.col("issue_id"), len("ISS-CUSTOMER-YYYY-") + 1, 1 << 20)
    entity_id = (F.when(F.col("entity_type") == "Customer", F.concat(F.lit("CUSTOMER_"), customer_id))
                 .otherwise(F.concat(slug("entity_type"), F.lit("_"), slug("entity_name"))))
    return register.select(
        *rules.ISSUE_COLUMNS,
        F.bround(score, 3).alias("priority_score"), reasons.alias("priority_reasons"),
        F.lower(sev).alias("minimum_priority"), entity_id.alias("entity_id"),
        F.concat(F.lit("ISSUE_"), slug("issue_id")).alias("evidence_id"),
    )


PRIORITY_COLUMNS = ["period", "priority_rank", "issue_id", "issue_type", "entity_type", "entity_name", "metric",
                    "actual_value", "threshold", "severity", "status", "priority_score", "priority_reasons",
                    "minimum_priority", "entity_id", "evidence_id"]


def priority_issues(scored: DataFrame, limit: int = 12) -> DataFrame:
    """Per period: the best issue of every type first, then the highest scores, up to ``limit``."""
    best = [F.col("priority_score").desc(), F.col("issue_id").asc()]
    leader = F.row_number().over(Window.partitionBy("period", "issue_type").orderBy(*best)) == 1
    ranked = scored.withColumn("__leader", leader)
    pick = Window.partitionBy("period").orderBy(F.col("__leader").desc(), *best)
    chosen = ranked.withColumn("__pick", F.row_number().over(pick)).filter(F.col("__pick") <= limit)
    order = Window.partitionBy("period").orderBy(*best)
    return (chosen.withColumn("priority_rank", F.row_number().over(order).cast("int"))
            .select(*PRIORITY_COLUMNS))


def _facts(df: DataFrame, facts: list[tuple], entity_id: Column, entity_name: Column, table: str,
           base_order: Column | None = None) -> DataFrame:
    """Unpivot (evidence_id, metric, unit, column) facts of ``df`` into evidence rows; NULL values are omitted.

    ``ord`` keeps the listed order of the facts, after ``base_order`` when given.
    """
    items = F.array(*[
        F.struct(F.lit(i).alias("ord"), (F.lit(eid) if isinstance(eid, str) else eid).alias("evidence_id"),
                 (F.lit(metric) if isinstance(metric, str) else metric).alias("metric"),
                 F.lit(unit).alias("unit"), F.col(col).cast("double").alias("value"),
                 F.lit(f"{table}.{col}").alias("source"))
        for i, (eid, metric, unit, col) in enumerate(facts)])
    base = (base_order if base_order is not None else F.lit(0)).cast("int")
    out = df.select("period", entity_id.alias("entity_id"), entity_name.alias("entity_name"), base.alias("__base"),
                    F.inline(items))
    out = out.filter(F.col("value").isNotNull()).withColumn("ord", F.col("__base") * 100 + F.col("ord"))
    return out.select("period", "evidence_id", "metric", "value", display_value("value", "unit").alias("display_value"),
                      "unit", "source", "entity_id", "entity_name", "ord")


KPI_FACTS = [
    ("REVENUE", "Revenue", "currency", "revenue"),
    ("REV_GROWTH_YOY", "Revenue YoY Growth", "percentage", "revenue_yoy_pct"),
    ("GROSS_MARGIN", "Gross Margin", "percentage", "gross_margin_pct"),
    ("GROSS_MARGIN_YOY_BPS", "Gross Margin YoY Change", "basis_points", "gross_margin_yoy_bps"),
    ("OPERATING_CONTRIBUTION", "Operating Contribution", "currency", "operating_contribution"),
    ("FORECAST_ACCURACY", "Forecast Accuracy", "percentage", "forecast_accuracy_pct"),
    ("WEIGHTED_PIPELINE", "Weighted Pipeline", "currency", "weighted_pipeline"),
    ("PIPELINE_COVERAGE", "Weighted Pipeline Coverage", "ratio", "pipeline_coverage"),
    ("TOP10_CUSTOMER_CONCENTRATION", "Top 10 Customer Revenue Share", "percentage", "top_10_customer_revenue_pct"),
]


def kpi_evidence_ordered(kpis: DataFrame) -> DataFrame:
    return _facts(kpis, KPI_FACTS, F.lit(COMPANY_ENTITY_ID), F.lit(COMPANY_ENTITY_NAME), "executive_kpis")


def kpi_evidence(kpis: DataFrame) -> DataFrame:
    """Nine company KPI facts per month."""
    return kpi_evidence_ordered(kpis).select(*EVIDENCE_COLUMNS)


def issue_evidence_ordered(priority: DataFrame) -> DataFrame:
    metric = F.col("metric")
    unit = (F.when(metric == "Forecast Variance", "currency").when(metric.contains("bps"), "basis_points")
            .when(metric.contains("Coverage"), "ratio").otherwise("percentage"))
    out = priority.filter(F.col("actual_value").isNotNull()).select(
        "period", "evidence_id", "metric", F.col("actual_value").alias("value"), unit.alias("unit"),
        F.concat(F.lit("issue_register."), F.col("issue_id")).alias("source"), "entity_id", "entity_name",
        F.col("priority_rank").alias("ord"))
    return out.withColumn("display_value", display_value("value", "unit")).select(*EVIDENCE_COLUMNS, "ord")


def issue_evidence(priority: DataFrame) -> DataFrame:
    """One fact per selected priority issue, in a unit chosen from its metric."""
    return issue_evidence_ordered(priority).select(*EVIDENCE_COLUMNS)


def spotlight_evidence_ordered(kpis: DataFrame, segments: DataFrame, bridge: DataFrame, opex: DataFrame,
                               scorecard: DataFrame, region: str = "West") -> DataFrame:
    periods = kpis.select("period", "year")
    worst = Window.partitionBy("year").orderBy(F.col("margin_change_bps").asc_nulls_last(), "customer_id")
    customer = (segments.withColumn("__rn", F.row_number().over(worst)).filter(F.col("__rn") == 1)
                .join(periods, "year"))
    cust = _facts(customer, [("CUSTOMER_MARGIN_CHANGE", "Customer Gross Margin Change (bps)", "basis_points",
                              "margin_change_bps"),
                             ("CUSTOMER_REVENUE", "Customer Revenue", "currency", "revenue")],
                  F.concat(F.lit("CUSTOMER_"), F.col("customer_id")), F.col("customer_name"), "customer_segments")
    reg = scorecard.filter(F.col("region") == region).join(periods.select("period"), "period")
    reg_f = _facts(reg, [("REGION_FORECAST_ACCURACY", F.concat(F.col("region"), F.lit(" Forecast Accuracy")),
                          "percentage", "forecast_accuracy_pct"),
                         ("REGION_PIPELINE_COVERAGE", F.concat(F.col("region"), F.lit(" Pipeline Coverage")),
                          "ratio", "pipeline_coverage")],
                   F.concat(F.lit("REGION_"), slug("region")), F.col("region"), "regional_scorecard")
    largest = Window.partitionBy("period").orderBy(F.abs(F.col("forecast_variance")).desc(), "department_name",
                                                   "account_name")
    overrun = (opex.filter(F.col("variance_classification") == "Structural Overrun")
               .withColumn("__rn", F.row_number().over(largest)).filter(F.col("__rn") == 1)
               .join(periods.select("period"), "period")
               .withColumn("__name", F.concat_ws(" / ", "department_name", "account_name")))
    opex_f = _facts(overrun, [("OPEX_OVERRUN", "Largest Structural OpEx Overrun", "currency", "forecast_variance"),
                              ("OPEX_PERSISTENCE", "Material Months in Trailing 6", "count",
                               "material_unfavorable_months_trailing_6")],
                    F.concat(slug(F.lit("Department / Account")), F.lit("_"), slug("__name")), F.col("__name"),
                    "opex_management")
    size = F.abs(F.col("mix_effect_bps")) + F.abs(F.col("margin_rate_effect_bps"))
    movers = Window.partitionBy("year").orderBy(size.desc_nulls_last(), "member_name")
    products = (bridge.filter(F.col("dimension_type") == "Product")
                .withColumn("__rn", F.row_number().over(movers)).filter(F.col("__rn") <= 2)
                .join(periods, "year"))
    frames = []
    for i in (1, 2):
        frames.append(_facts(products.filter(F.col("__rn") == i),
                             [(f"MARGIN_{i}_MIX_EFFECT", F.concat(F.col("member_name"), F.lit(" Mix Effect (bps)")),
                               "basis_points", "mix_effect_bps"),
                              (f"MARGIN_{i}_MARGIN_RATE_EFFECT",
                               F.concat(F.col("member_name"), F.lit(" Margin Rate Effect (bps)")),
                               "basis_points", "margin_rate_effect_bps")],
                             F.concat(F.lit("PRODUCT_"), F.regexp_replace(F.upper("member_name"), r"\s+", "_")),
                             F.col("member_name"),
                             "margin_bridge").withColumn("ord", F.col("ord") + 10 * i))
    out = (cust.unionByName(reg_f.withColumn("ord", F.col("ord") + 2))
           .unionByName(opex_f.withColumn("ord", F.col("ord") + 4)))
    for f in frames:
        out = out.unionByName(f)
    return out


def spotlight_evidence(kpis: DataFrame, segments: DataFrame, bridge: DataFrame, opex: DataFrame,
                       scorecard: DataFrame, region: str = "West") -> DataFrame:
    """Worst-margin customer, one region, the largest overrun and the two biggest product movers."""
    return spotlight_evidence_ordered(kpis, segments, bridge, opex, scorecard, region).select(*EVIDENCE_COLUMNS)


def scenario_evidence_ordered(kpis: DataFrame, scenarios: DataFrame) -> DataFrame:
    latest = kpis.agg(F.max("period").alias("period"))
    name = F.upper(F.col("scenario_name"))
    rows = scenarios.withColumn("__one", F.lit(1)).join(F.broadcast(latest.withColumn("__one", F.lit(1))), "__one")
    facts = [
        (F.concat(F.lit("SCENARIO_"), name, F.lit("_REVENUE")), F.concat(F.col("scenario_name"), F.lit(" Scenario Revenue")),
         "currency", "scenario_revenue"),
        (F.concat(F.lit("SCENARIO_"), name, F.lit("_MARGIN")),
         F.concat(F.col("scenario_name"), F.lit(" Scenario Gross Margin")), "percentage", "scenario_gross_margin_pct"),
        (F.concat(F.lit("SCENARIO_"), name, F.lit("_CONTRIBUTION")),
         F.concat(F.col("scenario_name"), F.lit(" Scenario Operating Contribution")), "currency",
         "scenario_operating_contribution"),
    ]
    return _facts(rows.filter(F.col("period").isNotNull()), facts, F.lit(COMPANY_ENTITY_ID),
                  F.lit(COMPANY_ENTITY_NAME), "scenario_analysis", base_order=F.col("display_order"))


def scenario_evidence(kpis: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Revenue, margin and contribution of each scenario, attached to the latest period."""
    return scenario_evidence_ordered(kpis, scenarios).select(*EVIDENCE_COLUMNS)


def entity_catalog(evidence: DataFrame, priority: DataFrame) -> DataFrame:
    """Distinct citable entities per period; a priority issue's own type and name win."""
    ev = evidence.select("period", "entity_id", F.lit(None).cast("string").alias("issue_id"),
                         F.lit(None).cast("string").alias("entity_type"), "entity_name")
    iss = priority.select("period", "entity_id", "issue_id", "entity_type", "entity_name")
    both = ev.unionByName(iss)
    is_issue = F.col("issue_id").isNotNull()
    grouped = both.groupBy("period", "entity_id").agg(
        F.min(F.when(is_issue, F.struct("issue_id", "entity_type", "entity_name"))).alias("__issue"),
        F.min(F.when(~is_issue, F.col("entity_name"))).alias("__name"))
    prefix = F.substring_index(F.col("entity_id"), "_", 1)
    derived = F.concat(F.upper(F.substring(prefix, 1, 1)), F.lower(F.substring(prefix, 2, 1 << 20)))
    return grouped.select(
        "period", "entity_id",
        F.coalesce(F.col("__issue.entity_type"), derived).alias("entity_type"),
        F.coalesce(F.col("__issue.entity_name"), F.col("__name")).alias("entity_name"))


def evidence_package(periods: DataFrame, kpi_ev: DataFrame, issue_ev: DataFrame, spot_ev: DataFrame,
                     scen_ev: DataFrame, priority: DataFrame, entities: DataFrame, gate: DataFrame) -> DataFrame:
    """One nested record per executive period: facts, ID lists, priority issues, entities and the gate."""
    fact = F.struct(*[F.col(c) for c in ["evidence_id", "metric", "value", "display_value", "unit", "source",
                                         "period", "entity_id", "entity_name"]])
    tagged = (kpi_ev.withColumn("__src", F.lit(0)).unionByName(issue_ev.withColumn("__src", F.lit(1)))
              .unionByName(spot_ev.withColumn("__src", F.lit(2))).unionByName(scen_ev.withColumn("__src", F.lit(3))))
    src = F.col("__src")

    def ids(k: int) -> Column:
        items = F.collect_list(F.when(src == k, F.struct(F.col("ord"), F.col("evidence_id"))))
        return F.transform(F.array_sort(items), lambda x: x["evidence_id"])

    ev = tagged.groupBy("period").agg(
        F.array_sort(F.collect_list(fact)).alias("evidence"),
        ids(0).alias("executive_ids"), ids(1).alias("issue_ids"), ids(2).alias("spotlight_ids"),
        ids(3).alias("scenario_ids"))
    pi = priority.groupBy("period").agg(F.transform(F.array_sort(F.collect_list(F.struct(
        "priority_rank", "issue_id", "issue_type", "severity", "minimum_priority", "priority_score", "entity_id",
        "evidence_id"))), lambda x: x.dropFields("priority_rank")).alias("priority_issues"))
    en = entities.groupBy("period").agg(
        F.array_sort(F.collect_list(F.struct("entity_id", "entity_type", "entity_name"))).alias("entities"))
    out = (periods.select("period").join(ev, "period", "left").join(pi, "period", "left")
           .join(en, "period", "left"))
    g = gate.select(F.col("quality_passed").alias("__qp"), F.col("failed_controls").alias("__fc"),
                    F.lit(1).alias("__one"))
    out = out.withColumn("__one", F.lit(1)).join(F.broadcast(g), "__one")

    def empty(col: str, struct_type: str) -> Column:
        return F.coalesce(F.col(col), F.expr(f"cast(array() as array<{struct_type}>)"))

    ev_type = ("struct<evidence_id:string,metric:string,value:double,display_value:string,unit:string,"
               "source:string,period:string,entity_id:string,entity_name:string>")
    pi_type = ("struct<issue_id:string,issue_type:string,severity:string,minimum_priority:string,"
               "priority_score:double,entity_id:string,evidence_id:string>")
    return out.select(
        "period", empty("evidence", ev_type).alias("evidence"),
        empty("executive_ids", "string").alias("executive_ids"), empty("issue_ids", "string").alias("issue_ids"),
        empty("spotlight_ids", "string").alias("spotlight_ids"), empty("scenario_ids", "string").alias("scenario_ids"),
        empty("priority_issues", pi_type).alias("priority_issues"),
        empty("entities", "struct<entity_id:string,entity_type:string,entity_name:string>").alias("entities"),
        F.col("__qp").alias("quality_passed"), F.col("__fc").alias("failed_controls"))


def write_latest_package(package: DataFrame, path: str) -> str:
    """Write the latest period's package as one JSON document and return its period.

    Refuses to write when there is no executive period.
    """
    latest = package.orderBy(F.col("period").desc()).limit(1)
    doc = latest.select("period", F.to_json(F.struct(*package.columns)).alias("json")).collect()
    if not doc:
        raise ValueError("no executive period: the evidence package is empty")
    latest.select(F.to_json(F.struct(*package.columns)).alias("value")).coalesce(1).write.mode("error").text(path)
    return doc[0]["period"]


# The evidence each topic of the published document lists, in this order.
TOPICS = {
    "customer_insights": ["CUSTOMER_MARGIN_CHANGE", "CUSTOMER_REVENUE"],
    "margin_insights": ["MARGIN_1_MIX_EFFECT", "MARGIN_1_MARGIN_RATE_EFFECT", "MARGIN_2_MIX_EFFECT",
                        "MARGIN_2_MARGIN_RATE_EFFECT"],
    "forecast_insights": ["FORECAST_ACCURACY", "REGION_FORECAST_ACCURACY"],
    "pipeline_insights": ["WEIGHTED_PIPELINE", "PIPELINE_COVERAGE", "REGION_PIPELINE_COVERAGE"],
    "opex_insights": ["OPEX_OVERRUN", "OPEX_PERSISTENCE"],
    "regional_insights": ["REGION_FORECAST_ACCURACY", "REGION_PIPELINE_COVERAGE"],
}
PACKAGE_VERSION = "3.0"
GENERATED_FROM = "verified_v2_analytics"


def evidence_document(package: DataFrame, scenarios: DataFrame, gate: DataFrame) -> DataFrame:
    """The latest month's package as one record, its evidence indexed by topic and scenario.

    A topic leaves out evidence that the package lacks; a scenario names it as NULL.
    """
    latest = package.orderBy(F.col("period").desc()).limit(1)
    # Scenarios are configuration, a handful of rows.
    named = scenarios.agg(F.transform(F.array_sort(F.collect_list(F.struct("display_order", "scenario_name"))),
                                      lambda s: s["scenario_name"]).alias("__scenarios"))
    doc = (latest.join(F.broadcast(named), F.lit(True), "left")
           .join(F.broadcast(gate.select("reconciliation_passed")), F.lit(True), "left"))
    held = F.transform("evidence", lambda e: e["evidence_id"])

    def present(ids: Column) -> Column:
        return F.filter(ids, lambda i: F.array_contains(held, i))

    def scenario(name: Column) -> Column:
        def cited(fact: str) -> Column:
            wanted = F.concat(F.lit("SCENARIO_"), F.upper(name), F.lit(f"_{fact}"))
            return F.when(F.array_contains(held, wanted), wanted)

        return F.struct(name.alias("scenario_name"), cited("REVENUE").alias("revenue_evidence_id"),
                        cited("MARGIN").alias("margin_evidence_id"),
                        cited("CONTRIBUTION").alias("contribution_evidence_id"))

    return doc.select(
        "period", F.lit(PACKAGE_VERSION).alias("package_version"), F.lit(GENERATED_FROM).alias("generated_from"),
        present(F.array(*[F.lit(i) for i, *_ in KPI_FACTS])).alias("executive_kpis"),
        *[present(F.array(*[F.lit(i) for i in ids])).alias(topic) for topic, ids in TOPICS.items()],
        F.transform("__scenarios", scenario).alias("scenario_summary"), "evidence", "priority_issues", "entities",
        "quality_passed", "reconciliation_passed", "failed_controls")


def publish_document(document: DataFrame, path: str) -> DataFrame:
    """Write the record as one JSON document under ``path`` and return what that holds.

    Fails when there is no record, as without an executive month."""
    document = materialize(document)
    if document.isEmpty():
        raise ValueError("no executive period: there is no evidence to publish")
    document.coalesce(1).write.mode("error").json(path)
    return document.sparkSession.read.schema(document.schema).json(path)


SUMMARY_COLUMNS = ["section", "item_rank", "item", "metric", "value", "display_value", "unit", "period"]


def management_summary(kpis: DataFrame, pnl: DataFrame, segments: DataFrame, scorecard: DataFrame,
                       opex: DataFrame, bridge: DataFrame, scenarios: DataFrame, register: DataFrame) -> DataFrame:
    """The figures of the management pack, one row per (section, item, metric)."""
    latest = kpis.agg(F.max("period").alias("__latest"), F.max("year").alias("__year"))
    one = F.lit(1)

    def with_latest(df: DataFrame) -> DataFrame:
        return df.withColumn("__one", one).join(F.broadcast(latest.withColumn("__one", one)), "__one")

    def rows(df: DataFrame, section: str, item: Column, facts: list[tuple[str, str, str]],
             rank: Column | None = None) -> DataFrame:
        items = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value"),
                                   F.lit(u).alias("unit")) for m, u, c in facts])
        return df.select(F.lit(section).alias("section"), (rank if rank is not None else F.lit(1)).alias("item_rank"),
                         item.alias("item"), F.col("period"), F.inline(items))

    k = with_latest(kpis).filter(F.col("period") == F.col("__latest"))
    kpi_rows = rows(k, "latest_kpis", F.lit(COMPANY_ENTITY_NAME), [(m, u, c) for _, m, u, c in KPI_FACTS])
    annual = pnl.groupBy("year").agg(F.sum("revenue").alias("revenue"), F.sum("gross_profit").alias("gross_profit"),
                                     F.sum("operating_expense").alias("operating_expense"),
                                     F.sum("operating_contribution").alias("operating_contribution"),
                                     F.max("period").alias("period"))
    annual = annual.withColumn("gross_margin_pct", F.when(F.col("revenue") != 0,
                                                          F.col("gross_profit").cast("double") / F.col("revenue").cast("double")))
    annual_rows = rows(annual, "annual_totals", F.col("year").cast("string"),
                       [("Revenue", "currency", "revenue"), ("Gross Margin", "percentage", "gross_margin_pct"),
                        ("Operating Expense", "currency", "operating_expense"),
                        ("Operating Contribution", "currency", "operating_contribution")])
    worst = Window.partitionBy("year").orderBy(F.col("margin_change_bps").asc_nulls_last(), "customer_id")
    cust = (with_latest(segments).filter(F.col("year") == F.col("__year"))
            .withColumn("__rn", F.row_number().over(worst)).filter(F.col("__rn") == 1)
            .withColumn("period", F.concat(F.col("year").cast("string"), F.lit("-12"))))
    cust_rows = rows(cust, "worst_customer", F.col("customer_name"),
                     [("Gross Margin Change (bps)", "basis_points", "margin_change_bps"),
                      ("Revenue", "currency", "revenue")])
    weakest_w = Window.partitionBy("period").orderBy(F.col("forecast_accuracy_pct").asc_nulls_last(), "region")
    region = (with_latest(scorecard).filter(F.col("period") == F.col("__latest"))
              .withColumn("__rn", F.row_number().over(weakest_w)).filter(F.col("__rn") == 1))
    region_rows = rows(region, "weakest_region", F.col("region"),
                       [("Forecast Accuracy", "percentage", "forecast_accuracy_pct"),
                        ("Pipeline Coverage", "ratio", "pipeline_coverage")])
    six_back = F.date_format(F.add_months(F.to_date(F.concat(F.col("__latest"), F.lit("-01"))), -6), "yyyy-MM")
    cov = with_latest(kpis).filter((F.col("period") == F.col("__latest")) | (F.col("period") == six_back))
    cov_rows = rows(cov, "coverage_trend", F.col("period"), [("Weighted Pipeline Coverage", "ratio", "pipeline_coverage")],
                    rank=F.when(F.col("period") == F.col("__latest"), 1).otherwise(2))
    largest = Window.partitionBy("period").orderBy(F.abs(F.col("forecast_variance")).desc(), "department_name",
                                                   "account_name")
    over = (with_latest(opex).filter((F.col("period") == F.col("__latest"))
                                     & (F.col("variance_classification") == "Structural Overrun"))
            .withColumn("__rn", F.row_number().over(largest)).filter(F.col("__rn") == 1))
    over_rows = rows(over, "largest_overrun", F.concat_ws(" / ", "department_name", "account_name"),
                     [("Forecast Variance", "currency", "forecast_variance"),
                      ("Material Months in Trailing 6", "count", "material_unfavorable_months_trailing_6")])
    gain = Window.partitionBy("year").orderBy(F.col("revenue_mix_change_pct").desc_nulls_last(), "member_name")
    movers = (with_latest(bridge).filter((F.col("year") == F.col("__year")) & (F.col("dimension_type") == "Product"))
              .withColumn("__rn", F.row_number().over(gain)).filter(F.col("__rn") <= 2)
              .withColumn("period", F.concat(F.col("year").cast("string"), F.lit("-12"))))
    mover_rows = rows(movers, "product_mix_gainers", F.col("member_name"),
                      [("Revenue Mix Change", "percentage", "revenue_mix_change_pct"),
                       ("Mix Effect (bps)", "basis_points", "mix_effect_bps"),
                       ("Margin Rate Effect (bps)", "basis_points", "margin_rate_effect_bps")], rank=F.col("__rn"))
    scen = with_latest(scenarios).withColumn("period", F.col("__latest"))
    scen_rows = rows(scen, "scenarios", F.col("scenario_name"),
                     [("Scenario Revenue", "currency", "scenario_revenue"),
                      ("Scenario Gross Margin", "percentage", "scenario_gross_margin_pct"),
                      ("Scenario Operating Contribution", "currency", "scenario_operating_contribution")],
                     rank=F.col("display_order"))
    high_first = Window.partitionBy("period").orderBy(F.when(F.col("severity") == "High", 0).otherwise(1), "issue_id")
    latest_issues = (with_latest(register).filter(F.col("period") == F.col("__latest"))
                     .withColumn("__rn", F.row_number().over(high_first)))
    issue_rows = latest_issues.select(F.lit("latest_issues").alias("section"), F.col("__rn").alias("item_rank"),
                                      F.col("issue_id").alias("item"), "period", "metric",
                                      F.col("actual_value").alias("value"),
                                      F.when(F.col("metric") == "Forecast Variance", "currency")
                                      .when(F.col("metric").contains("bps"), "basis_points")
                                      .when(F.col("metric").contains("Coverage"), "ratio")
                                      .otherwise("percentage").alias("unit"))
    out = kpi_rows
    for f in [annual_rows, cust_rows, region_rows, cov_rows, over_rows, mover_rows, scen_rows, issue_rows]:
        out = out.unionByName(f)
    out = out.filter(F.col("value").isNotNull())
    return out.select("section", F.col("item_rank").cast("int").alias("item_rank"), "item", "metric", "value",
                      display_value("value", "unit").alias("display_value"), "unit", "period")
