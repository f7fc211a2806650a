"""Executive marts: scorecard, customer segments, concentration, margin bridge,
forecast accuracy, pipeline stages, OpEx monitoring, regions and scenarios.

Lags and rolling frames count rows in period order, not calendar months.
Windows over monthly company tables have one row per month; windows over
customers, regions or cost centres are partitioned by that entity.  Ranks
across all customers of a year use the range-partitioned helpers, and
per-period top-N lists use a rank filter, which Spark limits before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numeric import accuracy, bps_change, dbl, div, growth
from ledgerline.functions.ordinal import with_dense_rank
from ledgerline.operators.config import Thresholds


def _by_period() -> Window:
    """Whole-table window over a monthly table, which holds one row per month."""
    return Window.orderBy("period")


def _lag12(col: str) -> F.Column:
    return F.lag(col, 12).over(_by_period())


def executive_kpis(pnl: DataFrame, fm: DataFrame, cpm: DataFrame, coverage: DataFrame) -> DataFrame:
    """Monthly scorecard.  Months missing from the customer or pipeline marts are
    dropped before the year-over-year lags are taken."""
    rev = F.col("account_category") == "Revenue"
    plan_totals = fm.groupBy("period").agg(
        F.sum("budget_amount").alias("__budget"), F.sum("forecast_amount").alias("__forecast"),
        F.sum(F.when(rev, F.col("forecast_amount")).otherwise(F.lit(0))).alias("__fc_rev"))
    rank = Window.partitionBy("period").orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_id"))
    top10 = (cpm.select("period", "revenue", F.row_number().over(rank).alias("__rn"))
             .filter(F.col("__rn") <= 10)
             .groupBy("period").agg(F.sum("revenue").alias("__top10")))
    customers = cpm.groupBy("period").agg(F.count(F.lit(1)).alias("customer_count"),
                                          F.sum("revenue").alias("__cust_rev"))
    pipeline = coverage.groupBy("period").agg(F.sum("gross_pipeline").alias("pipeline_amount"),
                                              F.sum("weighted_pipeline").alias("weighted_pipeline"))
    base = (pnl.join(plan_totals, "period").join(customers, "period").join(pipeline, "period")
            .join(top10, "period", "left"))
    base = (base.withColumn("__prior_rev", _lag12("revenue"))
            .withColumn("__prior_margin", _lag12("gross_margin_pct")))
    contribution = F.col("operating_contribution")
    return base.select(
        "period", "year", "revenue",
        growth("revenue", "__prior_rev").alias("revenue_yoy_pct"),
        (contribution - F.col("__budget")).alias("budget_variance"),
        div(contribution - F.col("__budget"), F.abs("__budget")).alias("budget_variance_pct"),
        (contribution - F.col("__forecast")).alias("forecast_variance"),
        div(contribution - F.col("__forecast"), F.abs("__forecast")).alias("forecast_variance_pct"),
        "cogs", "gross_profit", "gross_margin_pct",
        bps_change("gross_margin_pct", "__prior_margin").alias("gross_margin_yoy_bps"),
        "operating_expense", "operating_contribution",
        div(contribution, "revenue").alias("operating_contribution_margin_pct"),
        F.col("customer_count").cast("long").alias("customer_count"),
        div(F.coalesce(F.col("__top10"), F.lit(0)), "__cust_rev").alias("top_10_customer_revenue_pct"),
        accuracy("revenue", "__fc_rev", zero_forecast_is_null=True).alias("forecast_accuracy_pct"),
        F.col("pipeline_amount").cast("decimal(38,2)").alias("pipeline_amount"),
        F.col("weighted_pipeline").cast("decimal(38,6)").alias("weighted_pipeline"),
        div("weighted_pipeline", "__fc_rev").alias("pipeline_coverage"),
    )


def customer_years(cpm: DataFrame) -> DataFrame:
    """Customer profitability summed to (year, customer)."""
    return cpm.groupBy("year", "customer_id", "customer_name", "segment", "region").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("cogs").cast("decimal(38,2)").alias("cogs"),
        F.sum("gross_profit").cast("decimal(38,2)").alias("gross_profit"),
        F.sum("support_tickets").alias("support_tickets"),
        F.sum("implementation_hours").alias("implementation_hours"),
        F.sum("active_users").alias("active_users"),
    ).withColumn("gross_margin_pct", div("gross_profit", "revenue"))


def customer_segments(years: DataFrame, cfg: Thresholds) -> DataFrame:
    """Annual customer profitability (``customer_years``) with ranks, growth, margin trend and segment."""
    prior = Window.partitionBy("customer_id").orderBy("year")
    years = (years.withColumn("prior_year_revenue", F.lag("revenue").over(prior))
             .withColumn("prior_year_gross_profit", F.lag("gross_profit").over(prior))
             .withColumn("prior_year_gross_margin_pct", F.lag("gross_margin_pct").over(prior)))
    totals = years.groupBy("year").agg(F.sum("revenue").alias("__year_rev"),
                                       F.sum("gross_profit").alias("__year_gp"),
                                       F.count(F.lit(1)).alias("customer_count"))
    years = years.join(F.broadcast(totals), "year")
    years = with_dense_rank(years, ["year"], "revenue", "revenue_rank")
    years = with_dense_rank(years, ["year"], "gross_profit", "gross_profit_rank")
    change = bps_change("gross_margin_pct", "prior_year_gross_margin_pct")
    years = (years.withColumn("revenue_concentration_pct", div("revenue", "__year_rev"))
             .withColumn("company_gross_margin_pct", div("__year_gp", "__year_rev"))
             .withColumn("revenue_growth_pct", growth("revenue", "prior_year_revenue"))
             .withColumn("gross_profit_growth_pct", growth("gross_profit", "prior_year_gross_profit"))
             .withColumn("margin_change_bps", change))
    bps = F.col("margin_change_bps")
    trend = F.when(bps > 100, "Improving").when(bps < -100, "Deteriorating").otherwise("Stable")
    large = F.col("revenue_rank") <= F.greatest(F.lit(10), F.ceil(F.col("customer_count") / 4))
    margin, company = F.col("gross_margin_pct"), F.col("company_gross_margin_pct")
    segment = (F.when(large & (margin >= company), "High Revenue / High Margin")
               .when(large & (bps <= -cfg.customer_margin_deterioration_bps), "High Revenue / Deteriorating Margin")
               .when((F.col("gross_profit_growth_pct") > 0) & (bps > 100), "Improving Profitability")
               .when((F.col("revenue_growth_pct") < cfg.customer_low_growth_pct) & (margin < company),
                     "Low Growth / Low Margin")
               .otherwise("Core / Monitor"))
    return years.select(
        "year", "customer_id", "customer_name", "segment", "region", "revenue", "cogs", "gross_profit",
        "gross_margin_pct", "support_tickets", "implementation_hours", "prior_year_revenue",
        "prior_year_gross_profit", "prior_year_gross_margin_pct", "revenue_concentration_pct",
        F.col("revenue_rank").cast("long").alias("revenue_rank"),
        F.col("gross_profit_rank").cast("long").alias("gross_profit_rank"),
        F.col("customer_count").cast("long").alias("customer_count"),
        "company_gross_margin_pct", "revenue_growth_pct", "gross_profit_growth_pct", "margin_change_bps",
        trend.alias("profitability_trend"), segment.alias("profitability_segment"),
    )


def customer_concentration(cpm: DataFrame) -> DataFrame:
    """Top-1, top-5 and top-10 revenue shares and HHI per month.

    Top-N revenue is summed in decimal and divided once, so shares never pass 1
    by rounding.
    """
    totals = cpm.groupBy("period").agg(F.sum("revenue").alias("__total"),
                                       F.count(F.lit(1)).alias("customer_count"))
    rank = Window.partitionBy("period").orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_id"))
    top = (cpm.select("period", "revenue", F.row_number().over(rank).alias("__rn"))
           .filter(F.col("__rn") <= 10)
           .groupBy("period").agg(
               F.sum(F.when(F.col("__rn") == 1, F.col("revenue"))).alias("__t1"),
               F.sum(F.when(F.col("__rn") <= 5, F.col("revenue"))).alias("__t5"),
               F.sum("revenue").alias("__t10")))
    shares = (cpm.select("period", "revenue").join(F.broadcast(totals.select("period", "__total")), "period")
              .groupBy("period").agg(F.sum(F.pow(div("revenue", "__total"), 2)).alias("__ss")))
    out = totals.join(top, "period", "left").join(shares, "period", "left")
    out = out.select(
        "period",
        div("__t1", "__total").alias("top_1_revenue_pct"),
        div("__t5", "__total").alias("top_5_revenue_pct"),
        div("__t10", "__total").alias("top_10_revenue_pct"),
        (F.col("__ss") * 10000.0).alias("hhi"),
        F.col("customer_count").cast("long").alias("customer_count"),
    )
    return (out.withColumn("top_10_yoy_change", F.col("top_10_revenue_pct") - _lag12("top_10_revenue_pct"))
            .withColumn("hhi_yoy_change", F.col("hhi") - _lag12("hhi")))


def margin_bridge(actuals: DataFrame, products: DataFrame, cpm: DataFrame) -> DataFrame:
    """Annual margin bridge by product, region and customer segment: mix and rate effects in bps."""
    cat = F.col("account_category")
    amt = F.col("amount")
    product = (actuals.filter(F.col("product_key").isNotNull())
               .join(products.select("product_key", "product_name"), "product_key")
               .groupBy(F.substring("period", 1, 4).cast("int").alias("year"),
                        F.col("product_name").alias("member_name"))
               .agg(F.sum(F.when(cat == "Revenue", amt).otherwise(F.lit(0))).alias("revenue"),
                    F.sum(F.when(cat.isin("Revenue", "COGS"), amt).otherwise(F.lit(0))).alias("gross_profit"))
               .withColumn("dimension_type", F.lit("Product")))
    region = (cpm.groupBy("year", F.col("region").alias("member_name"))
              .agg(F.sum("revenue").alias("revenue"), F.sum("gross_profit").alias("gross_profit"))
              .withColumn("dimension_type", F.lit("Region")))
    segment = (cpm.groupBy("year", F.col("segment").alias("member_name"))
               .agg(F.sum("revenue").alias("revenue"), F.sum("gross_profit").alias("gross_profit"))
               .withColumn("dimension_type", F.lit("Customer Segment")))
    cols = ["year", "dimension_type", "member_name", "revenue", "gross_profit"]
    members = (product.select(*cols).unionByName(region.select(*cols)).unionByName(segment.select(*cols))
               .withColumn("revenue", F.col("revenue").cast("decimal(38,2)"))
               .withColumn("gross_profit", F.col("gross_profit").cast("decimal(38,2)")))
    # One row per member and year.  Joining their totals instead would add up the ledger a second time.
    together = Window.partitionBy("year", "dimension_type")
    members = (members.withColumn("__total", F.sum("revenue").over(together))
               .withColumn("gross_margin_pct", div("gross_profit", "revenue"))
               .withColumn("revenue_mix_pct", div("revenue", "__total")))
    prior = Window.partitionBy("dimension_type", "member_name").orderBy("year")
    members = (members.withColumn("prior_year_gross_margin_pct", F.lag("gross_margin_pct").over(prior))
               .withColumn("prior_year_revenue_mix_pct", F.lag("revenue_mix_pct").over(prior)))
    dmix = F.col("revenue_mix_pct") - F.col("prior_year_revenue_mix_pct")
    dmargin = F.col("gross_margin_pct") - F.col("prior_year_gross_margin_pct")
    return members.select(
        "year", "dimension_type", "member_name", "revenue", "gross_profit", "gross_margin_pct",
        "revenue_mix_pct", "prior_year_gross_margin_pct", "prior_year_revenue_mix_pct",
        (dmargin * 10000.0).alias("gross_margin_change_bps"),
        dmix.alias("revenue_mix_change_pct"),
        (dmix * F.col("prior_year_gross_margin_pct") * 10000.0).alias("mix_effect_bps"),
        (F.col("revenue_mix_pct") * dmargin * 10000.0).alias("margin_rate_effect_bps"),
    )


def forecast_accuracy(fm: DataFrame, regional: DataFrame, opex: DataFrame) -> DataFrame:
    """Forecast error, bias and accuracy for the company, each region and each cost centre."""
    company = (fm.groupBy("period").agg(F.sum("actual_amount").alias("actual_amount"),
                                        F.sum("forecast_amount").alias("forecast_amount"))
               .select("period", F.lit("Company").alias("entity_type"), F.lit("Company Total").alias("entity_name"),
                       "actual_amount", "forecast_amount"))
    region = regional.select("period", F.lit("Region").alias("entity_type"), F.col("region").alias("entity_name"),
                             F.col("actual_revenue").alias("actual_amount"),
                             F.col("forecast_revenue").alias("forecast_amount"))
    centre = opex.select("period", F.lit("Department / Account").alias("entity_type"),
                         F.concat_ws(" / ", "department_name", "account_name").alias("entity_name"),
                         "actual_amount", "forecast_amount")
    cols = ["period", "entity_type", "entity_name", "actual_amount", "forecast_amount"]
    rows = (company.select(*cols).unionByName(region.select(*cols)).unionByName(centre.select(*cols))
            .withColumn("actual_amount", F.col("actual_amount").cast("decimal(38,2)"))
            .withColumn("forecast_amount", F.col("forecast_amount").cast("decimal(38,2)")))
    err = (F.col("actual_amount") - F.col("forecast_amount")).cast("decimal(38,2)")
    rows = (rows.withColumn("forecast_error", err)
            .withColumn("absolute_forecast_error", F.abs(err))
            .withColumn("absolute_forecast_error_pct", div(F.abs(err), F.abs("forecast_amount")))
            .withColumn("bias_pct", div(err, F.abs("forecast_amount")))
            .withColumn("forecast_accuracy_pct",
                        F.coalesce(F.greatest(F.lit(0.0), 1.0 - F.col("absolute_forecast_error_pct")), F.lit(0.0))))
    by_entity = Window.partitionBy("entity_type", "entity_name").orderBy("period")
    w3, w6 = by_entity.rowsBetween(-2, 0), by_entity.rowsBetween(-5, 0)
    return (rows.withColumn("mape_3m", F.avg("absolute_forecast_error_pct").over(w3))
            .withColumn("mape_6m", F.avg("absolute_forecast_error_pct").over(w6))
            .withColumn("rolling_3m_accuracy_pct", F.avg("forecast_accuracy_pct").over(w3))
            .withColumn("rolling_6m_accuracy_pct", F.avg("forecast_accuracy_pct").over(w6)))


def opportunity_stage_analysis(opportunities: DataFrame, dates: DataFrame, regional: DataFrame) -> DataFrame:
    """Pipeline by close month, region and stage with stage mix, coverage and growth."""
    closing = dates.select(F.col("date_key").alias("expected_close_date_key"), "period")
    stages = (opportunities.join(closing, "expected_close_date_key")
              .groupBy("period", "region", "stage")
              .agg(F.sum("pipeline_amount").alias("gross_pipeline"),
                   F.sum(F.col("pipeline_amount") * F.col("probability")).alias("weighted_pipeline")))
    stages = stages.join(regional.select("period", "region", F.col("forecast_revenue").alias("revenue_requirement")),
                         ["period", "region"])
    regional_w = Window.partitionBy("period", "region")
    stages = (stages.withColumn("regional_gross_pipeline", F.sum("gross_pipeline").over(regional_w))
              .withColumn("regional_weighted_pipeline", F.sum("weighted_pipeline").over(regional_w)))
    prev = Window.partitionBy("region", "stage").orderBy("period")
    return stages.select(
        "period", "region", "stage", "gross_pipeline", "weighted_pipeline",
        F.col("regional_gross_pipeline").cast("decimal(38,2)").alias("regional_gross_pipeline"),
        F.col("regional_weighted_pipeline").cast("decimal(38,6)").alias("regional_weighted_pipeline"),
        div("gross_pipeline", "regional_gross_pipeline").alias("stage_mix_pct"),
        "revenue_requirement",
        div("regional_weighted_pipeline", "revenue_requirement").alias("weighted_pipeline_coverage"),
        growth("gross_pipeline", F.lag("gross_pipeline").over(prev)).alias("gross_pipeline_growth_pct"),
        growth("weighted_pipeline", F.lag("weighted_pipeline").over(prev)).alias("weighted_pipeline_growth_pct"),
    )


def opex_management(opex: DataFrame, cfg: Thresholds) -> DataFrame:
    """Material overspends per cost centre and month, classified by persistence."""
    fv = F.col("forecast_variance")
    flag = F.when((fv < 0) & ((F.abs(fv) >= cfg.opex_variance_material_amount)
                              | (F.abs(F.col("forecast_variance_pct")) >= cfg.opex_variance_material_pct)),
                  1).otherwise(0).cast("int")
    centre = Window.partitionBy("department_name", "account_name").orderBy("period")
    ytd = (Window.partitionBy("department_name", "account_name", F.substring("period", 1, 4))
           .orderBy("period").rowsBetween(Window.unboundedPreceding, 0))
    out = (opex.withColumn("budget_variance", F.col("actual_amount") - F.col("budget_amount"))
           .withColumn("budget_variance_pct", div("budget_variance", F.abs("budget_amount")))
           .withColumn("material_unfavorable_flag", flag)
           .withColumn("rolling_3m_forecast_variance",
                       F.sum(fv).over(centre.rowsBetween(-2, 0)).cast("decimal(38,2)"))
           .withColumn("ytd_forecast_variance", F.sum(fv).over(ytd).cast("decimal(38,2)"))
           .withColumn("material_unfavorable_months_trailing_6",
                       F.sum("material_unfavorable_flag").over(centre.rowsBetween(-5, 0)).cast("long")))
    flagged = F.col("material_unfavorable_flag") == 1
    cls = (F.when(flagged & (F.col("material_unfavorable_months_trailing_6") >= cfg.opex_persistence_months),
                  "Structural Overrun")
           .when(flagged, "Potential Timing Issue").otherwise("Within Tolerance"))
    return out.withColumn("variance_classification", cls)


def regional_scorecard(cpm: DataFrame, regional: DataFrame, coverage: DataFrame) -> DataFrame:
    """Monthly regional scorecard with year-over-year change and ranks."""
    base = cpm.groupBy("period", "region").agg(
        F.sum("revenue").alias("revenue"), F.sum("cogs").alias("cogs"),
        F.sum("gross_profit").alias("gross_profit"),
        F.countDistinct("customer_id").alias("customer_count"),
        F.max("revenue").alias("__largest"))
    base = (base.join(regional.select("period", "region", "forecast_revenue"), ["period", "region"])
            .join(coverage.select("period", "region", "gross_pipeline", "weighted_pipeline"), ["period", "region"]))
    base = (base.withColumn("revenue", F.col("revenue").cast("decimal(38,2)"))
            .withColumn("cogs", F.col("cogs").cast("decimal(38,2)"))
            .withColumn("gross_profit", F.col("gross_profit").cast("decimal(38,2)"))
            .withColumn("gross_margin_pct", div("gross_profit", "revenue"))
            .withColumn("forecast_accuracy_pct", accuracy("revenue", "forecast_revenue", zero_forecast_is_null=False)))
    by_region = Window.partitionBy("region").orderBy("period")
    in_period = Window.partitionBy("period")
    return base.select(
        "period", "region", "revenue", "cogs", "gross_profit", "gross_margin_pct",
        F.col("customer_count").cast("long").alias("customer_count"), "forecast_revenue", "forecast_accuracy_pct",
        "gross_pipeline", "weighted_pipeline",
        div("weighted_pipeline", "forecast_revenue").alias("pipeline_coverage"),
        div("__largest", "revenue").alias("top_1_customer_revenue_pct"),
        growth("revenue", F.lag("revenue", 12).over(by_region)).alias("revenue_yoy_pct"),
        bps_change("gross_margin_pct", F.lag("gross_margin_pct", 12).over(by_region)).alias("gross_margin_yoy_bps"),
        F.dense_rank().over(in_period.orderBy(F.col("revenue").desc())).cast("long").alias("revenue_rank"),
        F.dense_rank().over(in_period.orderBy(F.col("forecast_accuracy_pct").desc()))
        .cast("long").alias("forecast_accuracy_rank"),
    )


def scenario_analysis(pnl: DataFrame, scenarios: DataFrame, baseline_year: int | None = None) -> DataFrame:
    """Project revenue, margin, OpEx and contribution for each scenario from one year's totals.

    The baseline defaults to the latest year in the P&L even when it is partial.
    """
    if baseline_year is None:
        year_filter = pnl.agg(F.max("year").alias("baseline_year"))
        chosen = pnl.join(F.broadcast(year_filter), pnl["year"] == year_filter["baseline_year"])
    else:
        chosen = pnl.filter(F.col("year") == baseline_year).withColumn("baseline_year", F.lit(baseline_year))
    baseline = chosen.groupBy("baseline_year").agg(
        F.sum("revenue").alias("baseline_revenue"), F.sum("gross_profit").alias("baseline_gross_profit"),
        F.sum("operating_expense").alias("baseline_operating_expense"),
        F.sum("operating_contribution").alias("baseline_operating_contribution"),
    ).withColumn("baseline_gross_margin_pct", div("baseline_gross_profit", "baseline_revenue"))
    # The baseline is a single row; it is attached to every scenario on a constant key.
    joined = (scenarios.withColumn("__one", F.lit(1))
              .join(F.broadcast(baseline.withColumn("__one", F.lit(1))), "__one"))
    rev = dbl("baseline_revenue") * (1.0 + F.col("revenue_growth_pct"))
    margin = F.col("baseline_gross_margin_pct") + F.col("gross_margin_change_bps") / 10000.0
    opex = dbl("baseline_operating_expense") * (1.0 + F.col("opex_growth_pct"))
    return joined.select(
        F.col("scenario").alias("scenario_name"), "display_order",
        F.col("baseline_year").cast("int").alias("baseline_year"),
        F.col("baseline_revenue").cast("decimal(38,2)").alias("baseline_revenue"),
        F.col("baseline_gross_profit").cast("decimal(38,2)").alias("baseline_gross_profit"),
        "baseline_gross_margin_pct",
        F.col("baseline_operating_expense").cast("decimal(38,2)").alias("baseline_operating_expense"),
        F.col("baseline_operating_contribution").cast("decimal(38,2)").alias("baseline_operating_contribution"),
        F.col("revenue_growth_pct").alias("revenue_growth_adjustment"),
        F.col("gross_margin_change_bps").alias("gross_margin_adjustment_bps"),
        F.col("opex_growth_pct").alias("opex_growth_adjustment"),
        rev.alias("scenario_revenue"), margin.alias("scenario_gross_margin_pct"),
        opex.alias("scenario_operating_expense"), (rev * margin).alias("scenario_gross_profit"),
        (rev * margin + opex).alias("scenario_operating_contribution"),
    )
