"""The fourteen standard analyses over the marts.

Each returns its rows in the order it states; the sort is the last step so
that Spark range-partitions it across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numeric import dbl, div, growth
from ledgerline.functions.ordinal import with_dense_rank, with_running_sum


def _by_period() -> Window:
    """Whole-table window over a monthly table, which holds one row per month."""
    return Window.orderBy("period")


def pnl_trend(pnl: DataFrame, start_period: str | None = None) -> DataFrame:
    """Monthly P&L with a three-row revenue average and year-over-year change.

    The windows run over every month; the start filter applies afterwards, so
    the first returned months still see twelve months back.
    """
    out = (pnl.withColumn("revenue_3m_average", F.avg(dbl("revenue")).over(_by_period().rowsBetween(-2, 0)))
           .withColumn("prior_year_revenue", F.lag("revenue", 12).over(_by_period()))
           .withColumn("prior_year_gross_margin_pct", F.lag("gross_margin_pct", 12).over(_by_period())))
    out = (out.withColumn("revenue_yoy_change", (F.col("revenue") - F.col("prior_year_revenue")).cast("decimal(38,2)"))
           .withColumn("revenue_yoy_pct", growth("revenue", "prior_year_revenue"))
           .withColumn("gross_margin_yoy_change", F.col("gross_margin_pct") - F.col("prior_year_gross_margin_pct")))
    if start_period is None:
        first = F.min("period").over(Window.partitionBy())
        start = F.date_format(F.add_months(F.to_date(F.concat(first, F.lit("-01"))), 12), "yyyy-MM")
    else:
        start = F.lit(start_period)
    out = out.withColumn("__start", start).filter(F.col("period") >= F.col("__start"))
    return out.select("period", "year", "revenue", "cogs", "gross_profit", "gross_margin_pct", "operating_expense",
                      "operating_contribution", "revenue_3m_average", "prior_year_revenue",
                      "prior_year_gross_margin_pct", "revenue_yoy_change", "revenue_yoy_pct",
                      "gross_margin_yoy_change").orderBy("period")


def _actual_vs_plan(fm: DataFrame, plan_col: str) -> DataFrame:
    a, p = F.col("actual_amount"), F.col(plan_col)
    out = fm.groupBy("period", "financial_statement_line").agg(
        F.sum(a).alias("actual_amount"), F.sum(p).alias(plan_col),
        F.sum(a - p).cast("decimal(38,2)").alias("variance_amount"),
        F.sum(F.abs(p)).alias("__abs_plan"), F.min("display_order").alias("__order"))
    return (out.withColumn("variance_pct", div("variance_amount", "__abs_plan"))
            .orderBy("period", "__order", "financial_statement_line")
            .select("period", "financial_statement_line", "actual_amount", plan_col, "variance_amount",
                    "variance_pct"))


def actual_vs_forecast(fm: DataFrame) -> DataFrame:
    """Actual against forecast per month and statement line."""
    return _actual_vs_plan(fm, "forecast_amount")


def actual_vs_budget(fm: DataFrame) -> DataFrame:
    """Actual against budget per month and statement line."""
    return _actual_vs_plan(fm, "budget_amount")


def customer_revenue_growth(years: DataFrame) -> DataFrame:
    """Annual customer revenue (``customer_years``) against the customer's previous year on record."""
    prior = Window.partitionBy("customer_id").orderBy("year")
    out = (years.withColumn("prior_year_revenue", F.lag("revenue").over(prior))
           .withColumn("revenue_growth", (F.col("revenue") - F.col("prior_year_revenue")).cast("decimal(38,2)"))
           .withColumn("revenue_growth_pct", growth("revenue", "prior_year_revenue")))
    return (out.orderBy("year", F.col("revenue_growth").desc_nulls_last(), "customer_id")
            .select("year", "customer_id", "customer_name", "segment", "region", "revenue", "prior_year_revenue",
                    "revenue_growth", "revenue_growth_pct"))


def customer_profit_ranking(years: DataFrame) -> DataFrame:
    """Annual customer profitability (``customer_years``) with a dense gross-profit rank in the year."""
    years = with_dense_rank(years, ["year"], "gross_profit", "gross_profit_rank")
    return (years.orderBy("year", "gross_profit_rank", "customer_id")
            .select("year", "customer_id", "customer_name", "segment", "region", "revenue", "cogs", "gross_profit",
                    "gross_margin_pct", "support_tickets", "implementation_hours",
                    F.col("gross_profit_rank").cast("long").alias("gross_profit_rank")))


def customer_margin_trend(cpm: DataFrame) -> DataFrame:
    """Customer margin with a three-row average and the change on twelve rows earlier."""
    by_customer = Window.partitionBy("customer_id").orderBy("period")
    return cpm.select(
        "period", "customer_id", "customer_name", "revenue", "gross_profit", "gross_margin_pct",
        F.avg("gross_margin_pct").over(by_customer.rowsBetween(-2, 0)).alias("gross_margin_3m_average"),
        (F.col("gross_margin_pct") - F.lag("gross_margin_pct", 12).over(by_customer)).alias("gross_margin_yoy_change"),
    ).orderBy("customer_id", "period")


def product_revenue_mix(actuals: DataFrame, products: DataFrame) -> DataFrame:
    """Annual revenue per product, its share of the year and change on the year before."""
    rev = (actuals.filter((F.col("account_category") == "Revenue") & F.col("product_key").isNotNull())
           .join(products.select("product_key", "product_name", "revenue_stream"), "product_key")
           .groupBy(F.substring("period", 1, 4).cast("int").alias("year"), "product_name", "revenue_stream")
           .agg(F.sum("amount").alias("revenue")))
    totals = rev.groupBy("year").agg(F.sum("revenue").alias("__total"))
    prior = Window.partitionBy("product_name").orderBy("year")
    out = (rev.join(F.broadcast(totals), "year")
           .withColumn("revenue_mix_pct", div("revenue", "__total"))
           .withColumn("revenue_yoy_change", F.col("revenue") - F.lag("revenue").over(prior)))
    return (out.orderBy("year", F.col("revenue").desc(), "product_name")
            .select("year", "product_name", "revenue_stream", "revenue", "revenue_mix_pct", "revenue_yoy_change"))


def regional_trend(regional: DataFrame) -> DataFrame:
    """Regional revenue with its share of the month and a three-row rolling sum."""
    in_period = Window.partitionBy("period")
    by_region = Window.partitionBy("region").orderBy("period").rowsBetween(-2, 0)
    return (regional.withColumn("revenue_share", div("actual_revenue", F.sum("actual_revenue").over(in_period)))
            .withColumn("rolling_3m_revenue", F.sum("actual_revenue").over(by_region).cast("decimal(38,2)"))
            .orderBy("period", "region"))


def forecast_error_trend(regional: DataFrame) -> DataFrame:
    """Regional forecast error with a three-row average and the change on three rows earlier."""
    by_region = Window.partitionBy("region").orderBy("period")
    err = F.col("absolute_forecast_error_pct")
    return regional.select(
        "period", "region", "actual_revenue", "forecast_revenue", "absolute_forecast_error_pct",
        F.avg(err).over(by_region.rowsBetween(-2, 0)).alias("rolling_3m_error_pct"),
        (err - F.lag(err, 3).over(by_region)).alias("error_change_vs_3m_prior"),
    ).orderBy("region", "period")


def coverage_trend(coverage: DataFrame) -> DataFrame:
    """Company pipeline coverage of actual revenue with a three-row average."""
    out = coverage.groupBy("period").agg(F.sum("gross_pipeline").cast("decimal(38,2)").alias("gross_pipeline"),
                                         F.sum("weighted_pipeline").cast("decimal(38,6)").alias("weighted_pipeline"),
                                         F.sum("actual_revenue").cast("decimal(38,2)").alias("actual_revenue"))
    out = out.withColumn("weighted_pipeline_coverage", div("weighted_pipeline", "actual_revenue"))
    cov = F.col("weighted_pipeline_coverage")
    return (out.withColumn("rolling_3m_coverage", F.avg(cov).over(_by_period().rowsBetween(-2, 0)))
            .withColumn("change_vs_3m_prior", cov - F.lag(cov, 3).over(_by_period()))
            .orderBy("period"))


def opex_variance_ranking(opex: DataFrame) -> DataFrame:
    """Cost-centre variance with a three-row rolling sum and a dense unfavourable rank per month."""
    centre = Window.partitionBy("department_name", "account_name").orderBy("period").rowsBetween(-2, 0)
    rank = Window.partitionBy("period").orderBy(F.col("forecast_variance").asc())
    return opex.select(
        "period", "department_name", "account_name", "actual_amount", "forecast_amount", "forecast_variance",
        "forecast_variance_pct",
        F.sum("forecast_variance").over(centre).cast("decimal(38,2)").alias("rolling_3m_variance"),
        F.dense_rank().over(rank).cast("long").alias("unfavorable_variance_rank"),
    ).orderBy("period", "unfavorable_variance_rank", "department_name", "account_name")


def customer_pareto(years: DataFrame) -> DataFrame:
    """Annual revenue rank, share and cumulative share per customer (``customer_years``).

    The running total is summed in decimal and divided once by the year total.
    """
    years = years.select("year", "customer_id", "customer_name", "revenue")
    totals = years.groupBy("year").agg(F.sum("revenue").alias("__total"))
    years = with_dense_rank(years, ["year"], "revenue", "revenue_rank")
    years = with_running_sum(years, ["year"], "revenue", ["customer_id"], "__running")
    out = years.join(F.broadcast(totals), "year")
    return (out.select("year", "customer_id", "customer_name", "revenue",
                       F.col("revenue_rank").cast("long").alias("revenue_rank"),
                       div("revenue", "__total").alias("revenue_share"),
                       div("__running", "__total").alias("cumulative_revenue_share"))
            .orderBy("year", "revenue_rank", "customer_id"))


def profitability_movers(years: DataFrame, pnl: DataFrame, year: int | None = None) -> DataFrame:
    """Customers present in a year and the calendar year before, ranked by profit change.

    The default year is the latest with twelve months in the P&L.
    """
    if year is None:
        chosen = (pnl.groupBy("year").agg(F.count(F.lit(1)).alias("__months"))
                  .filter(F.col("__months") == 12).agg(F.max("year").alias("__year")))
    else:
        chosen = pnl.sparkSession.range(1).select(F.lit(year).alias("__year"))
    years = years.select("year", "customer_id", "customer_name", "revenue", "gross_profit", "gross_margin_pct")
    cur = (years.join(F.broadcast(chosen), years["year"] == chosen["__year"])
           .select("customer_id", "customer_name", F.col("gross_profit").alias("current_year_gross_profit"),
                   F.col("gross_margin_pct").alias("current_year_margin_pct")))
    prev = (years.join(F.broadcast(chosen), years["year"] == chosen["__year"] - 1)
            .select("customer_id", F.col("gross_profit").alias("prior_year_gross_profit"),
                    F.col("gross_margin_pct").alias("prior_year_margin_pct")))
    both = cur.join(prev, "customer_id")
    both = (both.withColumn("gross_profit_change",
                            (F.col("current_year_gross_profit") - F.col("prior_year_gross_profit")).cast("decimal(38,2)"))
            .withColumn("margin_change", F.col("current_year_margin_pct") - F.col("prior_year_margin_pct")))
    both = with_dense_rank(both, [], "gross_profit_change", "improvement_rank", descending=True)
    both = with_dense_rank(both, [], "gross_profit_change", "deterioration_rank", descending=False)
    return (both.orderBy(F.col("gross_profit_change").desc_nulls_last(), "customer_id")
            .select("customer_id", "customer_name", "prior_year_gross_profit", "current_year_gross_profit",
                    "gross_profit_change", "prior_year_margin_pct", "current_year_margin_pct", "margin_change",
                    F.col("improvement_rank").cast("long").alias("improvement_rank"),
                    F.col("deterioration_rank").cast("long").alias("deterioration_rank")))


def operational_drivers(years: DataFrame) -> DataFrame:
    """Annual usage, tickets and hours per customer (``customer_years``), per million of revenue."""
    per_million = dbl("revenue") / 1_000_000.0
    return (years.select("year", "customer_id", "customer_name", "segment", "region", "revenue", "gross_profit",
                         "gross_margin_pct", "active_users", "support_tickets", "implementation_hours",
                         div("support_tickets", per_million).alias("tickets_per_million_revenue"),
                         div("implementation_hours", per_million).alias("implementation_hours_per_million_revenue"))
            .orderBy("year", F.col("gross_margin_pct").asc_nulls_last(), "customer_id"))
