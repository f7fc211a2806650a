"""Measures at any grain: the BI measures as aggregates over the star schema.

The caller chooses dimension attributes (``by``) and a filter (``where``, a
Column or SQL text over the attributes).  Rows whose customer or product is
NULL keep a NULL member of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numeric import accuracy, bps_change, div

Where = Column | str | None


def _filter(df: DataFrame, where: Where) -> DataFrame:
    if where is None:
        return df
    return df.filter(F.expr(where) if isinstance(where, str) else where)


def financial_measures(star: DataFrame, by: list[str], where: Where = None) -> DataFrame:
    """P&L, margins, plan, variances and revenue forecast accuracy per ``by`` combination."""
    cat = F.col("account_category")
    a, b, f = F.col("actual_amount"), F.col("budget_amount"), F.col("forecast_amount")

    def when_sum(cond: Column, val: Column) -> Column:
        return F.sum(F.when(cond, val).otherwise(F.lit(0))).cast("decimal(38,2)")

    out = _filter(star, where).groupBy(*by).agg(
        F.sum(a).cast("decimal(38,2)").alias("actual"),
        when_sum(cat == "Revenue", a).alias("revenue"),
        when_sum(cat == "COGS", a).alias("cogs"),
        when_sum(cat == "OpEx", a).alias("operating_expense"),
        F.sum(b).cast("decimal(38,2)").alias("budget"),
        F.sum(f).cast("decimal(38,2)").alias("forecast"),
        when_sum(cat == "Revenue", f).alias("revenue_forecast"))
    gp = (F.col("revenue") + F.col("cogs")).cast("decimal(38,2)")
    oc = (F.col("revenue") + F.col("cogs") + F.col("operating_expense")).cast("decimal(38,2)")
    return out.select(
        *by, "actual", "revenue", "cogs", "operating_expense", gp.alias("gross_profit"),
        oc.alias("operating_contribution"), div(gp, "revenue").alias("gross_margin_pct"),
        div(oc, "revenue").alias("contribution_margin_pct"), "budget", "forecast", "revenue_forecast",
        (F.col("actual") - F.col("budget")).cast("decimal(38,2)").alias("budget_variance"),
        (F.col("actual") - F.col("forecast")).cast("decimal(38,2)").alias("forecast_variance"),
        div(F.col("actual") - F.col("budget"), F.abs("budget")).alias("budget_variance_pct"),
        div(F.col("actual") - F.col("forecast"), F.abs("forecast")).alias("forecast_variance_pct"),
        accuracy("revenue", "revenue_forecast", zero_forecast_is_null=True).alias("forecast_accuracy_pct"),
    )


_TIME_SHIFTS = {
    "period": lambda c: F.date_format(F.add_months(F.to_date(F.concat(c, F.lit("-01"))), 12), "yyyy-MM"),
    "date_key": lambda c: c + 100,
    "month_start": lambda c: F.add_months(c, 12),
    "year": lambda c: c + 1,
    "fiscal_year": lambda c: F.concat(F.lit("FY"), (F.substring(c, 3, 4).cast("int") + 1).cast("string")),
}


def prior_year_measures(star: DataFrame, by: list[str], where: Where = None) -> DataFrame:
    """Revenue and gross margin against the same members twelve calendar months earlier."""
    time_cols = [c for c in by if c in _TIME_SHIFTS]
    if not time_cols:
        raise ValueError("prior_year_measures needs a period, month or year attribute in by")
    cat = F.col("account_category")

    def totals(rows: DataFrame) -> DataFrame:
        out = _filter(rows, where).groupBy(*by).agg(
            F.sum(F.when(cat == "Revenue", F.col("actual_amount")).otherwise(F.lit(0))).cast("decimal(38,2)").alias("revenue"),
            F.sum(F.when(cat == "COGS", F.col("actual_amount")).otherwise(F.lit(0))).cast("decimal(38,2)").alias("__cogs"))
        return out.withColumn("gross_margin_pct", div(F.col("revenue") + F.col("__cogs"), "revenue")).drop("__cogs")

    base = totals(star)
    # Months move before the filter applies, so that a choice of dates selects the same months a year earlier.
    moved = star.withColumns({c: shift(F.col(c)) for c, shift in _TIME_SHIFTS.items() if c in star.columns})
    shifted = totals(moved).select(*[F.col(c).alias(f"__p_{c}") for c in by],
                                   F.col("revenue").alias("prior_year_revenue"),
                                   F.col("gross_margin_pct").alias("prior_year_gross_margin_pct"))
    cond = None
    for c in by:
        term = F.col(c).eqNullSafe(F.col(f"__p_{c}"))
        cond = term if cond is None else cond & term
    out = base.join(shifted, cond, "left")
    return out.select(*by, "revenue", "prior_year_revenue",
                      div(F.col("revenue") - F.col("prior_year_revenue"), "prior_year_revenue").alias("revenue_yoy_pct"),
                      "gross_margin_pct", "prior_year_gross_margin_pct",
                      bps_change("gross_margin_pct", "prior_year_gross_margin_pct").alias("gross_margin_bps_change"))


def opportunity_measures(opportunities: DataFrame, star: DataFrame, by: list[str], where: Where = None) -> DataFrame:
    """Gross and weighted pipeline against Revenue forecast per ``by``; either side may be missing.

    ``opportunities`` carries the same attributes as ``star`` under the chosen
    month role.  The sides are unioned and aggregated once, a null-safe full
    outer join in one shuffle.
    """
    zero = F.lit(0).cast("decimal(18,2)")
    opp = _filter(opportunities, where).select(
        *by, F.col("pipeline_amount").cast("decimal(18,2)").alias("__g"),
        (F.col("pipeline_amount") * F.col("probability")).alias("__w"), zero.alias("__f"))
    rev = (_filter(star, where).filter(F.col("account_category") == "Revenue")
           .select(*by, zero.alias("__g"), F.lit(0).cast("decimal(25,6)").alias("__w"),
                   F.col("forecast_amount").alias("__f")))
    out = opp.unionByName(rev).groupBy(*by).agg(
        F.sum("__g").cast("decimal(38,2)").alias("gross_pipeline"),
        F.sum("__w").cast("decimal(38,6)").alias("weighted_pipeline"),
        F.sum("__f").cast("decimal(38,2)").alias("revenue_forecast"))
    return out.withColumn("pipeline_coverage", div("weighted_pipeline", "revenue_forecast"))


def top_customer_share(star: DataFrame, by: list[str], where: Where = None, n: int = 10) -> DataFrame:
    """Share of revenue held by the top ``n`` customers within each ``by`` combination."""
    rows = (_filter(star, where)
            .filter((F.col("account_category") == "Revenue") & F.col("customer_id").isNotNull()))
    per_customer = rows.groupBy(*by, "customer_id").agg(F.sum("actual_amount").alias("__rev"))
    totals = per_customer.groupBy(*by).agg(F.sum("__rev").cast("decimal(38,2)").alias("selected_revenue"),
                                           F.count(F.lit(1)).alias("customer_count"))
    rank = Window.partitionBy(*by).orderBy(F.col("__rev").desc_nulls_last(), F.col("customer_id"))
    top = (per_customer.withColumn("__rn", F.row_number().over(rank)).filter(F.col("__rn") <= n)
           .groupBy(*by).agg(F.sum("__rev").cast("decimal(38,2)").alias("top_n_revenue")))
    cond = None
    for c in by:
        term = totals[c].eqNullSafe(top[c])
        cond = term if cond is None else cond & term
    out = totals.join(top, cond, "left") if by else totals.withColumn("__one", F.lit(1)).join(
        top.withColumn("__one", F.lit(1)), "__one", "left")
    return out.select(*[totals[c] for c in by], F.coalesce("top_n_revenue", F.lit(0).cast("decimal(38,2)")).alias("top_n_revenue"),
                      "selected_revenue", div(F.coalesce("top_n_revenue", F.lit(0)), "selected_revenue").alias("top_n_share"),
                      F.col("customer_count").cast("long").alias("customer_count"))
