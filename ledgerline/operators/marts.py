"""Base marts: the finance grain, P&L, customer profitability, regions, pipeline, OpEx, reconciliation.

Facts are reduced to a shared grain before they meet: actuals and plan are
unioned and aggregated once, which equals a null-safe full outer join of the
two aggregates with a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numeric import div
from ledgerline.operators.star import display_order as star_display_order
from ledgerline.operators.star import statement_line as star_statement_line

FINANCE_KEYS = ["date_key", "account_key", "department_key", "customer_key", "product_key"]
FINANCE_MONTHLY_COLUMNS = ["period", "account_name", "department_name", "customer_id", "product_id",
                           "actual_amount", "budget_amount", "forecast_amount", "budget_variance",
                           "forecast_variance", "budget_variance_pct", "forecast_variance_pct"]

def _no_money() -> F.Column:
    return F.lit(None).cast("decimal(18,2)")


def _sum_when(cond, value) -> F.Column:
    """Sum of ``value`` over rows meeting ``cond``; 0 when no row does."""
    return F.sum(F.when(cond, value).otherwise(F.lit(0)))


def finance_monthly_enriched(*tables: DataFrame) -> DataFrame:
    """The finance grain (``finance_grain``) with its variances."""
    return with_variances(finance_grain(*tables))


def with_variances(grain: DataFrame) -> DataFrame:
    """Add what follows from a row's amounts, so that a written grain need not hold it."""
    return (grain
            .withColumn("budget_variance", F.col("actual_amount") - F.col("budget_amount"))
            .withColumn("forecast_variance", F.col("actual_amount") - F.col("forecast_amount"))
            .withColumn("budget_variance_pct", div("budget_variance", F.abs("budget_amount")))
            .withColumn("forecast_variance_pct", div("forecast_variance", F.abs("forecast_amount"))))


def finance_grain(actuals: DataFrame, plan: DataFrame, dates: DataFrame, accounts: DataFrame,
                  departments: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Actual, budget and forecast at the finance grain, with dimension attributes attached.

    Rows are aggregated by the keys alone (``FINANCE_KEYS``), which keeps the
    shuffle narrow; every name is joined to the result.  NULL customer and product keys group
    together, so corporate OpEx in the ledger and in the plan meet on one row.
    Versions other than Budget and Forecast add zero but still create their
    grain.
    """
    a = actuals.select(*FINANCE_KEYS, F.col("amount").alias("actual"),
                       _no_money().alias("budget"), _no_money().alias("forecast"))
    version = F.col("scenario_version")
    p = plan.select(*FINANCE_KEYS, _no_money().alias("actual"),
                    F.when(version == "Budget", F.col("plan_amount")).alias("budget"),
                    F.when(version == "Forecast", F.col("plan_amount")).alias("forecast"))
    zero = F.lit(0).cast("decimal(28,2)")
    grain = (a.unionByName(p).groupBy(*FINANCE_KEYS)
             .agg(F.coalesce(F.sum("actual"), zero).alias("actual_amount"),
                  F.coalesce(F.sum("budget"), zero).alias("budget_amount"),
                  F.coalesce(F.sum("forecast"), zero).alias("forecast_amount")))
    cat = F.col("account_category")
    return (grain
            .join(dates.select("date_key", "period"), "date_key")
            .join(accounts.select("account_key", "account_name", "account_category"), "account_key")
            .join(departments.select("department_key", "department_name"), "department_key")
            .withColumn("year", F.substring("period", 1, 4).cast("int"))
            .withColumn("financial_statement_line", star_statement_line(cat))
            .withColumn("display_order", star_display_order(cat))
            .join(customers.select("customer_key", "customer_id", "customer_name", "segment", "region"),
                  "customer_key", "left")
            .join(products.select("product_key", "product_id", "product_name"), "product_key", "left"))


def finance_monthly(enriched: DataFrame) -> DataFrame:
    return enriched.select(*FINANCE_MONTHLY_COLUMNS)


def monthly_pnl(fm: DataFrame) -> DataFrame:
    """Company P&L per period; contribution sums every category."""
    cat = F.col("account_category")
    act = F.col("actual_amount")
    out = fm.groupBy("period", "year").agg(
        _sum_when(cat == "Revenue", act).alias("revenue"),
        _sum_when(cat == "COGS", act).alias("cogs"),
        _sum_when(cat == "OpEx", act).alias("operating_expense"),
        F.sum(act).alias("operating_contribution"),
    )
    return out.select(
        "period", F.col("year").cast("int").alias("year"), "revenue", "cogs",
        (F.col("revenue") + F.col("cogs")).alias("gross_profit"),
        div(F.col("revenue") + F.col("cogs"), "revenue").alias("gross_margin_pct"),
        "operating_expense", "operating_contribution",
    )


def customer_profitability_monthly(actuals: DataFrame, kpis: DataFrame, dates: DataFrame,
                                   customers: DataFrame) -> DataFrame:
    """Revenue, cost and margin per customer-month, with that month's customer KPIs.

    Both sides are aggregated to (month, customer) first, so the join meets one
    row per key on each side and a hot customer is reduced map-side.
    """
    cat = F.col("account_category")
    amt = F.col("amount")
    money = (actuals.filter(F.col("customer_key").isNotNull())
             .groupBy("date_key", "customer_key")
             .agg(F.sum(F.when(cat == "Revenue", amt).otherwise(F.lit(0))).alias("revenue"),
                  F.sum(F.when(cat == "COGS", amt).otherwise(F.lit(0))).alias("cogs")))
    usage = (kpis.filter((F.col("record_type") == "Customer") & F.col("customer_key").isNotNull())
             .groupBy("date_key", "customer_key")
             .agg(F.sum("support_tickets").alias("support_tickets"),
                  F.sum("implementation_hours").alias("implementation_hours"),
                  F.sum("active_users").alias("active_users"),
                  F.sum("usage_metric").alias("usage_metric")))
    out = (money.join(usage, ["date_key", "customer_key"], "left")
           .join(dates.select("date_key", "period", "year"), "date_key")
           .join(customers.select("customer_key", "customer_id", "customer_name", "segment", "region"),
                 "customer_key"))
    return out.select(
        "period", F.col("year").cast("int").alias("year"), "customer_id", "customer_name", "segment", "region",
        "revenue", "cogs", (F.col("revenue") + F.col("cogs")).alias("gross_profit"),
        div(F.col("revenue") + F.col("cogs"), "revenue").alias("gross_margin_pct"),
        "support_tickets", "implementation_hours", "active_users", "usage_metric",
    )


def regional_revenue(fm: DataFrame) -> DataFrame:
    """Revenue actual, budget and forecast per month and customer region.

    The error percentage sums absolute finance-grain errors before dividing.
    """
    rev = F.col("account_category") == "Revenue"
    a, b, f = F.col("actual_amount"), F.col("budget_amount"), F.col("forecast_amount")
    out = (fm.filter(F.col("customer_key").isNotNull())
           .groupBy("period", "region")
           .agg(_sum_when(rev, a).alias("actual_revenue"),
                _sum_when(rev, b).alias("budget_revenue"),
                _sum_when(rev, f).alias("forecast_revenue"),
                _sum_when(rev, a - f).alias("forecast_variance"),
                _sum_when(rev, F.abs(a - f)).alias("__abs_err"),
                _sum_when(rev, F.abs(f)).alias("__abs_fc")))
    return out.select("period", "region",
                      F.col("actual_revenue").cast("decimal(38,2)").alias("actual_revenue"),
                      F.col("budget_revenue").cast("decimal(38,2)").alias("budget_revenue"),
                      F.col("forecast_revenue").cast("decimal(38,2)").alias("forecast_revenue"),
                      F.col("forecast_variance").cast("decimal(38,2)").alias("forecast_variance"),
                      div("__abs_err", "__abs_fc").alias("absolute_forecast_error_pct"))


def opportunity_sums(opportunities: DataFrame, dates: DataFrame, by: list[str]) -> DataFrame:
    """Gross and probability-weighted pipeline by expected close period and ``by``."""
    closing = dates.select(F.col("date_key").alias("expected_close_date_key"), "period")
    return (opportunities.join(closing, "expected_close_date_key")
            .groupBy("period", *by)
            .agg(F.sum("pipeline_amount").alias("gross_pipeline"),
                 F.sum(F.col("pipeline_amount") * F.col("probability")).alias("weighted_pipeline")))


def opportunity_coverage(opportunities: DataFrame, dates: DataFrame, regional: DataFrame) -> DataFrame:
    """Weighted pipeline by close month and region against actual regional revenue."""
    sums = opportunity_sums(opportunities, dates, ["region"])
    out = sums.join(regional.select("period", "region", "actual_revenue"), ["period", "region"])
    return out.select("period", "region", "gross_pipeline", "weighted_pipeline", "actual_revenue",
                      div("weighted_pipeline", "actual_revenue").alias("weighted_pipeline_coverage"))


def department_opex(fm: DataFrame) -> DataFrame:
    """Corporate OpEx (no customer, no product) per month, department and account."""
    out = fm.filter((F.col("account_category") == "OpEx") & F.col("customer_key").isNull()
                    & F.col("product_key").isNull())
    return out.select("period", "department_name", "account_name", "actual_amount", "budget_amount",
                      "forecast_amount", (F.col("actual_amount") - F.col("forecast_amount")).alias("forecast_variance"),
                      "forecast_variance_pct")


def reconciliation(erp: DataFrame, plan: DataFrame, actuals: DataFrame, plan_fact: DataFrame,
                   fm: DataFrame) -> DataFrame:
    """Actuals, Budget and Forecast totals at the source, fact and mart layers.

    Each layer is one aggregate whose single row is unpivoted into
    (measure, layer, total); a final aggregate lays the layers side by side.
    """
    v = F.col("scenario_version")

    def layer(df: DataFrame, name: str, totals: dict[str, F.Column]) -> DataFrame:
        agg = df.agg(*[c.cast("decimal(38,2)").alias(m) for m, c in totals.items()])
        rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("total")) for m in totals])
        return agg.select(F.inline(rows)).withColumn("layer", F.lit(name))

    src = layer(erp, "source", {"Actuals": F.sum("amount")}).unionByName(
        layer(plan, "source", {"Budget": F.sum(F.when(v == "Budget", F.col("forecast_amount"))),
                               "Forecast": F.sum(F.when(v == "Forecast", F.col("forecast_amount")))}))
    fact = layer(actuals, "fact", {"Actuals": F.sum("amount")}).unionByName(
        layer(plan_fact, "fact", {"Budget": F.sum(F.when(v == "Budget", F.col("plan_amount"))),
                                  "Forecast": F.sum(F.when(v == "Forecast", F.col("plan_amount")))}))
    mart = layer(fm, "mart", {"Actuals": F.sum("actual_amount"), "Budget": F.sum("budget_amount"),
                              "Forecast": F.sum("forecast_amount")})
    lay = F.col("layer")
    out = src.unionByName(fact).unionByName(mart).groupBy("measure").agg(
        F.max(F.when(lay == "source", F.col("total"))).cast("decimal(28,2)").alias("source_total"),
        F.max(F.when(lay == "fact", F.col("total"))).cast("decimal(28,2)").alias("fact_total"),
        F.max(F.when(lay == "mart", F.col("total"))).cast("decimal(38,2)").alias("mart_total"))
    return out


# Reference SQL for DuckDB over the raw tables, used by the tests to check the marts above.

# Company P&L per month straight from the ledger: amounts of known periods,
# accounts and catalogued departments, summed by category.
MONTHLY_PNL_SQL = """
WITH cal AS (
  SELECT strftime(m, '%Y-%m') AS period
  FROM range(
    make_date(CAST((SELECT substr(min(period),1,4) FROM erp_transactions) AS INT), 1, 1),
    make_date(CAST((SELECT substr(max(period),1,4) FROM erp_transactions) AS INT), 12, 2),
    INTERVAL 1 MONTH) t(m)
), act AS (
  SELECT e.period, e.account_category AS cat, e.amount
  FROM erp_transactions e
  JOIN cal USING (period)
  JOIN department_catalog d ON d.department_name = e.department
), grain_periods AS (
  SELECT period FROM act
  UNION
  SELECT p.period FROM epm_plan p JOIN cal USING (period)
  JOIN department_catalog d ON d.department_name = p.department
  WHERE p.account IN (SELECT account FROM erp_transactions)
)
SELECT g.period,
       CAST(substr(g.period,1,4) AS INT) AS year,
       CAST(coalesce(sum(CASE WHEN cat = 'Revenue' THEN amount END), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(CASE WHEN cat = 'COGS' THEN amount END), 0) AS DECIMAL(38,2)) AS cogs,
       CAST(coalesce(sum(CASE WHEN cat IN ('Revenue','COGS') THEN amount END), 0) AS DECIMAL(38,2)) AS gross_profit,
       CAST(coalesce(sum(CASE WHEN cat IN ('Revenue','COGS') THEN amount END), 0) AS DOUBLE)
         / NULLIF(CAST(coalesce(sum(CASE WHEN cat = 'Revenue' THEN amount END), 0) AS DOUBLE), 0) AS gross_margin_pct,
       CAST(coalesce(sum(CASE WHEN cat = 'OpEx' THEN amount END), 0) AS DECIMAL(38,2)) AS operating_expense,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS operating_contribution
FROM grain_periods g LEFT JOIN act a USING (period)
GROUP BY g.period
"""

# Source, fact and mart totals of actuals, budget and forecast.
RECONCILIATION_SQL = """
WITH cal AS (
  SELECT strftime(m, '%Y-%m') AS period
  FROM range(
    make_date(CAST((SELECT substr(min(period),1,4) FROM erp_transactions) AS INT), 1, 1),
    make_date(CAST((SELECT substr(max(period),1,4) FROM erp_transactions) AS INT), 12, 2),
    INTERVAL 1 MONTH) t(m)
), fact_a AS (
  SELECT e.amount FROM erp_transactions e JOIN cal USING (period)
  JOIN department_catalog d ON d.department_name = e.department
), fact_p AS (
  SELECT p.scenario_version, p.forecast_amount FROM epm_plan p JOIN cal USING (period)
  JOIN department_catalog d ON d.department_name = p.department
  JOIN (SELECT DISTINCT account FROM erp_transactions) a ON a.account = p.account
)
SELECT 'Actuals' AS measure, CAST((SELECT sum(amount) FROM erp_transactions) AS DECIMAL(28,2)) AS source_total,
       CAST((SELECT sum(amount) FROM fact_a) AS DECIMAL(28,2)) AS fact_total,
       CAST((SELECT coalesce(sum(amount), 0) FROM fact_a) AS DECIMAL(38,2)) AS mart_total
UNION ALL
SELECT v, CAST((SELECT sum(forecast_amount) FROM epm_plan WHERE scenario_version = v) AS DECIMAL(28,2)),
       CAST((SELECT sum(forecast_amount) FROM fact_p WHERE scenario_version = v) AS DECIMAL(28,2)),
       CAST((SELECT coalesce(sum(forecast_amount), 0) FROM fact_p WHERE scenario_version = v) AS DECIMAL(38,2))
FROM (VALUES ('Budget'), ('Forecast')) t(v)
"""
