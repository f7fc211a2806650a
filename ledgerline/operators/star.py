"""Dimensions and facts of the monthly star schema.

Facts resolve business keys to surrogate keys with lookup joins.  The small
lookups (calendar, catalogues, chart of accounts) are small enough for Spark to
broadcast; a customer master too large for that is joined by shuffle, where
adaptive execution splits the hot customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.joins import Lookup
from ledgerline.functions.ordinal import with_ordinal

DIM_DATE_COLUMNS = ["date_key", "period", "month_start", "year", "quarter", "month_number",
                    "month_name", "fiscal_year"]
DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_id", "customer_name", "segment", "region", "industry",
                        "account_owner", "contract_start", "contract_end", "status"]
FACT_ACTUALS_COLUMNS = ["transaction_id", "date_key", "account_key", "department_key", "customer_key",
                        "product_key", "transaction_date", "vendor", "amount"]
FACT_PLAN_COLUMNS = ["plan_key", "date_key", "account_key", "department_key", "customer_key", "product_key",
                     "scenario_version", "plan_amount"]
FACT_OPPORTUNITY_COLUMNS = ["opportunity_id", "created_date_key", "expected_close_date_key", "customer_key",
                            "product_key", "stage", "pipeline_amount", "probability", "region"]
FACT_KPI_COLUMNS = ["kpi_key", "date_key", "record_type", "customer_key", "department_key", "active_users",
                    "support_tickets", "implementation_hours", "usage_metric", "headcount"]


def dim_date(erp: DataFrame, start_period: str | None = None, end_period: str | None = None) -> DataFrame:
    """Month calendar from January of the first ledger year to December of the last.

    ``start_period`` and ``end_period`` ('YYYY-MM') override either end.
    """
    bounds = erp.select("period").distinct().agg(F.min("period").alias("lo"), F.max("period").alias("hi"))
    start = (F.to_date(F.lit(f"{start_period}-01")) if start_period
             else F.to_date(F.concat(F.substring("lo", 1, 4), F.lit("-01-01"))))
    end = (F.to_date(F.lit(f"{end_period}-01")) if end_period
           else F.to_date(F.concat(F.substring("hi", 1, 4), F.lit("-12-01"))))
    months = bounds.select(F.explode(F.sequence(start, end, F.expr("interval 1 month"))).alias("month_start"))
    return months.select(
        (F.year("month_start") * 100 + F.month("month_start")).cast("int").alias("date_key"),
        F.date_format("month_start", "yyyy-MM").alias("period"),
        F.col("month_start"),
        F.year("month_start").cast("int").alias("year"),
        F.quarter("month_start").cast("int").alias("quarter"),
        F.month("month_start").cast("int").alias("month_number"),
        F.date_format("month_start", "MMMM").alias("month_name"),
        F.concat(F.lit("FY"), F.year("month_start").cast("string")).alias("fiscal_year"),
    )


def _keyed_lookup(catalogue: DataFrame, order: list, key: str, columns: list[str]) -> Lookup:
    """Number a catalogue in ``order``.  Catalogues list what the company has, not what it does, so one task numbers them."""
    place = F.row_number().over(Window.orderBy(*order)).cast("int")
    return Lookup(catalogue.withColumn(key, place).select(*columns))


def customer_lookup(crm: DataFrame) -> Lookup:
    """Customer master with a dense key in customer ID order."""
    keyed = with_ordinal(crm, ["customer_id"], "customer_key")
    return Lookup(keyed.withColumn("customer_key", F.col("customer_key").cast("int")).select(*DIM_CUSTOMER_COLUMNS))


def dim_customer(crm: DataFrame) -> DataFrame:
    return customer_lookup(crm).df


def product_lookup(products: DataFrame) -> Lookup:
    """Product catalogue with a surrogate key in product ID order."""
    return _keyed_lookup(products, ["product_id"], "product_key",
                         ["product_key", "product_id", "product_name", "revenue_stream"])


def dim_product(products: DataFrame) -> DataFrame:
    return product_lookup(products).df


def department_lookup(departments: DataFrame) -> Lookup:
    """Cost-centre catalogue with a surrogate key in name order."""
    return _keyed_lookup(departments, ["department_name"], "department_key",
                         ["department_key", "department_name", "functional_group"])


def dim_department(departments: DataFrame) -> DataFrame:
    return department_lookup(departments).df


def statement_line(category: F.Column) -> F.Column:
    """Revenue, Cost of Revenue, or Operating Expense for any other category."""
    return (F.when(category == "Revenue", "Revenue").when(category == "COGS", "Cost of Revenue")
            .otherwise("Operating Expense"))


def display_order(category: F.Column) -> F.Column:
    return F.when(category == "Revenue", 1).when(category == "COGS", 2).otherwise(3).cast("int")


def account_lookup(erp: DataFrame) -> Lookup:
    """Chart of accounts: the ledger's distinct (account, category) pairs.

    Revenue lines come first, then cost of revenue, then every other category
    as operating expense; the key follows (display order, name).
    """
    pairs = erp.select(F.col("account").alias("account_name"), "account_category").distinct()
    cat = F.col("account_category")
    pairs = pairs.select("account_name", "account_category", statement_line(cat).alias("financial_statement_line"),
                         display_order(cat).alias("display_order"))
    return _keyed_lookup(pairs, ["display_order", "account_name", "account_category"], "account_key",
                         ["account_key", "account_name", "account_category", "financial_statement_line",
                          "display_order"])


def dim_account(erp: DataFrame) -> DataFrame:
    return account_lookup(erp).df


class Lookups:
    """Key lookups for the facts, built from the checked dimensions."""

    def __init__(self, dates: Lookup, customers: Lookup, products: Lookup, departments: Lookup,
                 accounts: Lookup):
        self.period = dates.use("period", "date_key")
        self.customer = customers.use("customer_id", "customer_key")
        self.product = products.use("product_id", "product_key")
        self.department = departments.use(F.col("department_name").alias("department"), "department_key")
        self.account = accounts.use(F.col("account_name").alias("account"), "account_category", "account_key")
        self.account_by_name = accounts.use(F.col("account_name").alias("account"), "account_key",
                                            "account_category")


def fact_actuals_enriched(erp: DataFrame, lk: Lookups) -> DataFrame:
    """Ledger postings with surrogate keys, keeping the account category for the marts."""
    return (erp.join(lk.period, "period")
            .join(lk.account, ["account", "account_category"])
            .join(lk.department, "department")
            .join(lk.customer, "customer_id", "left")
            .join(lk.product, "product_id", "left")
            .withColumn("transaction_date", F.col("date")))


def fact_actuals(enriched: DataFrame) -> DataFrame:
    return enriched.select(*FACT_ACTUALS_COLUMNS)


def plan_enriched(plan: DataFrame, lk: Lookups) -> DataFrame:
    """Budget and forecast rows with surrogate keys, keeping the names that order them."""
    return (plan.join(lk.period, "period")
            .join(lk.account_by_name, "account")
            .join(lk.department, "department")
            .join(lk.customer, "customer_id", "left")
            .join(lk.product, "product_id", "left")
            .withColumnRenamed("forecast_amount", "plan_amount")
            .select(*FACT_PLAN_COLUMNS[1:], "period", "account", "department", "customer_id", "product_id"))


def fact_plan(enriched: DataFrame) -> DataFrame:
    """Budget and forecast rows (``plan_enriched``) with a plan key in grain order."""
    order = ["scenario_version", "period", "account", "department",
             F.coalesce(F.col("customer_id"), F.lit("")), F.coalesce(F.col("product_id"), F.lit(""))]
    return with_ordinal(enriched, order, "plan_key", keep=FACT_PLAN_COLUMNS[1:]).select(*FACT_PLAN_COLUMNS)


def fact_opportunities(pipeline: DataFrame, lk: Lookups) -> DataFrame:
    """Opportunities keyed on created and expected-close months; every lookup must resolve."""
    created = lk.period.select(F.col("period").alias("__created"), F.col("date_key").alias("created_date_key"))
    closing = lk.period.select(F.col("period").alias("__close"), F.col("date_key").alias("expected_close_date_key"))
    return (pipeline
            .withColumn("__created", F.date_format("created_date", "yyyy-MM"))
            .withColumn("__close", F.date_format("expected_close_date", "yyyy-MM"))
            .join(created, "__created")
            .join(closing, "__close")
            .join(lk.customer, "customer_id")
            .join(lk.product, "product_id")
            .select(*FACT_OPPORTUNITY_COLUMNS))


def fact_operational_kpi(kpis: DataFrame, lk: Lookups) -> DataFrame:
    """Customer and department KPI observations with a KPI key in grain order."""
    departments = lk.department
    resolved = (kpis.join(lk.period, "period")
                .join(lk.customer, "customer_id", "left")
                .join(departments, "department", "left"))
    order = ["period", "record_type", F.coalesce(F.col("customer_id"), F.lit("")),
             F.coalesce(F.col("department"), F.lit(""))]
    return with_ordinal(resolved, order, "kpi_key", keep=FACT_KPI_COLUMNS[1:]).select(*FACT_KPI_COLUMNS)


# Reference SQL for DuckDB over the raw tables, used by the tests to check the dimensions above.

# Month calendar from January of the first ledger year to December of the last.
DIM_DATE_SQL = """
SELECT CAST(year(m) * 100 + month(m) AS INT) AS date_key,
       strftime(m, '%Y-%m') AS period,
       CAST(m AS DATE) AS month_start,
       CAST(year(m) AS INT) AS year,
       CAST(quarter(m) AS INT) AS quarter,
       CAST(month(m) AS INT) AS month_number,
       strftime(m, '%B') AS month_name,
       'FY' || CAST(year(m) AS VARCHAR) AS fiscal_year
FROM range(
  make_date(CAST((SELECT substr(min(period), 1, 4) FROM erp_transactions) AS INT), 1, 1),
  make_date(CAST((SELECT substr(max(period), 1, 4) FROM erp_transactions) AS INT), 12, 2),
  INTERVAL 1 MONTH) t(m)
"""

# Chart of accounts: distinct ledger (account, category) pairs keyed in (display order, name) order.
DIM_ACCOUNT_SQL = """
WITH pairs AS (
  SELECT DISTINCT account AS account_name, account_category FROM erp_transactions
), ranked AS (
  SELECT *, CASE account_category WHEN 'Revenue' THEN 1 WHEN 'COGS' THEN 2 ELSE 3 END AS display_order
  FROM pairs
)
SELECT CAST(row_number() OVER (ORDER BY display_order, account_name, account_category) AS INT) AS account_key,
       account_name, account_category,
       CASE display_order WHEN 1 THEN 'Revenue' WHEN 2 THEN 'Cost of Revenue' ELSE 'Operating Expense' END
         AS financial_statement_line,
       CAST(display_order AS INT) AS display_order
FROM ranked
"""
