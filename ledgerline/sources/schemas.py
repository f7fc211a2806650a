"""Declared schemas of the raw extracts.  Nothing is inferred."""

from pyspark.sql.types import (
    DateType, DecimalType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

MONEY = DecimalType(18, 2)
PROBABILITY = DecimalType(6, 4)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ERP_TRANSACTIONS = _schema(
    ("transaction_id", StringType()), ("date", DateType()), ("period", StringType()),
    ("account", StringType()), ("account_category", StringType()), ("department", StringType()),
    ("customer_id", StringType()), ("product_id", StringType()), ("vendor", StringType()),
    ("amount", MONEY), ("extracted_at", TimestampType()),
)
CRM_CUSTOMERS = _schema(
    ("customer_id", StringType()), ("customer_name", StringType()), ("segment", StringType()),
    ("region", StringType()), ("industry", StringType()), ("account_owner", StringType()),
    ("contract_start", DateType()), ("contract_end", DateType()), ("status", StringType()),
)
EPM_PLAN = _schema(
    ("period", StringType()), ("account", StringType()), ("department", StringType()),
    ("customer_id", StringType()), ("product_id", StringType()), ("forecast_amount", MONEY),
    ("scenario_version", StringType()),
)
SALES_PIPELINE = _schema(
    ("opportunity_id", StringType()), ("customer_id", StringType()), ("created_date", DateType()),
    ("expected_close_date", DateType()), ("stage", StringType()), ("pipeline_amount", MONEY),
    ("probability", PROBABILITY), ("product_id", StringType()), ("region", StringType()),
)
OPERATIONAL_KPIS = _schema(
    ("period", StringType()), ("record_type", StringType()), ("customer_id", StringType()),
    ("department", StringType()), ("active_users", IntegerType()), ("support_tickets", IntegerType()),
    ("implementation_hours", IntegerType()), ("usage_metric", MONEY), ("headcount", IntegerType()),
)
DEPARTMENT_CATALOG = _schema(
    ("department_name", StringType()), ("functional_group", StringType()), ("cost_centre_code", StringType()),
)
PRODUCT_CATALOG = _schema(
    ("product_id", StringType()), ("product_name", StringType()), ("revenue_stream", StringType()),
)
SCENARIO_ASSUMPTIONS = _schema(
    ("scenario", StringType()), ("revenue_growth_pct", DoubleType()), ("gross_margin_change_bps", DoubleType()),
    ("opex_growth_pct", DoubleType()), ("display_order", IntegerType()),
)
MANAGEMENT_THRESHOLDS = _schema(
    ("threshold_name", StringType()), ("threshold_value", DoubleType()), ("unit", StringType()),
    ("description", StringType()),
)
COMMENTARY_DOCS = _schema(
    ("doc_id", LongType()), ("period", StringType()), ("submitted_at", TimestampType()), ("payload", StringType()),
)

SOURCE_SCHEMAS = {
    "erp_transactions": ERP_TRANSACTIONS,
    "crm_customers": CRM_CUSTOMERS,
    "epm_plan": EPM_PLAN,
    "sales_pipeline": SALES_PIPELINE,
    "operational_kpis": OPERATIONAL_KPIS,
    "department_catalog": DEPARTMENT_CATALOG,
    "product_catalog": PRODUCT_CATALOG,
    "scenario_assumptions": SCENARIO_ASSUMPTIONS,
    "management_thresholds": MANAGEMENT_THRESHOLDS,
    "commentary_docs": COMMENTARY_DOCS,
}
