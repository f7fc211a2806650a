"""A two-customer company small enough to work out by hand.

C1 is West and Enterprise and buys P1; C2 is East and SMB and buys P2.  All
names and figures are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

from ledgerline.operators.config import management_thresholds, scenario_assumptions
from ledgerline.sources import schemas
from ledgerline.sources.tables import Sources

TS = dt.datetime(2026, 1, 5, 12, 0, 0)


def erp_row(tid, period, account, category, customer, product, amount, department="Engineering"):
    year, month = int(period[:4]), int(period[5:])
    return (tid, dt.date(year, month, 15), period, account, category, department, customer, product, None,
            D(amount) if amount is not None else None, TS)


def fixture_sources(spark, erp_extra=(), pipeline=None):
    erp = [
        erp_row("T1", "2024-01", "Subscription Revenue", "Revenue", "C1", "P1", "600.00"),
        erp_row("T2", "2024-01", "Cost of Revenue", "COGS", "C1", "P1", "-180.00"),
        erp_row("T3", "2024-01", "Subscription Revenue", "Revenue", "C2", "P2", "400.00"),
        erp_row("T4", "2024-01", "Cost of Revenue", "COGS", "C2", "P2", "-220.00"),
        erp_row("T5", "2024-01", "Software", "OpEx", None, None, "-120.00"),
        erp_row("T6", "2025-01", "Subscription Revenue", "Revenue", "C1", "P1", "500.00"),
        erp_row("T7", "2025-01", "Cost of Revenue", "COGS", "C1", "P1", "-200.00"),
        erp_row("T8", "2025-01", "Subscription Revenue", "Revenue", "C2", "P2", "750.00"),
        erp_row("T9", "2025-01", "Cost of Revenue", "COGS", "C2", "P2", "-450.00"),
        *erp_extra,
    ]
    crm = [("C1", "Customer One", "Enterprise", "West", "Software", "Owner A", dt.date(2023, 1, 1), None, "Active"),
           ("C2", "Customer Two", "SMB", "East", "Retail", "Owner B", dt.date(2023, 6, 1), None, "Active")]
    plan = [("2024-01", "Subscription Revenue", "Engineering", "C1", "P1", D("660.00"), "Forecast"),
            ("2024-01", "Subscription Revenue", "Engineering", "C2", "P2", D("340.00"), "Forecast"),
            ("2024-01", "Software", "Engineering", None, None, D("-100.00"), "Forecast")]
    opps = pipeline if pipeline is not None else [
        ("O1", "C1", dt.date(2024, 1, 3), dt.date(2024, 1, 28), "Qualified", D("1000.00"), D("0.3500"), "P1", "West")]
    return Sources(
        erp_transactions=spark.createDataFrame(erp, schemas.ERP_TRANSACTIONS),
        crm_customers=spark.createDataFrame(crm, schemas.CRM_CUSTOMERS),
        epm_plan=spark.createDataFrame(plan, schemas.EPM_PLAN),
        sales_pipeline=spark.createDataFrame(opps, schemas.SALES_PIPELINE),
        operational_kpis=spark.createDataFrame([], schemas.OPERATIONAL_KPIS),
        department_catalog=spark.createDataFrame([("Engineering", "Research & Development", "CC-1")],
                                                 schemas.DEPARTMENT_CATALOG),
        product_catalog=spark.createDataFrame([("P1", "Product One", "Recurring Revenue"),
                                               ("P2", "Product Two", "Services Revenue")], schemas.PRODUCT_CATALOG),
        scenario_assumptions=scenario_assumptions(spark),
        management_thresholds=management_thresholds(spark),
    )
