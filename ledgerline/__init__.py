"""Financial planning and analysis on Spark.

The package turns ledger, CRM, plan, pipeline and operating-KPI extracts into a
monthly star schema and derives profit and loss, plan variance, customer
profitability and concentration, margin bridges, forecast accuracy, pipeline
coverage, what-if scenarios, data-quality controls, ranked management issues,
citable evidence and commentary validation.  Every step is a DataFrame
transformation, so Catalyst plans it and the cluster runs it.
"""

from ledgerline.plans.model import FinanceModel
from ledgerline.sources.tables import Sources, read_sources

__all__ = ["FinanceModel", "Sources", "read_sources"]
