"""Stored aggregates of the finance grain, and the choice of the smallest one that answers a question.

Most measures are asked by month and one or two attributes, while the finance grain has a row
per month, account, department, customer and product.  Every amount is a sum, so an aggregate
that holds all attributes of a question and of its filter gives the same answer.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.sources.export import export_parquet
from ledgerline.sources.versions import commit_version, latest_version, new_version_id, version_path

AMOUNTS = ("actual_amount", "budget_amount", "forecast_amount")
MONTH = ("date_key", "period", "year", "month_start", "quarter", "month_number", "month_name", "fiscal_year")
STATEMENT = ("account_category", "financial_statement_line", "display_order")

LEVELS: dict[str, tuple[str, ...]] = {
    "region": (*MONTH, *STATEMENT, "region"),
    "department": (*MONTH, *STATEMENT, "account_name", "department_name", "functional_group"),
    "product": (*MONTH, *STATEMENT, "region", "segment", "product_id", "product_name", "revenue_stream"),
    "customer": (*MONTH, *STATEMENT, "customer_id", "customer_name", "region", "segment", "industry", "account_owner", "status"),
}


def store_aggregates(star: DataFrame, root: str, levels: Mapping[str, Collection[str]] = LEVELS) -> dict[str, int]:
    """Write one aggregate of ``star`` per level and commit them together; returns their rows.

    A level must hold ``account_category``, which every measure needs."""
    spark, version = star.sparkSession, new_version_id()
    counts = {}
    for name, attributes in levels.items():
        if "account_category" not in attributes:
            raise ValueError(f"level {name} lacks account_category")
        sums = star.groupBy(*attributes).agg(*[F.sum(a).alias(a) for a in AMOUNTS])
        counts[name] = export_parquet(sums, f"{version_path(root, version)}/{name}")
    commit_version(spark, root, version, counts)
    return counts


class StoredAggregates:
    """The aggregates last committed under ``root``, smallest first."""

    def __init__(self, spark: SparkSession, root: str):
        version = latest_version(spark, root)
        if version is None:
            raise FileNotFoundError(f"no committed aggregates under {root}")
        sizes = spark.read.schema("table_name string, row_count long").json(f"{root.rstrip('/')}/commits/{version}")
        found = [(r.row_count, r.table_name, spark.read.parquet(f"{version_path(root, version)}/{r.table_name}"))
                 for r in sizes.collect()]
        self.levels = {name: rows for _, name, rows in sorted(found, key=lambda f: (f[0], len(f[2].columns), f[1]))}

    def covering(self, attributes: Collection[str], where: Column | str | None = None) -> str | None:
        """The smallest aggregate that holds ``attributes`` and all that ``where`` refers to; None if none does.

        A filter on amounts judges single rows of the finance grain, so no aggregate covers it."""
        for name, rows in self.levels.items():
            # An empty table: Spark would also find dropped columns of the stored one.
            held = rows.sparkSession.createDataFrame([], StructType([f for f in rows.schema if f.name not in AMOUNTS]))
            if set(attributes) <= set(held.columns) and _resolves(held, where):
                return name
        return None


def _resolves(rows: DataFrame, where: Column | str | None) -> bool:
    """Whether Spark finds every column of ``where`` in ``rows``."""
    if where is None:
        return True
    try:
        return bool(rows.filter(F.expr(where) if isinstance(where, str) else where).columns)
    except AnalysisException:
        return False
