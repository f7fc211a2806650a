"""Scan the raw extracts with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.sources.schemas import SOURCE_SCHEMAS


@dataclass(frozen=True)
class Sources:
    """The raw extracts and catalogues a model is built from."""

    erp_transactions: DataFrame
    crm_customers: DataFrame
    epm_plan: DataFrame
    sales_pipeline: DataFrame
    operational_kpis: DataFrame
    department_catalog: DataFrame
    product_catalog: DataFrame
    scenario_assumptions: DataFrame
    management_thresholds: DataFrame
    commentary_docs: DataFrame | None = None

    def with_table(self, name: str, df: DataFrame) -> "Sources":
        """A copy with one table replaced, for what-if runs and fault injection."""
        return replace(self, **{name: df})

    def blanks_as_null(self) -> "Sources":
        """A copy in which an empty string is NULL, as in CSV extracts; text of blanks stays."""
        def cleaned(df: DataFrame) -> DataFrame:
            return df.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType)
                               else F.col(f.name) for f in df.schema])

        return Sources(**{n: cleaned(getattr(self, n)) for n in self.names() if getattr(self, n) is not None})

    @property
    def spark(self) -> SparkSession:
        return self.erp_transactions.sparkSession

    def names(self) -> list[str]:
        return [f.name for f in fields(self)]


def read_table(spark: SparkSession, directory: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one extract as ``<directory>/<name>.<fmt>`` with its declared schema.

    CSV extracts have a header row; an empty field is NULL and a value that does
    not parse as its declared type fails the load.
    """
    schema = SOURCE_SCHEMAS[name]
    path = f"{directory.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        return (spark.read.schema(schema)
                .option("header", True)
                .option("nullValue", "")
                .option("emptyValue", None)
                .option("mode", "FAILFAST")
                .csv(path))
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    raise ValueError(f"unsupported source format {fmt!r}")


def read_sources(spark: SparkSession, directory: str, fmt: str = "parquet",
                 with_commentary: bool = True) -> Sources:
    """Scan every extract of one load."""
    tables = {}
    for name in SOURCE_SCHEMAS:
        if name == "commentary_docs" and not with_commentary:
            continue
        tables[name] = read_table(spark, directory, name, fmt)
    return Sources(**tables)
