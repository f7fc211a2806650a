"""The finance model: every layer as a lazily built DataFrame.

Layers are built on first use and shared, so one query plan reuses the same
subplans (Spark reuses their exchanges).  Dimensions are written once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.joins import Lookup
from ledgerline.functions.materialize import materialize
from ledgerline.operators import (analyses, commentary, evidence, executive, issues, marts, measures, quality, retention,
                                  star)
from ledgerline.operators.config import Thresholds
from ledgerline.plans.aggregates import StoredAggregates
from ledgerline.sources.tables import Sources, read_sources


class FinanceModel:
    """Star schema, marts, executive marts and issues over one load of the sources."""

    gate_store: str | None = None  # only for models that are built from whole extracts

    def __init__(self, sources: Sources, thresholds: Thresholds | None = None,
                 start_period: str | None = None, end_period: str | None = None):
        self.sources = sources
        self._thresholds = thresholds
        self.start_period = start_period
        self.end_period = end_period

    @classmethod
    def from_dir(cls, spark: SparkSession, directory: str, fmt: str = "parquet", **kwargs) -> "FinanceModel":
        return cls(read_sources(spark, directory, fmt), **kwargs)

    MODEL_TABLES = ("dim_date", "dim_customer", "dim_product", "dim_department", "dim_account", "fact_actuals",
                    "fact_plan", "fact_opportunities", "fact_operational_kpi")

    def model_tables(self) -> dict[str, DataFrame]:
        """The nine star-schema tables a build publishes."""
        return {name: getattr(self, name) for name in self.MODEL_TABLES}

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame], sources: Sources | None = None,
                    thresholds: Thresholds | None = None) -> "FinanceModel":
        """A model over already built star-schema tables, such as a published version.

        Layers above the star schema are derived from these tables; only the
        source-level controls and reconciliation need ``sources``.
        """
        model = cls.__new__(cls)
        model.sources = sources
        model._thresholds = thresholds if thresholds is not None or sources is not None else Thresholds()
        model.start_period = model.end_period = None
        d = model.__dict__
        d["dates"] = Lookup(tables["dim_date"])
        d["customers"] = Lookup(tables["dim_customer"])
        d["products"] = Lookup(tables["dim_product"])
        d["departments"] = Lookup(tables["dim_department"])
        d["accounts"] = Lookup(tables["dim_account"])
        d["fact_actuals"] = tables["fact_actuals"]
        d["fact_plan"] = tables["fact_plan"]
        d["fact_opportunities"] = tables["fact_opportunities"]
        d["fact_operational_kpi"] = tables["fact_operational_kpi"]
        d["actuals"] = (tables["fact_actuals"].join(model.accounts.use("account_key", "account_category"), "account_key")
                        .join(model.dates.use("date_key", "period"), "date_key"))
        d["fact_plan_for_marts"] = tables["fact_plan"].drop("plan_key")
        d["fact_operational_kpi_for_marts"] = tables["fact_operational_kpi"].drop("kpi_key")
        d["_facts_written"] = True  # the given tables hold resolved keys
        return model

    @classmethod
    def from_version(cls, spark: SparkSession, version_path: str, sources: Sources | None = None) -> "FinanceModel":
        """A model over the star-schema tables written under ``version_path``."""
        root = version_path.rstrip("/")
        return cls.from_tables({t: spark.read.parquet(f"{root}/{t}") for t in cls.MODEL_TABLES}, sources)

    _given_marts: dict[str, DataFrame] = {}

    def with_marts(self, given: dict[str, DataFrame]) -> "FinanceModel":
        """A model over the same extracts whose named marts are read instead of computed."""
        model = FinanceModel(self.sources, self._thresholds, self.start_period, self.end_period)
        model._given_marts = given
        model.__dict__.update({name: df for name, df in given.items() if name != "scenario_analysis"})
        return model

    @property
    def spark(self) -> SparkSession:
        if self.sources is not None:
            return self.sources.spark
        return self.dim_date.sparkSession

    @cached_property
    def thresholds(self) -> Thresholds:
        if self._thresholds is not None:
            return self._thresholds
        return Thresholds.from_table(self.sources.management_thresholds)

    # Dimensions -----------------------------------------------------------
    @cached_property
    def _ledger_terms(self) -> DataFrame:
        """The months and accounts that the ledger names: one pass for the calendar and the chart of accounts."""
        return materialize(self.sources.erp_transactions.select("period", "account", "account_category").distinct())

    @cached_property
    def dates(self) -> Lookup:
        return Lookup(star.dim_date(self._ledger_terms, self.start_period, self.end_period))

    @cached_property
    def customers(self) -> Lookup:
        return star.customer_lookup(self.sources.crm_customers)

    @cached_property
    def products(self) -> Lookup:
        return star.product_lookup(self.sources.product_catalog)

    @cached_property
    def departments(self) -> Lookup:
        return star.department_lookup(self.sources.department_catalog)

    @cached_property
    def accounts(self) -> Lookup:
        return star.account_lookup(self._ledger_terms)

    @property
    def dim_date(self) -> DataFrame:
        return self.dates.df

    @property
    def dim_customer(self) -> DataFrame:
        return self.customers.df

    @property
    def dim_product(self) -> DataFrame:
        return self.products.df

    @property
    def dim_department(self) -> DataFrame:
        return self.departments.df

    @property
    def dim_account(self) -> DataFrame:
        return self.accounts.df

    @cached_property
    def lookups(self) -> star.Lookups:
        return star.Lookups(self.dates, self.customers, self.products, self.departments, self.accounts)

    # Facts ----------------------------------------------------------------
    @cached_property
    def actuals(self) -> DataFrame:
        return star.fact_actuals_enriched(self.sources.erp_transactions, self.lookups)

    @cached_property
    def fact_actuals(self) -> DataFrame:
        return star.fact_actuals(self.actuals)

    @cached_property
    def plan(self) -> DataFrame:
        return star.plan_enriched(self.sources.epm_plan, self.lookups)

    @cached_property
    def fact_plan(self) -> DataFrame:
        return star.fact_plan(self.plan)

    @cached_property
    def fact_opportunities(self) -> DataFrame:
        return star.fact_opportunities(self.sources.sales_pipeline, self.lookups)

    @cached_property
    def fact_operational_kpi(self) -> DataFrame:
        return star.fact_operational_kpi(self.sources.operational_kpis, self.lookups)

    # Base marts -----------------------------------------------------------
    @cached_property
    def fm(self) -> DataFrame:
        """Finance grain with attributes; shared by most marts, so it is materialized."""
        d = self
        return marts.with_variances(materialize(marts.finance_grain(
            d.actuals, d.fact_plan_for_marts, d.dim_date, d.dim_account, d.dim_department,
            d.customers.use("customer_key", "customer_id", "customer_name", "segment", "region"),
            d.products.use("product_key", "product_id", "product_name"))))

    @cached_property
    def fact_plan_for_marts(self) -> DataFrame:
        """Plan rows with keys but without the plan key, which the marts do not need."""
        return self.plan.select(*marts.FINANCE_KEYS, "scenario_version", "plan_amount")

    @cached_property
    def finance_monthly(self) -> DataFrame:
        return marts.finance_monthly(self.fm)

    @cached_property
    def monthly_pnl(self) -> DataFrame:
        return materialize(marts.monthly_pnl(self.fm))

    @cached_property
    def customer_profitability_monthly(self) -> DataFrame:
        """Customer-month profitability; shared by the customer marts, so it is materialized."""
        return materialize(marts.customer_profitability_monthly(
            self.actuals, self.fact_operational_kpi_for_marts, self.dates.use("date_key", "period", "year"),
            self.customers.use("customer_key", "customer_id", "customer_name", "segment", "region")))

    @cached_property
    def customer_years(self) -> DataFrame:
        """Customer profitability per year, the input of every annual customer ranking."""
        return materialize(executive.customer_years(self.customer_profitability_monthly))

    @cached_property
    def fact_operational_kpi_for_marts(self) -> DataFrame:
        """KPI rows with keys but without the KPI key, which the marts do not need."""
        lk = self.lookups
        return (self.sources.operational_kpis.join(lk.period, "period")
                .join(lk.customer, "customer_id", "left")
                .join(lk.department, "department", "left"))

    @cached_property
    def regional_revenue(self) -> DataFrame:
        return materialize(marts.regional_revenue(self.fm))

    @cached_property
    def opportunity_coverage(self) -> DataFrame:
        return materialize(marts.opportunity_coverage(self.fact_opportunities, self.dates.use("date_key", "period"),
                                          self.regional_revenue))

    @cached_property
    def department_opex(self) -> DataFrame:
        return materialize(marts.department_opex(self.fm))

    @cached_property
    def reconciliation(self) -> DataFrame:
        return marts.reconciliation(self.sources.erp_transactions, self.sources.epm_plan, self.fact_actuals,
                                    self.fact_plan_for_marts, self.fm)

    # Executive marts ------------------------------------------------------
    @cached_property
    def executive_kpis(self) -> DataFrame:
        return materialize(executive.executive_kpis(self.monthly_pnl, self.fm, self.customer_profitability_monthly,
                                        self.opportunity_coverage))

    @cached_property
    def customer_segments(self) -> DataFrame:
        return materialize(executive.customer_segments(self.customer_years, self.thresholds))

    @cached_property
    def customer_concentration(self) -> DataFrame:
        return materialize(executive.customer_concentration(self.customer_profitability_monthly))

    @cached_property
    def margin_bridge(self) -> DataFrame:
        return materialize(executive.margin_bridge(self.actuals, self.products.use("product_key", "product_name"),
                                       self.customer_profitability_monthly))

    @cached_property
    def forecast_accuracy(self) -> DataFrame:
        return materialize(executive.forecast_accuracy(self.fm, self.regional_revenue, self.department_opex))

    @cached_property
    def opportunity_stage_analysis(self) -> DataFrame:
        return materialize(executive.opportunity_stage_analysis(self.fact_opportunities, self.dates.use("date_key", "period"),
                                                    self.regional_revenue))

    @cached_property
    def opex_management(self) -> DataFrame:
        return materialize(executive.opex_management(self.department_opex, self.thresholds))

    @cached_property
    def regional_scorecard(self) -> DataFrame:
        return materialize(executive.regional_scorecard(self.customer_profitability_monthly, self.regional_revenue,
                                            self.opportunity_coverage))

    def scenario_analysis(self, baseline_year: int | None = None) -> DataFrame:
        if baseline_year is None and "scenario_analysis" in self._given_marts:
            return self._given_marts["scenario_analysis"]
        return executive.scenario_analysis(self.monthly_pnl, self.sources.scenario_assumptions, baseline_year)

    # Issues ---------------------------------------------------------------
    @cached_property
    def issues_margin(self) -> DataFrame:
        return issues.issues_margin(self.executive_kpis, self.thresholds)

    @cached_property
    def issues_forecast(self) -> DataFrame:
        return issues.issues_forecast(self.forecast_accuracy, self.thresholds)

    @cached_property
    def issues_coverage(self) -> DataFrame:
        return issues.issues_coverage(self.executive_kpis, self.thresholds)

    @cached_property
    def issues_opex(self) -> DataFrame:
        return issues.issues_opex(self.opex_management, self.thresholds)

    @cached_property
    def issues_customer(self) -> DataFrame:
        return issues.issues_customer(self.customer_segments, self.thresholds)

    @cached_property
    def issues_concentration(self) -> DataFrame:
        return issues.issues_concentration(self.customer_concentration, self.thresholds)

    @cached_property
    def issue_register(self) -> DataFrame:
        return materialize(issues.issue_register(self.issues_margin, self.issues_forecast, self.issues_coverage,
                                     self.issues_opex, self.issues_customer, self.issues_concentration))

    # Analyses -------------------------------------------------------------
    def pnl_trend(self, start_period: str | None = None) -> DataFrame:
        return analyses.pnl_trend(self.monthly_pnl, start_period)

    def actual_vs_forecast(self) -> DataFrame:
        return analyses.actual_vs_forecast(self.fm)

    def actual_vs_budget(self) -> DataFrame:
        return analyses.actual_vs_budget(self.fm)

    def customer_revenue_growth(self) -> DataFrame:
        return analyses.customer_revenue_growth(self.customer_years)

    def customer_profit_ranking(self) -> DataFrame:
        return analyses.customer_profit_ranking(self.customer_years)

    def customer_margin_trend(self) -> DataFrame:
        return analyses.customer_margin_trend(self.customer_profitability_monthly)

    def product_revenue_mix(self) -> DataFrame:
        return analyses.product_revenue_mix(self.actuals, self.products.use("product_key", "product_name",
                                                                           "revenue_stream"))

    def regional_trend(self) -> DataFrame:
        return analyses.regional_trend(self.regional_revenue)

    def forecast_error_trend(self) -> DataFrame:
        return analyses.forecast_error_trend(self.regional_revenue)

    def coverage_trend(self) -> DataFrame:
        return analyses.coverage_trend(self.opportunity_coverage)

    def opex_variance_ranking(self) -> DataFrame:
        return analyses.opex_variance_ranking(self.department_opex)

    def customer_pareto(self) -> DataFrame:
        return analyses.customer_pareto(self.customer_years)

    def profitability_movers(self, year: int | None = None) -> DataFrame:
        return analyses.profitability_movers(self.customer_years, self.monthly_pnl, year)

    def operational_drivers(self) -> DataFrame:
        return analyses.operational_drivers(self.customer_years)

    def revenue_retention(self) -> DataFrame:
        return retention.revenue_retention(self.actuals, self.customers.use("customer_key", "segment"),
                                           self.products.use("product_key", "revenue_stream"),
                                           self.dates.use("date_key", "period"))

    ANALYSES = ("pnl_trend", "actual_vs_forecast", "actual_vs_budget", "customer_revenue_growth",
                "customer_profit_ranking", "customer_margin_trend", "product_revenue_mix", "regional_trend",
                "forecast_error_trend", "coverage_trend", "opex_variance_ranking", "customer_pareto",
                "profitability_movers", "operational_drivers")

    def analysis(self, name: str) -> DataFrame:
        if name not in self.ANALYSES:
            raise KeyError(name)
        return getattr(self, name)()

    # Quality controls -----------------------------------------------------
    def _write_facts(self) -> None:
        """Resolve the ledger's and the plan's keys once, for work that reads the facts many times.

        Later scans read only the columns they need; single marts do without this copy, and so do
        models over published tables, whose facts are written already."""
        written = self.__dict__
        if "_facts_written" not in written:
            written["actuals"] = materialize(self.actuals.select(*star.FACT_ACTUALS_COLUMNS, "account_category", "period"))
            written["fact_actuals"] = star.fact_actuals(self.actuals)
            written["plan"] = materialize(self.plan)
            written["fact_plan_for_marts"] = self.plan.select(*marts.FINANCE_KEYS, "scenario_version", "plan_amount")
            written["_facts_written"] = True

    def layer(self, name: str) -> DataFrame:
        """A layer of the model by its name."""
        found = getattr(self, name)
        return found() if callable(found) else found

    def _table(self, name: str) -> DataFrame:
        """An extract or a layer of the model by its name."""
        return getattr(self.sources, name) if name in self.sources.names() else self.layer(name)

    def _row_count_rules(self) -> list[quality.Rule]:
        return quality.row_count_rules({
            "actual_source_fact_row_count": ("erp_transactions", "fact_actuals"),
            "plan_source_fact_row_count": ("epm_plan", "fact_plan_for_marts"),
            "pipeline_source_fact_row_count": ("sales_pipeline", "fact_opportunities"),
            "operational_source_fact_row_count": ("operational_kpis", "fact_operational_kpi_for_marts"),
        })

    def _required_rules(self) -> list[quality.Rule]:
        return quality.required_rules("fact_actuals", "fact_plan_for_marts", "fact_opportunities",
                                      "fact_operational_kpi_for_marts")

    def _domain_rules(self) -> list[quality.Rule]:
        return quality.domain_rules("fact_plan_for_marts", "fact_opportunities", "fact_operational_kpi_for_marts",
                                    "customer_concentration", "forecast_accuracy")

    def _formula_rules(self) -> list[quality.Rule]:
        return quality.formula_rules("executive_kpis", "opportunity_stage_analysis", "scenario_analysis")

    def check_row_counts(self) -> DataFrame:
        return quality.measure(self._table, self._row_count_rules())

    def check_unique_keys(self) -> DataFrame:
        return quality.check_unique_keys([
            (self.fact_actuals, {"actual_transaction_pk_unique": "transaction_id"}),
            (self.fact_opportunities, {"pipeline_opportunity_pk_unique": "opportunity_id"}),
            (self.dim_customer, {"customer_dimension_pk_unique": "customer_key",
                                 "dim_customer_id_unique": "customer_id"}),
            (self.executive_kpis, {"executive_kpi_period_unique": "period"}),
            (self.issue_register, {"issue_register_id_unique": "issue_id"}),
            (self.dim_product, {"dim_product_id_unique": "product_id"}),
            (self.dim_department, {"dim_department_name_unique": "department_name"}),
            (self.dim_account, {"dim_account_name_unique": "account_name"}),
            (self.fact_plan, {"fact_plan_key_unique": "plan_key"}),
            (self.fact_operational_kpi, {"fact_operational_kpi_key_unique": "kpi_key"}),
        ])

    def check_grain(self) -> DataFrame:
        return quality.check_grain({
            "plan_natural_grain_unique": (self.fact_plan_for_marts, [*marts.FINANCE_KEYS, "scenario_version"]),
            "operational_kpi_natural_grain_unique": (self.fact_operational_kpi_for_marts,
                                                     ["date_key", "record_type", "customer_key", "department_key"]),
            "customer_profitability_grain_unique": (self.customer_segments, ["year", "customer_id"]),
        })

    def check_required(self) -> DataFrame:
        return quality.measure(self._table, self._required_rules())

    def check_references(self) -> DataFrame:
        from pyspark.sql import functions as F
        ref = quality.missing_references
        reg = self.issue_register
        cust, prod = self.customers.use("customer_key"), self.products.use("product_key")
        opex_entities = self.opex_management.select(
            "period", F.concat_ws(" / ", "department_name", "account_name").alias("entity"))
        frames = [
            ref(self.fact_actuals, cust, [F.col("customer_key")], ["customer_key"], "actual_customer_fk"),
            ref(self.fact_actuals, prod, [F.col("product_key")], ["product_key"], "actual_product_fk"),
            ref(self.fact_plan_for_marts, cust, [F.col("customer_key")], ["customer_key"], "plan_customer_fk"),
            ref(self.fact_plan_for_marts, prod, [F.col("product_key")], ["product_key"], "plan_product_fk"),
            ref(self.fact_opportunities, cust, [F.col("customer_key")], ["customer_key"], "pipeline_customer_fk",
                skip_null=False),
            ref(self.fact_opportunities, prod, [F.col("product_key")], ["product_key"], "pipeline_product_fk",
                skip_null=False),
            ref(reg, self.dates.use("period"), [F.col("period")], ["period"], "issue_register_valid_periods",
                skip_null=False),
            ref(reg.filter(F.col("entity_type") == "Region"), self.customers.use("region"), [F.col("entity_name")],
                ["region"], "issue_register_valid_regions", skip_null=False),
            ref(reg.filter(F.col("entity_type") == "Customer"), self.customers.use("customer_name"),
                [F.col("entity_name")], ["customer_name"], "issue_register_valid_customers", skip_null=False),
            ref(reg.filter(F.col("entity_type") == "Department / Account"), opex_entities,
                [F.col("period"), F.col("entity_name")], ["period", "entity"], "issue_register_valid_opex_entities",
                skip_null=False),
            ref(self.sources.erp_transactions, self.sources.crm_customers, [F.col("customer_id")], ["customer_id"],
                "actual_source_customer_fk"),
            ref(self.sources.erp_transactions, self.sources.product_catalog, [F.col("product_id")], ["product_id"],
                "actual_source_product_fk"),
        ]
        return quality.union_all(frames)

    def check_domains(self) -> DataFrame:
        return quality.measure(self._table, self._domain_rules())

    def check_totals(self) -> DataFrame:
        return quality.check_totals(self.reconciliation, self.executive_kpis, self.monthly_pnl,
                                    self.customer_segments, self.regional_scorecard)

    def check_formulas(self) -> DataFrame:
        return quality.measure(self._table, self._formula_rules())

    def check_expectations(self, department: str = "Engineering 0001", account: str = "Cloud Hosting") -> DataFrame:
        marts_ = [self.executive_kpis, self.customer_segments, self.customer_concentration, self.margin_bridge,
                  self.forecast_accuracy, self.opportunity_stage_analysis, self.opex_management,
                  self.regional_scorecard, self.issue_register]
        return quality.check_expectations(self.opex_management, self.scenario_analysis(), marts_,
                                          department, account)

    @cached_property
    def quality_report(self) -> DataFrame:
        self._write_facts()
        self.__dict__["reconciliation"] = materialize(self.reconciliation)  # three rows, which the gate reads too
        rules = [*self._row_count_rules(), *self._required_rules(), *self._domain_rules(), *self._formula_rules()]
        return materialize(quality.quality_report([
            quality.measure(self._table, rules), self.check_unique_keys(), self.check_grain(), self.check_references(),
            self.check_totals(), self.check_expectations()]))

    @cached_property
    def trust_gate(self) -> DataFrame:
        """The gate's one row: as stored for these extracts if ``gate_store`` names a folder, else computed."""
        if self.gate_store:
            from ledgerline.plans.store import stored_gate
            return stored_gate(self, self.gate_store)
        return quality.trust_gate(self.quality_report, self.reconciliation)

    # Prioritisation and evidence ------------------------------------------
    @cached_property
    def score_issues(self) -> DataFrame:
        return evidence.score_issues(self.issue_register)

    def issue_episodes(self) -> DataFrame:
        return issues.issue_episodes(self.score_issues, self.executive_kpis)

    def priority_issues(self, limit: int = 12) -> DataFrame:
        if limit == 12:
            return self._priority_default
        return evidence.priority_issues(self.score_issues, limit)

    @cached_property
    def _priority_default(self) -> DataFrame:
        return materialize(evidence.priority_issues(self.score_issues, 12))

    @cached_property
    def _kpi_evidence(self) -> DataFrame:
        return evidence.kpi_evidence_ordered(self.executive_kpis)

    @cached_property
    def _issue_evidence(self) -> DataFrame:
        return evidence.issue_evidence_ordered(self.priority_issues())

    def _spotlight(self, region: str = "West") -> DataFrame:
        return evidence.spotlight_evidence_ordered(self.executive_kpis, self.customer_segments, self.margin_bridge,
                                                   self.opex_management, self.regional_scorecard, region)

    @cached_property
    def _scenario_evidence(self) -> DataFrame:
        return evidence.scenario_evidence_ordered(self.executive_kpis, self.scenario_analysis())

    def kpi_evidence(self) -> DataFrame:
        return self._kpi_evidence.select(*evidence.EVIDENCE_COLUMNS)

    def issue_evidence(self) -> DataFrame:
        return self._issue_evidence.select(*evidence.EVIDENCE_COLUMNS)

    def spotlight_evidence(self, region: str = "West") -> DataFrame:
        return self._spotlight(region).select(*evidence.EVIDENCE_COLUMNS)

    def scenario_evidence(self) -> DataFrame:
        return self._scenario_evidence.select(*evidence.EVIDENCE_COLUMNS)

    def all_evidence(self, region: str = "West") -> DataFrame:
        return (self.kpi_evidence().unionByName(self.issue_evidence())
                .unionByName(self.spotlight_evidence(region)).unionByName(self.scenario_evidence()))

    def entity_catalog(self, region: str = "West") -> DataFrame:
        return evidence.entity_catalog(self.all_evidence(region), self.priority_issues())

    def evidence_package(self, region: str = "West") -> DataFrame:
        if region == "West":
            return self._package_default
        return self._package(region)

    def _package(self, region: str) -> DataFrame:
        gate = self.trust_gate  # first: where the controls run, they write the facts that all marts below read
        return evidence.evidence_package(self.executive_kpis, self._kpi_evidence, self._issue_evidence,
                                         self._spotlight(region), self._scenario_evidence, self.priority_issues(),
                                         self.entity_catalog(region), gate)

    @cached_property
    def _package_default(self) -> DataFrame:
        return materialize(self._package("West"))

    def evidence_document(self, region: str = "West") -> DataFrame:
        return evidence.evidence_document(self.evidence_package(region), self.scenario_analysis(), self.trust_gate)

    def management_summary(self) -> DataFrame:
        return evidence.management_summary(self.executive_kpis, self.monthly_pnl, self.customer_segments,
                                           self.regional_scorecard, self.opex_management, self.margin_bridge,
                                           self.scenario_analysis(), self.issue_register)

    # Commentary -----------------------------------------------------------
    def _documents(self) -> DataFrame:
        if self.sources.commentary_docs is None:
            raise ValueError("this load has no commentary documents")
        return self.sources.commentary_docs

    @cached_property
    def validate_contract(self) -> DataFrame:
        return materialize(commentary.validate_contract(self._documents()))

    @cached_property
    def _valid_documents(self) -> DataFrame:
        return materialize(commentary.valid_documents(self._documents(), self.validate_contract))

    @cached_property
    def validate_references(self) -> DataFrame:
        return commentary.validate_references(self._valid_documents, self.evidence_package())

    @cached_property
    def validate_priority(self) -> DataFrame:
        return commentary.validate_priority(self._valid_documents, self.priority_issues())

    @cached_property
    def validate_prose(self) -> DataFrame:
        return commentary.validate_prose(self._valid_documents)

    @cached_property
    def commentary_violations(self) -> DataFrame:
        return commentary.all_violations(self.validate_contract, self.validate_references, self.validate_priority,
                                         self.validate_prose)

    def commentary_verdicts(self, gate: bool | None = None) -> DataFrame:
        return commentary.commentary_verdicts(self._documents(), self.trust_gate if gate is None else gate,
                                              self.evidence_package(), self.commentary_violations,
                                              self.validate_contract)

    def resolve_commentary(self, gate: bool | None = None) -> DataFrame:
        return commentary.resolve_commentary(self._valid_documents, self.commentary_verdicts(gate),
                                             self.evidence_package())

    def released_commentary(self, gate: bool | None = None) -> DataFrame:
        return commentary.released_commentary(self._valid_documents, self.commentary_verdicts(gate),
                                              self.evidence_package())

    # Measures at any grain ------------------------------------------------
    @cached_property
    def star(self) -> DataFrame:
        """The finance grain with every dimension attribute, for measures at any grain."""
        from pyspark.sql import functions as F
        dates = self.dates.use("date_key", "month_start", "quarter", "month_number", "month_name", "fiscal_year")
        extra_customer = self.customers.use("customer_key", "industry", "account_owner", "status")
        return (self.fm.join(dates, "date_key")
                .join(self.departments.use("department_key", "functional_group"), "department_key")
                .join(extra_customer, "customer_key", "left")
                .join(self.products.use("product_key", "revenue_stream"), "product_key", "left"))

    def opportunity_star(self, date_role: str = "close") -> DataFrame:
        """Opportunities with calendar, customer and product attributes under the chosen month role."""
        if date_role not in ("close", "created"):
            raise ValueError("date_role must be 'close' or 'created'")
        key = "expected_close_date_key" if date_role == "close" else "created_date_key"
        from pyspark.sql import functions as F
        dates = self.dates.use(F.col("date_key").alias(key), "period", "year", "month_start", "quarter",
                               "month_number", "month_name", "fiscal_year")
        customers = self.customers.use("customer_key", "customer_id", "customer_name", "segment", "industry",
                                       "account_owner", "status")
        products = self.products.use("product_key", "product_id", "product_name", "revenue_stream")
        return (self.fact_opportunities.join(dates, key).join(customers, "customer_key")
                .join(products, "product_key"))

    aggregates: StoredAggregates | None = None  # answers measures where one of them covers the question

    def _measured(self, by: list[str], where, *also: str) -> DataFrame:
        """The smallest stored rows that answer for ``by`` and ``where``: an aggregate, or else the finance grain."""
        level = self.aggregates.covering([*by, *also], where) if self.aggregates else None
        return self.aggregates.levels[level] if level else self.star

    def financial_measures(self, by: list[str] | None = None, where=None) -> DataFrame:
        by = by or ["year", "region"]
        return measures.financial_measures(self._measured(by, where), by, where)

    def prior_year_measures(self, by: list[str] | None = None, where=None) -> DataFrame:
        by = by or ["period", "region"]
        return measures.prior_year_measures(self._measured(by, where), by, where)

    def opportunity_measures(self, by: list[str] | None = None, where=None, date_role: str = "close") -> DataFrame:
        by = by or ["period", "region"]
        return measures.opportunity_measures(self.opportunity_star(date_role), self._measured(by, where), by, where)

    def top_customer_share(self, by: list[str] | None = None, where=None, n: int = 10) -> DataFrame:
        by = by or ["year"]
        return measures.top_customer_share(self._measured(by, where, "customer_id"), by, where, n)
