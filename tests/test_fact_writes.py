"""How often, and how wide, a build writes and shuffles its facts."""

import re

from fixture_model import fixture_sources
from ledgerline.operators import marts
from ledgerline.plans import model as plans
from ledgerline.plans.model import FinanceModel


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_published_facts_are_not_written_again(spark, tmp_path, monkeypatch):
    built = FinanceModel(fixture_sources(spark))
    for name, df in built.model_tables().items():
        df.write.parquet(f"{tmp_path}/{name}")
    published = FinanceModel.from_version(spark, str(tmp_path), built.sources)
    written = []
    monkeypatch.setattr(plans, "materialize", lambda df, *_: written.append(df) or df)
    published._write_facts()
    assert not written
    assert published.actuals.count() == 9 and published.fact_plan_for_marts.count() == 3


def test_finance_grain_is_shuffled_by_keys_alone(spark):
    m = FinanceModel(fixture_sources(spark))
    fm = marts.finance_monthly_enriched(m.actuals, m.fact_plan_for_marts, m.dim_date, m.dim_account, m.dim_department,
                                        m.dim_customer, m.dim_product)
    keys = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", _plan(fm))
    assert keys and all(re.sub(r"#\d+", "", k).split(", ") == marts.FINANCE_KEYS for k in keys)
    row = fm.filter("period = '2024-01' and customer_id = 'C1' and account_category = 'Revenue'").first()
    assert (row.account_name, row.department_name, row.region) == ("Subscription Revenue", "Engineering", "West")
    assert (float(row.actual_amount), float(row.forecast_amount)) == (600.0, 660.0)
