"""Measures answered from stored aggregates equal those from the finance grain."""

import pytest
from pyspark.sql import functions as F

from fixture_model import erp_row, fixture_sources
from ledgerline import FinanceModel
from ledgerline.plans.aggregates import StoredAggregates, store_aggregates


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory):
    """The same company (made up) without and with aggregates."""
    root = str(tmp_path_factory.mktemp("aggregates"))
    sources = fixture_sources(spark, erp_extra=[erp_row("T0", "2025-01", "Software", "OpEx", None, None, None),
                                                erp_row("TX", "2025-02", "Subscription Revenue", "Revenue", "C2", "P1", "7.00")])
    plain, fast = FinanceModel(sources), FinanceModel(sources)
    store_aggregates(plain.star, root)
    fast.aggregates = StoredAggregates(spark, root)
    return plain, fast


QUESTIONS = [
    ("financial_measures", ["year", "region"], None, "region"),
    ("financial_measures", ["functional_group"], "year = 2024 and account_category = 'OpEx'", "department"),
    ("financial_measures", ["region"], lambda: F.col("revenue_stream") == "Recurring Revenue", "product"),
    ("financial_measures", ["quarter"], "product_id = 'P1' and customer_id = 'C1'", None),
    ("financial_measures", ["year"], "actual_amount > 500", None),
    ("prior_year_measures", ["period", "region"], "period = '2025-01'", "region"),
    ("opportunity_measures", ["period", "industry"], None, "customer"),
    ("top_customer_share", ["year"], "region = 'West'", "customer"),
]


@pytest.mark.parametrize("measure,by,where,level", QUESTIONS)
def test_answers_are_equal(models, measure, by, where, level):
    plain, fast = models
    where = where() if callable(where) else where
    also = ["customer_id"] if measure == "top_customer_share" else []
    assert fast.aggregates.covering([*by, *also], where) == level
    want, got = (getattr(m, measure)(by, where) for m in (plain, fast))
    assert got.dtypes == want.dtypes
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert want.count() > 0


def test_answer_does_not_read_the_finance_grain(models, spark):
    model = FinanceModel(None)
    model.aggregates = models[1].aggregates  # a model without extracts could not build its finance grain
    assert model.financial_measures(["region"]).count() == 3


def test_levels_need_the_category(spark, tmp_path):
    with pytest.raises(ValueError, match="account_category"):
        store_aggregates(spark.range(1), str(tmp_path), {"year": ["year"]})
    with pytest.raises(FileNotFoundError):
        StoredAggregates(spark, str(tmp_path))
