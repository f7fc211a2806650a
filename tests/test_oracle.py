"""Marts against independently written SQL run by DuckDB over the raw tables."""

import duckdb
import pytest

from conftest import data_dir
from ledgerline import FinanceModel
from ledgerline.operators.marts import MONTHLY_PNL_SQL, RECONCILIATION_SQL


@pytest.fixture(scope="module")
def setup(spark):
    sf = data_dir("sf0.01")
    con = duckdb.connect()
    for t in ("erp_transactions", "epm_plan", "department_catalog"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf}/{t}.parquet'")
    return FinanceModel.from_dir(spark, sf), con


def test_monthly_pnl_matches_sql(setup):
    model, con = setup
    cols = ["period", "year", "revenue", "cogs", "gross_profit", "gross_margin_pct", "operating_expense",
            "operating_contribution"]
    expected = {r[0]: r for r in con.execute(MONTHLY_PNL_SQL).fetchall()}
    got = {r.period: r for r in model.monthly_pnl.collect()}
    assert set(got) == set(expected)
    for period, row in got.items():
        exp = expected[period]
        for i, c in enumerate(cols):
            if c == "gross_margin_pct":
                assert row[c] == pytest.approx(exp[i], rel=1e-12)
            else:
                assert row[c] == exp[i], (period, c)


def test_reconciliation_matches_sql(setup):
    model, con = setup
    expected = {r[0]: r for r in con.execute(RECONCILIATION_SQL).fetchall()}
    got = {r.measure: r for r in model.reconciliation.collect()}
    assert set(got) == {"Actuals", "Budget", "Forecast"}
    for m, row in got.items():
        assert (row.source_total, row.fact_total, row.mart_total) == tuple(expected[m][1:4])


def test_dimensions_match_sql(setup):
    from ledgerline.operators.star import DIM_ACCOUNT_SQL, DIM_DATE_SQL
    model, con = setup
    for df, sql in ((model.dim_date, DIM_DATE_SQL), (model.dim_account, DIM_ACCOUNT_SQL)):
        got = sorted(tuple(r) for r in df.collect())
        want = sorted(tuple(r) for r in con.execute(sql).fetchall())
        assert got == want
