"""Reading extracts."""

from fixture_model import erp_row, fixture_sources


def test_empty_text_counts_as_missing(spark):
    sources = fixture_sources(spark, erp_extra=[erp_row("B1", "2024-01", "Software", "OpEx", "", "  ", "-1.00")])
    cleaned = sources.blanks_as_null()
    row = cleaned.erp_transactions.filter("transaction_id = 'B1'").first()
    assert (row.customer_id, row.product_id) == (None, "  ")
    assert cleaned.erp_transactions.schema == sources.erp_transactions.schema
    assert cleaned.commentary_docs is None
