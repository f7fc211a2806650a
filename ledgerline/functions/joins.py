"""Lookup tables that many joins share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from ledgerline.functions.materialize import materialize


class Lookup:
    """A dimension, written once and read by every join that needs it.

    No join strategy is asked for: Spark knows the table's size in bytes and broadcasts
    it below its own threshold.  Above, the join shuffles, and adaptive execution splits
    a customer or NULL with very many rows.
    """

    def __init__(self, df: DataFrame):
        self.df = materialize(df)

    def use(self, *cols: Column | str) -> DataFrame:
        """The selected columns, or all of them."""
        return self.df.select(*cols) if cols else self.df
