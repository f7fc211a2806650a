"""Recurring revenue kept, gained and lost against the same month a year earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = ["new_revenue", "expansion_revenue", "contraction_revenue", "lost_revenue"]


def revenue_retention(actuals: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per month and customer segment with any recurring revenue then or a year earlier.

    Each customer's change goes to exactly one part, so the earlier revenue and
    the four parts add up to the current revenue.  Months without a calendar
    month a year earlier are left out.
    """
    recurring = products.filter("revenue_stream = 'Recurring Revenue'").select("product_key")
    monthly = (actuals.filter("account_category = 'Revenue' and customer_key is not null and amount is not null")
               .join(recurring, "product_key", "left_semi")
               .groupBy("customer_key", "date_key").agg(F.sum("amount").alias("amount")))
    # A month's revenue is its own current figure and the prior figure of the month a year on.
    sides = F.inline(F.array(F.struct(F.col("date_key").alias("key"), F.lit(1).alias("now")),
                             F.struct((F.col("date_key") + 100).alias("key"), F.lit(0).alias("now"))))
    compared = dates.select(F.col("date_key").alias("key"), "period").join(
        dates.select((F.col("date_key") + 100).alias("key")), "key", "left_semi")
    both = (monthly.select("customer_key", "amount", sides).groupBy("customer_key", "key")
            .agg(F.coalesce(F.sum(F.when(F.col("now") == 1, F.col("amount"))), F.lit(0)).alias("current"),
                 F.coalesce(F.sum(F.when(F.col("now") == 0, F.col("amount"))), F.lit(0)).alias("prior"))
            .filter("current != 0 or prior != 0")
            .join(compared, "key").join(customers.select("customer_key", "segment"), "customer_key"))
    part = (F.when(F.col("prior") == 0, "new_revenue").when(F.col("current") == 0, "lost_revenue")
            .when(F.col("current") > F.col("prior"), "expansion_revenue").otherwise("contraction_revenue"))

    def total(amount) -> F.Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)")

    change = F.col("current") - F.col("prior")
    out = both.withColumn("part", part).groupBy("period", "segment").agg(
        total(F.col("prior")).alias("prior_revenue"),
        *[total(F.when(F.col("part") == p, change)).alias(p) for p in PARTS],
        total(F.col("current")).alias("current_revenue"))

    def share(kept) -> F.Column:
        return F.when(F.col("prior_revenue") != 0, kept.cast("double") / F.col("prior_revenue").cast("double"))

    return out.select("*", share(F.col("current_revenue") - F.col("new_revenue")).alias("net_retention_pct"),
                      share(F.col("prior_revenue") + F.col("contraction_revenue") + F.col("lost_revenue"))
                      .alias("gross_retention_pct"))
