"""Customer jobs: why demand changed within a year, and whose rows lost their customer number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.functions.scalars import month_index, month_number, parse_decimal_text
from fluxcast.operators import panel as P
from fluxcast.plans.demand import demand_panel, load_demand

#: The same seven months a year apart; the later ones are the last with labels for all customers.
BEFORE, AFTER = (0, 6), (12, 18)


def demand_change_by_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Change of labelled volume per market and gas, split into customers won, lost, buying more and less."""
    in_before, in_after = (F.col("period").between(*span) for span in (BEFORE, AFTER))
    customers = (P.labelled(demand_panel(spark, folder)).where(in_before | in_after)
                 .groupBy("customer_id", "market_domain", "gas")
                 .agg(F.sum(F.when(in_before, F.col("volume"))).alias("before"), F.sum(F.when(in_after, F.col("volume"))).alias("after")))
    won, lost = F.col("before").isNull(), F.col("after").isNull()
    change = F.coalesce("after", F.lit(0.0)) - F.coalesce("before", F.lit(0.0))
    stayed = ~won & ~lost

    def total(kind, value=change):
        return F.coalesce(F.sum(F.when(kind, value)), F.lit(0.0))

    return customers.groupBy("market_domain", "gas").agg(
        total(~won, F.col("before")).alias("before_volume"), total(~lost, F.col("after")).alias("after_volume"),
        total(won).alias("won"), total(lost).alias("lost"), total(stayed & (change > 0)).alias("more"), total(stayed & (change < 0)).alias("less"),
        F.count_if(won).alias("customers_won"), F.count_if(lost).alias("customers_lost"))


def restore_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """History rows without a customer number, with the customer that their attributes point to.

    A customer fits if its sales figure is the same, no other known attribute contradicts and it
    has no row of its own in that month. ``customer_id`` is null unless exactly one fits.
    """
    history = load_demand(spark, folder)[0]
    raw = history.columns
    lost = (history.where(F.col("customer_id").isNull() & month_number("month").isNotNull()).distinct()
            .select(F.struct(*raw).alias("row"), parse_decimal_text("sales_cr").alias("sales"), month_index("year", month_number("month")).alias("period")))
    typed = P.typed_history(history)
    customers = typed.groupBy("customer_id").agg(*(F.min(a).alias(a) for a in P.ATTRIBUTES)).withColumnRenamed("sales", "figure")
    own = typed.select(F.col("customer_id").alias("owner"), F.col("period").alias("taken")).distinct()
    fits = F.col("sales") == F.col("figure")
    for name in ("gas", "market_domain", "zip_code"):
        fits = fits & F.coalesce(F.col("row")[name] == F.col(name), F.lit(True))
    found = (lost.join(customers, fits, "left")
             .join(own, (F.col("customer_id") == F.col("owner")) & (F.col("period") == F.col("taken")), "left"))
    free = F.when(F.col("owner").isNull(), F.col("customer_id"))
    return found.groupBy("row", "sales", "period").agg(F.count(free).alias("matches"), F.min(free).alias("only")).select(
        "row.gas", "row.market_domain", "sales", "row.zip_code", "period", parse_decimal_text("row.volume").alias("volume"),
        "matches", F.when(F.col("matches") == 1, F.col("only")).alias("customer_id"))
