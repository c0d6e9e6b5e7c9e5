"""The customer panel as a stored table that each monthly delivery brings up to date.

Every delivery adds one table below ``period=<n>``: the attributes of all customers as they are
after it, and for the customers delivered, their volume and whether they are new or changed.
Months are never rewritten. Reading the panel gives every month the latest attributes, so a
correction reaches all earlier months of a customer at the price of one row.

A delivery counts once its table is complete (Spark's success marker). It is the only write, so a
run that stops before it has changed nothing, and one that stops after it has nothing left to do.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fluxcast.functions.scalars import month_index, month_number, parse_decimal_text
from fluxcast.operators.panel import ATTRIBUTES
from fluxcast.operators.stats import log_counts
from fluxcast.plans import demand
from fluxcast.session import work_path
from fluxcast.sources import store

LOG = logging.getLogger("fluxcast")

SNAPSHOT = ("customer_id long, gas string, market_domain string, sales double, zip_code int, "
            "period int, volume double, rows long, is_new boolean, is_changed boolean, delivered boolean")


def period_of_row() -> Column:
    """The month that a history row belongs to; null if its name is unknown."""
    return month_index("year", month_number("month"))


def applied_deliveries(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder of each delivery that the stored panel holds, by period, ascending."""
    periods = sorted(int(name.removeprefix("period=")) for name in store.subfolders(spark, path) if name.startswith("period="))
    found = {period: store.finished_attempt(spark, f"{path}/period={period}") for period in periods}
    return {period: folder for period, folder in found.items() if folder}


def _snapshot(spark: SparkSession, *folders: str) -> DataFrame:
    reader = spark.read.schema(SNAPSHOT)
    return reader.parquet(*folders) if folders else spark.createDataFrame([], SNAPSHOT)


def month_of_customers(delivery: DataFrame) -> DataFrame:
    """One row per customer: mean volume of its distinct rows, lowest attributes, rows with copies."""
    distinct = delivery.groupBy(*delivery.columns).agg(F.count("*").alias("copies"))
    return distinct.select(
        "customer_id", "gas", "market_domain", parse_decimal_text("sales_cr").alias("sales"), "zip_code",
        parse_decimal_text("volume").alias("volume"), "copies").groupBy("customer_id").agg(
        *(F.min(a).alias(a) for a in ATTRIBUTES), F.avg("volume").alias("volume"), F.sum("copies").alias("rows"))


def apply_delivery(spark: SparkSession, path: str, delivery: DataFrame, period: int) -> bool:
    """Bring the panel stored at ``path`` up to date with the history rows of one month.

    Returns False, and changes nothing, if the month has been applied before. Rows without a
    customer or of another month are left out and counted in the log. Months must come in order.
    """
    applied = applied_deliveries(spark, path)
    if period in applied:
        LOG.info("delivery of period %d was applied before", period)
        return False
    if applied and period < max(applied):
        raise ValueError(f"period {period} comes after period {max(applied)}")
    unusable = Observation("unusable rows")
    named, in_month = F.col("customer_id").isNotNull(), F.coalesce(period_of_row() == period, F.lit(False))
    usable = delivery.observe(unusable, F.count_if(~named).alias("null customer_id"),
                              F.count_if(named & ~in_month).alias("other or unknown month")).where(named & in_month)
    before = _snapshot(spark, *([applied[max(applied)]] if applied else [])).select("customer_id", *ATTRIBUTES).alias("b")
    month = month_of_customers(usable).alias("m")
    known, delivered = F.col("b.customer_id").isNotNull(), F.col("m.customer_id").isNotNull()
    after = {a: F.least(f"b.{a}", f"m.{a}") for a in ATTRIBUTES}
    differs = F.lit(False)
    for a in ATTRIBUTES:
        differs = differs | ~F.col(f"b.{a}").eqNullSafe(after[a])
    customers = before.join(month, F.col("b.customer_id") == F.col("m.customer_id"), "full").select(
        F.coalesce("b.customer_id", "m.customer_id").alias("customer_id"), *(after[a].alias(a) for a in ATTRIBUTES),
        F.lit(period).alias("period"), "m.volume", "m.rows", (delivered & ~known).alias("is_new"),
        (delivered & known & differs).alias("is_changed"), delivered.alias("delivered"))
    store.save(customers, f"{path}/period={period}")
    LOG.info("delivery of period %d applied; unusable rows: %s", period, unusable.get)
    return True


def stored_panel(spark: SparkSession, path: str) -> DataFrame:
    """The panel after all deliveries so far: (customer_id, period, attributes, volume)."""
    folders = list(applied_deliveries(spark, path).values())
    customers = _snapshot(spark, *folders[-1:]).select("customer_id", *ATTRIBUTES)
    months = _snapshot(spark, *folders).where("delivered").select("customer_id", "period", "volume")
    return months.join(customers, "customer_id").select("customer_id", "period", *ATTRIBUTES, "volume")


def delivery_log(spark: SparkSession, path: str) -> DataFrame:
    """What each delivery brought: usable rows, customers, new ones and those whose attributes changed."""
    months = _snapshot(spark, *applied_deliveries(spark, path).values()).where("delivered")
    return months.groupBy("period").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("customers"),
        F.count_if("is_new").alias("new_customers"), F.count_if("is_changed").alias("changed_customers"))


def refresh_demand_panel(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Apply every month of the history export that the panel stored at ``path`` lacks; returns its log.

    The export is first dealt into one folder per month, as monthly deliveries arrive. Without
    ``path`` the panel is a new one below the shared work folder.
    """
    path = path or work_path(spark, "stored_panel")
    history, _ = demand.load_demand(spark, folder)
    known = applied_deliveries(spark, path)
    missing = history.withColumn("period", period_of_row()).where(~F.coalesce(F.col("period").isin(list(known)), F.lit(False)))
    arrived = work_path(spark, "deliveries")
    missing.where("period is not null").write.partitionBy("period").parquet(arrived)
    log_counts("history rows without a known month", history.where(period_of_row().isNull()).groupBy("month").count())
    for name in sorted(store.subfolders(spark, arrived), key=lambda x: int(x.removeprefix("period="))):
        apply_delivery(spark, path, spark.read.schema(history.schema).parquet(f"{arrived}/{name}"), int(name.removeprefix("period=")))
    return delivery_log(spark, path)
