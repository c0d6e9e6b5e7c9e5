"""The monthly customer panel: typing the raw exports, densifying, lags and forward fill.

Windows here are partitioned by customer and ordered by period, so a partition never holds
more than one customer's calendar (27 months in the exports), however many rows the table has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fluxcast.functions.scalars import month_index, month_number, parse_decimal_text

ATTRIBUTES = ["gas", "market_domain", "sales", "zip_code"]


def typed_history(history: DataFrame) -> DataFrame:
    """Raw history rows with a customer and a known month, exact copies once, parsed.

    Returns customer_id, period, gas, market_domain, sales, zip_code, volume.
    """
    kept = history.where(F.col("customer_id").isNotNull() & month_number("month").isNotNull())
    return kept.distinct().select(
        "customer_id",
        month_index("year", month_number("month")).alias("period"),
        "gas", "market_domain",
        parse_decimal_text("sales_cr").alias("sales"),
        "zip_code",
        parse_decimal_text("volume").alias("volume"),
    )


def history_drop_report(history: DataFrame) -> DataFrame:
    """How many raw history rows are unusable and why: (reason, rows)."""
    reason = (F.when(F.col("customer_id").isNull(), F.lit("null customer_id"))
              .when(month_number("month").isNull(), F.lit("unknown month")))
    return (history.select(reason.alias("reason")).where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("rows")))


def typed_requests(requests: DataFrame) -> DataFrame:
    """Request rows with their period: request_id, customer_id, period and raw attributes."""
    return requests.where(month_number("month").isNotNull()).select(
        "request_id", "customer_id",
        month_index("year", month_number("month")).alias("period"),
        "gas", "market_domain", F.col("sales_cr").cast("double").alias("sales"), "zip_code",
    )


def most_frequent(df: DataFrame, col: str) -> DataFrame:
    """One row holding the most frequent non-null value of ``col`` (ties to the lowest) and its count."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.col("rows").desc(), F.col(col).asc()).limit(1)


def prepare_panel(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Raw history and requests to one typed panel keyed by (customer_id, period).

    History keys carry the mean volume of their distinct rows; request months absent from the
    history are added with a null volume. Attributes per customer are the minimum non-null value
    over its history rows (over its request rows when it has no history); a missing ZIP code
    takes the most frequent ZIP code of the requests. ``requested`` marks keys asked for in the
    requests, ``in_requests`` customers that occur there.

    Both inputs are tagged and unioned, then repartitioned once by customer: the key aggregate
    and the per-customer attribute windows reuse that partitioning without another shuffle.
    """
    raw_hist = history.where(
        F.col("customer_id").isNotNull() & month_number("month").isNotNull()).select(
        "customer_id", "year", "month", "gas", "market_domain",
        F.col("sales_cr").alias("sales_text"), F.lit(None).cast("double").alias("sales_num"),
        "zip_code", F.col("volume").alias("volume_text"), F.lit(True).alias("is_hist"))
    raw_reqs = requests.where(
        F.col("customer_id").isNotNull() & month_number("month").isNotNull()).select(
        "customer_id", "year", "month", "gas", "market_domain",
        F.lit(None).cast("string").alias("sales_text"), F.col("sales_cr").cast("double").alias("sales_num"),
        "zip_code", F.lit(None).cast("string").alias("volume_text"), F.lit(False).alias("is_hist"))
    # One shuffle by customer; dropping exact copies and every later aggregate reuse it.
    rows = raw_hist.unionByName(raw_reqs).repartition("customer_id").distinct().select(
        "customer_id",
        month_index("year", month_number("month")).alias("period"),
        "gas", "market_domain",
        F.coalesce(parse_decimal_text("sales_text"), F.col("sales_num")).alias("sales"),
        "zip_code", parse_decimal_text("volume_text").alias("volume"), "is_hist")

    keyed = rows.groupBy("customer_id", "period").agg(
        F.avg(F.when(F.col("is_hist"), F.col("volume"))).alias("volume"),
        F.max((~F.col("is_hist")).cast("int")).alias("req_key"),
        *[F.min(F.when(F.col("is_hist"), F.col(a))).alias(f"h_{a}") for a in ATTRIBUTES],
        *[F.min(F.when(~F.col("is_hist"), F.col(a))).alias(f"r_{a}") for a in ATTRIBUTES],
        F.max(F.col("is_hist").cast("int")).alias("hist_key"),
    )
    w = Window.partitionBy("customer_id")
    has_hist = F.max("hist_key").over(w) == 1
    attrs = {a: F.when(has_hist, F.min(f"h_{a}").over(w)).otherwise(F.min(f"r_{a}").over(w))
             for a in ATTRIBUTES}
    # The most frequent ZIP code is a scalar subquery: computed once, inlined, no join.
    zip_mode = most_frequent(requests, "zip_code").select("zip_code").scalar()
    panel = keyed.select(
        "customer_id", "period",
        attrs["gas"].alias("gas"), attrs["market_domain"].alias("market_domain"),
        attrs["sales"].alias("sales"), attrs["zip_code"].alias("zip_code"),
        (F.col("req_key") == 1).alias("requested"),
        (F.max("req_key").over(w) == 1).alias("in_requests"),
        "volume",
    )
    return panel.select(
        "customer_id", "period", "gas", "market_domain", "sales",
        F.coalesce(F.col("zip_code"), zip_mode).cast("int").alias("zip_code"),
        "requested", "in_requests", "volume",
    )


def labelled(panel: DataFrame) -> DataFrame:
    """Panel rows that carry a volume."""
    return panel.where(F.col("volume").isNotNull())


def customer_attributes(panel: DataFrame) -> DataFrame:
    """One row per customer with its canonical attributes and first and last period."""
    return panel.groupBy("customer_id").agg(
        *[F.min(a).alias(a) for a in ATTRIBUTES],
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.count(F.lit(1)).alias("months"),
    )


def densify(panel: DataFrame) -> DataFrame:
    """One row per month between each customer's first and last month; added rows have null volume.

    The calendar of each customer is generated from its own span (``sequence`` + ``explode``),
    so no global calendar is crossed with all customers.
    """
    spans = customer_attributes(panel)
    grid = spans.select(
        "customer_id", *ATTRIBUTES,
        F.explode(F.sequence("first_period", "last_period")).alias("period"))
    values = panel.select("customer_id", "period", "volume", F.lit(True).alias("__present"))
    out = grid.join(values, ["customer_id", "period"], "left")
    return out.select(
        "customer_id", F.col("period").cast("int").alias("period"), *ATTRIBUTES, "volume",
        F.col("__present").isNull().alias("filled"))


def _by_customer(id_col: str = "customer_id", period_col: str = "period") -> Window:
    return Window.partitionBy(id_col).orderBy(period_col)


def add_lags(df: DataFrame, cols: Sequence[str], lags: Sequence[int], id_col: str = "customer_id",
             period_col: str = "period", name: str = "{col}_lag_{k}") -> DataFrame:
    """Value exactly ``k`` periods earlier (a skipped month gives null), for every col and k.

    A range frame on the period picks the row at ``period - k`` itself, unlike ``lag``, which
    would return the previous row across a gap. All lags share one sort of each customer's rows.
    """
    w = _by_customer(id_col, period_col)
    exprs = []
    for c in cols:
        for k in lags:
            exprs.append(F.max(c).over(w.rangeBetween(-k, -k)).alias(name.format(col=c, k=k)))
    return df.select("*", *exprs)


def forward_fill(df: DataFrame, col: str, limit: int = 19, id_col: str = "customer_id",
                 period_col: str = "period", out: str | None = None) -> DataFrame:
    """Own value if present, else the latest observed value at most ``limit`` periods back.

    Filled values never feed later fills: the frame only looks at the original column.
    """
    w = _by_customer(id_col, period_col).rangeBetween(-limit, 0)
    return df.withColumn(out or f"{col}_filled", F.last(col, ignorenulls=True).over(w))


def sequence_windows(df: DataFrame, cols: Sequence[str], steps: int = 9,
                     id_col: str = "customer_id", period_col: str = "period") -> DataFrame:
    """Per row with period >= steps: an array of ``steps`` steps, oldest first, each an array of
    the ``cols`` values at ``period - steps + j``; a missing month gives nulls inside the step."""
    w = _by_customer(id_col, period_col)
    step_exprs = []
    for j in range(steps):
        back = steps - j
        step_exprs.append(F.array(*[F.max(F.col(c).cast("double")).over(w.rangeBetween(-back, -back))
                                    for c in cols]))
    out = df.select(id_col, period_col, F.array(*step_exprs).alias("steps"))
    return out.where(F.col(period_col) >= steps)


def panel_coverage(panel: DataFrame) -> DataFrame:
    """Per customer: months present, first and last period, span and missing months in the span."""
    return panel.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    ).select(
        "customer_id", "months", "first_period", "last_period",
        (F.col("last_period") - F.col("first_period") + 1).cast("int").alias("span"),
        (F.col("last_period") - F.col("first_period") + 1 - F.col("months")).cast("int").alias("missing"),
    )


def coverage_summary(coverage: DataFrame, start: int = 0, end: int = 26) -> DataFrame:
    """One row of totals over ``panel_coverage``: gaps, late starts and early ends."""
    full = end - start + 1
    return coverage.agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("months"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("missing"), F.lit(0)).cast("long").alias("missing"),
        F.count_if(F.col("missing") > 0).alias("with_gaps"),
        F.count_if(F.col("first_period") > start).alias("late_start"),
        F.count_if(F.col("last_period") < end).alias("early_end"),
        F.count_if(F.col("months") == full).alias("full"),
    )
