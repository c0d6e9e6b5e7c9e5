"""Ranges for forecast demand: between which volumes a customer's month will lie about four times out of five."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.operators import seasonal
from fluxcast.operators.panel import labelled
from fluxcast.plans.demand import demand_panel
from fluxcast.session import materialize

LOG = logging.getLogger("fluxcast")

#: Share of past volumes inside the range. It is above four fifths, because past volumes lie nearer than
#: future ones to a forecast that was made from them.
INSIDE = 0.85
#: The backtest learns from labels up to the first of these periods and is measured up to the second.
BACKTEST = (10, 18)


def volume_ranges(known: DataFrame, asked: DataFrame, inside: float = INSIDE) -> DataFrame:
    """``asked`` (``customer_id``, ``period``) with ``low`` and ``high``, learnt from the labelled rows ``known``.

    The range of a customer is its seasonal forecast times two factors, between which ``inside`` of all past
    volumes lay around theirs. Customers without labels get the range of all past volumes; without any
    labels at all both ends are 0.
    """
    ends = [(1 - inside) / 2, (1 + inside) / 2]
    model = seasonal.fit(known)
    ratio = F.when(F.col("prediction") > 0, F.col("volume") / F.col("prediction"))
    factors, volumes = seasonal.forecast(known, *model).agg(F.percentile_approx(ratio, ends), F.percentile_approx("volume", ends)).first()
    factors, volumes = factors or [1.0, 1.0], volumes or [0.0, 0.0]
    low, high = (F.coalesce(F.col("prediction") * float(f), F.lit(float(v))) for f, v in zip(factors, volumes))
    return seasonal.forecast(asked, *model).select("customer_id", "period", F.least(low, high).alias("low"), F.greatest(low, high).alias("high"))


def demand_forecast_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of every requested customer month, and of labelled months that a backtest hides from them.

    The share of backtest volumes within their range is logged.
    """
    panel = materialize(demand_panel(spark, folder))
    known, (last, end) = labelled(panel), BACKTEST
    requests = volume_ranges(known, panel.where("requested").select("customer_id", "period"))
    hidden = known.where(F.col("period").between(last + 1, end))
    tested = materialize(volume_ranges(known.where(F.col("period") <= last), hidden.select("customer_id", "period")))
    held = tested.join(hidden, ["customer_id", "period"]).agg(F.avg(F.col("volume").between(F.col("low"), F.col("high")).cast("int"))).first()[0]
    LOG.info("share of backtest volumes within their range: %s", held)
    parts = [rows.select(F.lit(name).alias("part"), "customer_id", "period", "low", "high") for name, rows in (("request", requests), ("backtest", tested))]
    return parts[0].unionByName(parts[1])
