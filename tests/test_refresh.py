"""The stored panel after each delivery, after repeated ones and after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fluxcast.operators.panel import prepare_panel
from fluxcast.plans import demand, refresh


def rows_of(panel):
    return sorted(map(tuple, panel.collect()), key=repr)


@pytest.fixture(scope="module")
def history(spark, sf_small):
    return demand.load_demand(spark, sf_small)[0].where("customer_id % 7 = 0 or customer_id is null").cache()


def rebuilt(spark, sf_small, history, last):
    """The panel built in one go from the history up to a month, with missing zip codes left null."""
    requests = demand.load_demand(spark, sf_small)[1].limit(0)
    return prepare_panel(history.where(refresh.period_of_row() <= last), requests).drop("requested", "in_requests").select(
        "customer_id", "period", "gas", "market_domain", "sales", "zip_code", "volume")


def test_deliveries_add_up_to_the_panel_and_resume_after_a_stop(spark, sf_small, history, tmp_path, monkeypatch):
    path = str(tmp_path / "panel")

    def deliver(period):
        return refresh.apply_delivery(spark, path, history.where((refresh.period_of_row() == period) | F.col("customer_id").isNull()), period)

    for period in range(4):
        assert deliver(period)
    assert rows_of(refresh.stored_panel(spark, path)) == rows_of(rebuilt(spark, sf_small, history, 3))
    log = rows_of(refresh.delivery_log(spark, path))

    with monkeypatch.context() as broken:
        def stop(df, table_path):
            df.limit(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table_path}/attempt-0")
            raise KeyboardInterrupt
        broken.setattr(refresh.store, "save", stop)
        with pytest.raises(KeyboardInterrupt):
            deliver(4)
    assert rows_of(refresh.delivery_log(spark, path)) == log
    assert not deliver(3) and rows_of(refresh.delivery_log(spark, path)) == log
    assert deliver(4) and not deliver(4)
    assert rows_of(refresh.stored_panel(spark, path)) == rows_of(rebuilt(spark, sf_small, history, 4))
    with pytest.raises(ValueError):
        refresh.apply_delivery(spark, path, history, -1)


def test_corrections_reach_earlier_months(spark, tmp_path):
    path, kind = str(tmp_path / "panel"), "customer_id long, gas string, market_domain string, sales_cr string, zip_code int, year int, month string, volume string"
    first = [(1, "GAS", "B", "1,5", None, 2015, "November", "10"), (1, "GAS", "B", "1,5", None, 2015, "November", "10"), (2, "OIL", "B", "x", 5, 2015, "November", None)]
    second = [(1, "GAS", "A", "1,5", 7, 2015, "December", "4"), (1, "GAS", "B", "1,5", 9, 2015, "December", "8"), (3, None, None, None, None, 2015, "December", "1"),
              (None, "GAS", "A", "1", 1, 2015, "December", "1"), (3, "GAS", "A", "1", 1, 2015, "december", "1")]
    for period, rows in enumerate((first, second)):
        assert refresh.apply_delivery(spark, path, spark.createDataFrame(rows, kind), period)
    assert rows_of(refresh.delivery_log(spark, path)) == [(0, 3, 2, 2, 0), (1, 3, 2, 1, 1)]
    assert rows_of(refresh.stored_panel(spark, path)) == [
        (1, 0, "GAS", "A", 1.5, 7, 10.0), (1, 1, "GAS", "A", 1.5, 7, 6.0), (2, 0, "OIL", "B", None, 5, None), (3, 1, None, None, None, None, 1.0)]


def test_an_empty_store_has_an_empty_panel(spark, tmp_path):
    assert refresh.stored_panel(spark, str(tmp_path / "none")).count() == refresh.delivery_log(spark, str(tmp_path / "none")).count() == 0
