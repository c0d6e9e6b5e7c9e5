"""Import of the two customer CSV exports, which differ in separator, decimal mark and headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.functions.scalars import parse_decimal_text
from fluxcast.sources.files import align_columns, read_text_csv

REQUEST_COLUMNS = ["request_id", "customer_id", "gas", "market_domain", "sales_cr", "zip_code", "year", "month"]
HISTORY_COLUMNS = ["CUSTOMER", "GAS_TYPE", "MARKET", "SALES", "ZIP", "CAL_YEAR", "CAL_MONTH", "volume"]


def import_exports(spark: SparkSession, history_path: str, requests_path: str) -> DataFrame:
    """Both exports as one typed table; ``source`` tells them apart.

    The history is separated by semicolons, the requests by commas.  The history's headers are
    matched to those of the requests by position.  Numbers may have a decimal comma or point;
    text that is no number gives null.  No row is dropped.
    """
    requests = read_text_csv(spark, requests_path, REQUEST_COLUMNS)
    history = align_columns(read_text_csv(spark, history_path, HISTORY_COLUMNS, ";"), REQUEST_COLUMNS[1:], skip=["volume"])
    both = history.withColumn("source", F.lit("history")).unionByName(
        requests.withColumn("source", F.lit("requests")), allowMissingColumns=True)
    return both.select(
        "source", F.col("request_id").try_cast("long").alias("request_id"), F.col("customer_id").try_cast("long").alias("customer_id"),
        "gas", "market_domain", parse_decimal_text("sales_cr").alias("sales"), F.col("zip_code").try_cast("int").alias("zip_code"),
        F.col("year").try_cast("int").alias("year"), "month", parse_decimal_text("volume").alias("volume"))
