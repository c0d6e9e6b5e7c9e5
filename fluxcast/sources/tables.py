"""Declared schemas of the four raw exports and a reader that applies them.

Reading with a declared schema (never inference) keeps the types stable across files and lets
the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEMAND_HISTORY = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("gas", T.StringType()),
    T.StructField("market_domain", T.StringType()),
    T.StructField("sales_cr", T.StringType()),
    T.StructField("zip_code", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.StringType()),
    T.StructField("volume", T.StringType()),
])

DEMAND_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("gas", T.StringType()),
    T.StructField("market_domain", T.StringType()),
    T.StructField("sales_cr", T.DoubleType()),
    T.StructField("zip_code", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.StringType()),
])

_SENSOR_FIELDS = [
    T.StructField("plant_id", T.StringType()),
    T.StructField("recorded_at", T.StringType()),
    T.StructField("gas_oxygen", T.DoubleType()),
    T.StructField("liquid_nitrogen", T.DoubleType()),
    T.StructField("liquid_oxygen", T.DoubleType()),
    T.StructField("liquid_argon", T.DoubleType()),
    T.StructField("cooling_water", T.DoubleType()),
]

PLANT_SENSORS = T.StructType(
    [T.StructField("reading_id", T.LongType())] + _SENSOR_FIELDS
    + [T.StructField("power", T.StringType())])

PLANT_REQUESTS = T.StructType([T.StructField("request_id", T.LongType())] + _SENSOR_FIELDS)

SCHEMAS = {
    "demand_history": DEMAND_HISTORY,
    "demand_requests": DEMAND_REQUESTS,
    "plant_sensors": PLANT_SENSORS,
    "plant_requests": PLANT_REQUESTS,
}

# The five sensor inputs, in the order the exports list them.
SENSORS = ["gas_oxygen", "liquid_nitrogen", "liquid_oxygen", "liquid_argon", "cooling_water"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its declared schema."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
