"""Small helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.session import work_path


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later jobs then read files that every executor can reach: nothing is computed twice, and a
    lost executor costs only its running tasks.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def set_aside(docs: DataFrame, *needed: str) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """``docs`` with numbers for the names of all columns but the ``needed`` ones, and a way back.

    An operator can then add columns under any name.  The way back takes the changed table and the
    names of new columns to return; they replace columns of ``docs`` with the same name.
    """
    names = docs.columns
    numbered = [name if name in needed else str(place) for place, name in enumerate(names)]

    def restore(table: DataFrame, *new: str) -> DataFrame:
        return table.select(*(F.col(f"`{n}`").alias(name) for n, name in zip(numbered, names) if name not in new), *new)

    return docs.toDF(*numbered), restore
