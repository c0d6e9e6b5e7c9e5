"""Continuous sensor cleaning with Structured Streaming.

Readings arrive as Parquet files in a folder. Each reading is typed and filtered by the same
row rules as the batch cleaning, then deduplicated on reading_id with streaming state, so a copy
arriving in a later micro-batch adds nothing. There is no watermark: a reading is kept however
late its timestamp is, which means the state keeps every clean reading_id.  The RocksDB state store
keeps it on disk and in the checkpoint, not in executor memory.

Both outputs use the file sink, whose metadata log makes each micro-batch commit exactly once:
after a stop, restarting from the same checkpoint folders neither loses nor repeats a reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fluxcast.operators import sensors
from fluxcast.sources.tables import PLANT_SENSORS

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def readings_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw labelled readings as a stream from the Parquet files under ``source``.

    ``source`` is a folder that files arrive in, or a single Parquet file (then its folder is
    watched for files of that name only).
    """
    reader = spark.readStream.schema(PLANT_SENSORS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, source):
        parent, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(source)


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def clean_stream(raw: DataFrame) -> DataFrame:
    """Clean readings of a stream, each reading_id emitted once across all micro-batches."""
    return sensors.clean_rows(raw).dropDuplicates(["reading_id"]).select(*sensors.CLEAN_COLUMNS)


def quarantine_stream(raw: DataFrame) -> DataFrame:
    """Readings of a stream whose power text is not a number, each reading_id once."""
    return sensors.quarantine(raw).dropDuplicates(["reading_id"])


def start_clean_sensors(spark: SparkSession, source: str, out: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None
                        ) -> list[StreamingQuery]:
    """Start the cleaning stream: clean rows appended to ``out``, quarantined rows to
    ``out + '_quarantine'``; progress is kept under ``checkpoint``.

    With ``available_now`` the queries process what has arrived and stop; otherwise they run
    until stopped. Restarting with the same folders resumes where the last commit ended.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    raw = readings_stream(spark, source, max_files_per_trigger)
    queries = []
    for name, df, path in (("clean", clean_stream(raw), out),
                           ("quarantine", quarantine_stream(raw), out + "_quarantine")):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("path", path).option("checkpointLocation", f"{checkpoint}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        queries.append(writer.start())
    return queries


def run_until_caught_up(spark: SparkSession, source: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything that has arrived (one availableNow run) and return the clean table."""
    for q in start_clean_sensors(spark, source, out, checkpoint, True, max_files_per_trigger):
        q.awaitTermination()
    return spark.read.parquet(out)
