"""Streaming cleaning equals batch cleaning, across stops, restarts and copies in later files."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from fluxcast.operators import sensors
from fluxcast.sources.tables import read_table
from fluxcast.streaming.sensors import run_until_caught_up


def test_stream_with_restarts_equals_batch(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "odd"), "plant_sensors")
    expected = sorted(tuple(r) for r in sensors.clean(raw).select(*sensors.CLEAN_COLUMNS).collect())
    work = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(work, "in")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    # Arrival in four files by reading_id range; the last file repeats a slice of earlier
    # readings, which must add nothing.
    chunks = [(0, 5000), (5000, 10000), (10000, 10 ** 12)]
    pieces = [raw.where((F.col("reading_id") >= lo) & (F.col("reading_id") < hi)) for lo, hi in chunks]
    pieces.append(raw.where(F.col("reading_id") < 3000))
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.parquet(os.path.join(source, f"part-{i}"))
        # Each catch-up run stops and the next one restarts from the checkpoint.
        got = run_until_caught_up(spark, source + "/*", out, ckpt)
    got_rows = sorted(tuple(r) for r in got.select(*sensors.CLEAN_COLUMNS).collect())
    assert got_rows == expected
    assert got.groupBy("reading_id").count().where("count > 1").count() == 0
