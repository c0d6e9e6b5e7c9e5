"""Connected components of a link table, by alternating star contractions on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxcast.session import materialize


#: Links that one task handles; small link tables are not spread over many tiny files.
TASK_LINKS = 200_000


def _hang_on_smallest(links: DataFrame, larger_only: bool, tasks: int) -> DataFrame:
    """Link the neighbours of every node to its smallest neighbour (or to itself if it is smaller)."""
    ways = links.select("a", "b")
    if larger_only:
        ways = ways.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    root = ways.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("root"))
    hung = ways.join(root, "a")
    moved = hung.where(F.col("b") > F.col("a")) if larger_only else hung
    out = moved.select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not larger_only:
        out = out.union(root.select("a", F.col("root").alias("b")))
    return out.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).coalesce(tasks).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b``.

    Large-star and small-star steps alternate until the links stop changing; each step is a
    join and an aggregate, so no component is ever held in one task.  Links of a node with
    itself and links with a null end are ignored; no links give no rows.
    """
    now = links.select("a", "b").where("a <> b")
    now = materialize(now.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen, tasks = None, 4 + now.count() // TASK_LINKS
    now = now.coalesce(tasks)
    while True:
        state = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.expr("xxhash64(b, a) >> 24"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        now = materialize(_hang_on_smallest(_hang_on_smallest(now, True, tasks), False, tasks).coalesce(tasks))
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
