"""Equal-sized shards by histogram sort.

Rows are ordered by a key whose upper bits come from the text and whose lower bits come from the
doc_id, so equal texts lie together but a large group of them can still be cut.  Exact bytes are
counted below candidate boundaries; only the ranges that still hold a wanted cut are counted
again, more finely, until every cut meets the tolerance.  Then the rows are exchanged once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.llm.tables import read, set_aside, store

KEY_BITS = 60
#: Upper bits of the key that depend on the text alone.
TEXT_BITS = 40
#: Bits of the first histogram, and by how many each further one refines.
FIRST_BITS, MORE_BITS = 12, 6
#: A cut may be off by this share of a part's bytes.
TOLERANCE = 0.002
#: Bytes that one task sorts; a shard of more is sorted in several parts.
PART_BYTES = 256 << 20
#: At most so many parts in all, so that what the driver holds stays small.
MOST_PARTS = 4000


def with_key(docs: DataFrame) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 16) and ``sort_key``."""
    text = f"shiftrightunsigned(xxhash64(coalesce(text, '')), {64 - TEXT_BITS})"
    row = f"shiftrightunsigned(xxhash64(doc_id, 1), {64 - KEY_BITS + TEXT_BITS})"
    return (docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16)
            .withColumn("sort_key", F.expr(f"shiftleft({text}, {KEY_BITS - TEXT_BITS}) | {row}")))


def cuts(keyed: DataFrame, total: int, parts: int) -> list[int]:
    """Keys at which to cut the rows into ``parts`` ranges of near equal bytes, ascending.

    Every round counts the exact bytes of all rows in the open ranges; a round brings at most
    ``parts`` times 64 sums to the driver, whatever the number of rows.
    """
    allowed = total / parts * TOLERANCE
    found: dict[int, int] = {}
    wanted = {0: (0, [k * total / parts for k in range(1, parts)])}
    bits, step = 0, FIRST_BITS
    while wanted:
        shift, fine = KEY_BITS - bits, KEY_BITS - bits - step
        rows = keyed.where(F.shiftright("sort_key", shift).isin(list(wanted))) if bits else keyed
        counted = rows.groupBy(F.shiftright("sort_key", fine).alias("cell")).agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
        cells: dict[int, list] = {}
        for row in sorted(counted):
            cells.setdefault(row["cell"] >> step, []).append(row)
        finer: dict[int, tuple[int, list[float]]] = {}
        for parent, (below, targets) in wanted.items():
            for row in cells[parent]:
                above = below + row["size"]
                for target in [t for t in targets if below <= t < above]:
                    low_is_near = target - below <= above - target
                    if min(target - below, above - target) <= allowed or row["rows"] == 1 or not fine:
                        found[target] = (row["cell"] + (not low_is_near)) << fine
                    else:
                        finer.setdefault(row["cell"], (below, []))[1].append(target)
                below = above
        wanted, bits, step = finer, bits + step, min(MORE_BITS, fine or MORE_BITS)
    return [found[t] for t in sorted(found)]


def shard(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard).

    Shards are near equal in bytes: they differ by ``TOLERANCE``, or by single documents where
    these are larger.  Equal texts are neighbours.  A null text has no bytes but, as every row,
    16 for its record.  A null doc_id is an id like any other; repeated rows get slots of their
    own.  An empty table gives no rows.  Columns of ``docs`` with the names of new ones are replaced.
    """
    spark = docs.sparkSession
    rows, restore = set_aside(docs, "doc_id", "text")
    keyed = with_key(rows)
    slim = store(keyed.select("sort_key", "size"), "sort-keys")
    total = slim.agg(F.sum("size")).first()[0] or 0
    per_shard = max(1, min(-(-total // (shards * PART_BYTES)), MOST_PARTS // shards))
    parts = shards * per_shard
    at = cuts(slim, total, parts) if total else []
    cell_bits = KEY_BITS - FIRST_BITS
    in_cell: dict[int, list[int]] = {}
    for key in at:
        in_cell.setdefault(key >> cell_bits, []).append(key)
    before, table = 0, []
    for cell in range(1 << FIRST_BITS):
        table.append((cell, before, in_cell.get(cell, [])))
        before += len(table[-1][2])
    where = F.broadcast(spark.createDataFrame(table, "cell int, before int, keys array<long>"))

    def placed(rows):
        return (rows.join(where, F.shiftright("sort_key", cell_bits).cast("int") == F.col("cell"))
                .withColumn("part", F.expr("before + size(filter(keys, k -> k <= sort_key))")).drop("cell", "before", "keys"))

    counts = {r["part"]: r["count"] for r in placed(slim).groupBy("part").count().collect()}
    offsets, sofar = [], 0
    for part in range(parts):
        sofar = sofar if part % per_shard else 0
        offsets.append((part, sofar))
        sofar += counts.get(part, 0)
    first = F.broadcast(spark.createDataFrame(offsets, "part int, first_slot long"))
    in_order = "row_number() over (partition by part order by sort_key, doc_id)"
    slotted = (placed(keyed).join(first, "part").withColumn("slot", F.expr(f"first_slot + {in_order} - 1"))
               .withColumn("shard", F.expr(f"cast(part div {per_shard} as int)")))
    return restore(slotted, "size", "shard", "slot")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document of a corpus into one of 40 shards of near equal bytes."""
    placed = shard(read(spark, folder, "documents"), 40)
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
