"""Near-duplicate documents by an exact Jaccard join of their word n-gram sets.

1. Every text becomes its set of distinct word n-grams.  Equal sets are one *node*, so copies
   cost nothing later on.
2. All sets follow one global order, the most frequent n-grams last.  Two sets can only reach
   the threshold if they share an n-gram near their beginning.  Those beginnings meet in a
   shuffle by n-gram; a task sends one row per n-gram for all its own rows that share it.
3. Every node is first compared with a few leaders that it shares many of these n-grams with.
   While this joins many nodes, those left over are compared with new leaders of the largest
   component, so that large groups of near copies cost little more than their size.
4. Only n-grams that still lie in more than one component are paired in full, and only between
   components, so no link between different texts is lost.  Beginnings must share a number of
   n-grams that follows from both sizes; the rarest of these has that many more frequent ones
   behind it, so frequent n-grams at the very end of a beginning are not paired.

Comparisons run on a prefix tree: the sets of up to ``TREE_SETS`` partners share the overlap of
their common beginnings, and subtrees whose remaining length cannot reach the threshold are cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.llm.components import components
from fluxcast.llm.shingles import mix, shingles_of, text_blocks, words_of
from fluxcast.llm.tables import read, store

#: Sets in one prefix tree; more go to further trees.
TREE_SETS = 256
#: Sets that one task looks up in a tree; for more, the tree is built again.
PROBE_SETS = 2_048
#: N-grams merged in one task of the shuffle by n-gram.
MERGE_GRAMS = 250_000
#: Nodes of an n-gram that others are compared with in one turn.
LEADERS = 4
#: Another turn follows while more than this share of the compared pairs were links.
GOING_ON = 0.25
#: Bits of the bitmap that tells which documents take part in a comparison.
SIEVE_BITS = 1 << 26
#: So many of the most frequent n-grams are put last in the global order.
LATE_GRAMS = 500_000
#: A batch reports n-grams that so many of its different sets share.
OFTEN_IN_BATCH = 2


def _sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct n-gram hashes of each text, ascending."""
    grams, bounds = shingles_of(*words_of(column), size)
    return [np.unique(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _set_id(grams: np.ndarray) -> int:
    """A 64-bit id of a whole set; equal sets have equal ids."""
    salted = mix(grams + np.uint64(len(grams)))
    folded = salted.sum(dtype=np.uint64) ^ np.bitwise_xor.reduce(salted * np.uint64(0xD6E8FEB86659FD93))
    return int(mix(np.array([folded], dtype=np.uint64)).view(np.int64)[0])


def summarize_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per document ``doc_id``, ``n`` (set size) and ``node`` (id of its set, null if empty).

    The first row of each batch also carries n-grams that several sets of the batch share
    (``often``, ``times``).
    """
    def run(batches):
        for batch in text_blocks(batches, "text"):
            sets = _sets(batch["text"], size)
            ids = [_set_id(s) if len(s) else None for s in sets]
            different = [s for s, i in {i: (s, i) for s, i in zip(sets, ids) if i is not None}.values()]
            often, times = (np.unique(np.concatenate(different), return_counts=True) if different
                            else (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
            hot = times >= OFTEN_IN_BATCH
            rest = [None] * (len(sets) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(ids, pa.int64()), pa.array([often[hot].view(np.int64), *rest], pa.list_(pa.int64())),
                 pa.array([times[hot], *rest], pa.list_(pa.int64()))], ["doc_id", "n", "node", "often", "times"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n long, node long, often array<long>, times array<long>")


def _late_grams(summary: DataFrame) -> np.ndarray:
    """The most frequent n-grams, most frequent last; at most ``LATE_GRAMS``, whatever the corpus size.

    They only decide the order in which n-grams are looked at, never which sets are linked.
    """
    pairs = summary.where("often is not null").select(F.explode(F.arrays_zip("often", "times")).alias("x"))
    top = (pairs.groupBy(F.col("x.often").alias("gram")).agg(F.sum("x.times").alias("times"))
           .orderBy(F.desc("times"), "gram").limit(LATE_GRAMS).toArrow())
    return top["gram"].to_numpy()[::-1].view(np.uint64)


def _needed(a, b, percent: int):
    """Shared n-grams with which sets of sizes ``a`` and ``b`` reach the threshold."""
    return -(-percent * (a + b) // (100 + percent))


def _common(n, m, percent: int):
    """N-grams that the beginnings of two sets must share: all that the longer rest cannot give."""
    return F.ceil((n + m) * percent / (100 + percent)) - F.ceil(F.greatest(n, m) * percent / 100) + 1


def _fewest(n, low, high, percent: int):
    """At most ``_common`` of a set of size ``n`` and any of a size from ``low`` to ``high``.

    Up to ``n`` it grows with the other size.  Beyond, it falls, but rounding can lift it by one.
    """
    return F.least(_common(n, low, percent), _common(n, high, percent) - (high > F.greatest(n, low)).cast("int"))


def shared_beginnings(docs: DataFrame, size: int, percent: int, late: np.ndarray, parts: int) -> DataFrame:
    """``gram``, ``node`` and ``n`` (set size) for n-grams at the beginning of two or more sets."""
    spark = docs.sparkSession
    order = np.argsort(late, kind="stable")
    shared = spark.sparkContext.broadcast((late[order], order))

    def run(batches):
        known, rank = shared.value
        marks = np.zeros(1 << 20, dtype=bool)
        marks[(known & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
        for batch in text_blocks(batches, "text"):
            rows = {}
            for grams in _sets(batch["text"], size):
                if len(grams):
                    rows.setdefault(_set_id(grams), grams)
            if not rows:
                continue
            firsts = []
            for grams in rows.values():
                n = len(grams)
                maybe = np.flatnonzero(marks[(grams & np.uint64((1 << 20) - 1)).astype(np.int64)])
                if len(maybe):
                    at = np.minimum(np.searchsorted(known, grams[maybe]), len(known) - 1)
                    hit = known[at] == grams[maybe]
                    places = np.full(n, -1)
                    places[maybe[hit]] = rank[at[hit]]
                    grams = grams[np.argsort(places, kind="stable")]
                firsts.append(grams[:n - -(-percent * n // 100) + 1])
            lengths = [len(x) for x in firsts]
            gram = np.concatenate(firsts)
            by = np.argsort(gram, kind="stable")
            gram = gram[by]
            node = np.repeat(np.fromiter(rows, np.int64, len(rows)), lengths)[by]
            n = np.repeat(np.array([len(x) for x in rows.values()], np.int32), lengths)[by]
            same = gram[1:] == gram[:-1]
            later = np.concatenate([[False], same])
            paired = later | np.concatenate([same, [False]])
            part = (gram >> np.uint64(34)).astype(np.int64) * parts >> 30
            heads = np.flatnonzero(~later)
            heads = heads[np.argsort(part[heads], kind="stable")]
            cuts = np.searchsorted(part[heads], np.arange(parts + 1))
            groups = [(k, heads[a:b]) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            if later.any():
                groups.append((parts + int(gram[0] % np.uint64(parts)), np.flatnonzero(later)))
            bounds = pa.array(np.cumsum([0, *(len(g) for _, g in groups)]), pa.int32())
            rows_at = np.concatenate([g for _, g in groups])
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in groups], pa.int32())]
                + [pa.ListArray.from_arrays(bounds, pa.array(x[rows_at])) for x in (gram.view(np.int64), node, n, paired)],
                ["part", "gram", "node", "n", "paired"])

    def merge(key, table):
        columns = [np.concatenate([c.values.to_numpy(zero_copy_only=False)[c.offsets[0].as_py():c.offsets[-1].as_py()]
                                   for c in table[name].chunks]) for name in ("gram", "node", "n", "paired")]
        if key[0].as_py() < parts:
            by = np.lexsort(columns[1::-1])
            columns = [c[by] for c in columns]
            gram, node, paired = columns[0], columns[1], columns[3]
            same = gram[1:] == gram[:-1]
            other = same & (node[1:] != node[:-1])
            run = np.concatenate([[0], np.cumsum(~same)])
            mixed = np.zeros(run[-1] + 1, dtype=bool)
            mixed[run[1:][other]] = True
            mixed[run[paired]] = True
            keep = mixed[run] & ~np.concatenate([[False], same & ~other])
            columns = [c[keep] for c in columns]
        return pa.table(dict(zip(("gram", "node", "n"), columns)))

    packed = docs.select("text").mapInArrow(
        run, "part int, gram array<long>, node array<long>, n array<int>, paired array<boolean>")
    return packed.groupBy("part").applyInArrow(merge, "gram long, node long, n int")


def _overlapping(probe: np.ndarray, ids: list[int], sets: list[np.ndarray], percent: int) -> list[int]:
    """Ids of the sets that reach the threshold with ``probe``, by one walk of their prefix tree.

    The sets come sorted by their n-grams.  Those with a common beginning are then neighbours, so a
    subtree is a range of the list, and its shared n-grams are compared with the probe only once.
    """
    found, subtrees = [], [(0, len(sets), 0, 0, 0)]
    while subtrees:
        low, high, depth, place, shared = subtrees.pop()
        first, last = sets[low], sets[high - 1]
        if high - low == 1:
            end = len(first)
        else:
            both = min(len(first), len(last))
            unlike = np.flatnonzero(first[depth:both] != last[depth:both])
            end = depth + int(unlike[0]) if len(unlike) else both
        if end > depth:
            at = place + np.searchsorted(probe[place:], first[depth:end])
            shared += int((probe[np.minimum(at, len(probe) - 1)] == first[depth:end])[at < len(probe)].sum())
            place = min(int(at[-1]), len(probe))
        sizes = [len(s) for s in sets[low:high]]
        if shared + min(len(probe) - place, max(sizes) - end) < _needed(len(probe), min(sizes), percent):
            continue
        if high - low == 1:
            if shared >= _needed(len(probe), end, percent):
                found.append(ids[low])
            continue
        start = low
        while start < high:
            token = sets[start][end] if len(sets[start]) > end else None
            stop = start + 1
            while stop < high and token is not None and sets[stop][end] == token:
                stop += 1
            subtrees.append((start, stop, end, place, shared))
            start = stop
    return found


def search_trees(probes: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between the probes and the members of each tree (``owner``, ``part``, ``node``)."""
    lots = probes.groupBy("owner", "part").agg(F.ceil(F.count("*") / PROBE_SETS).alias("lots"))
    asking = probes.join(lots, ["owner", "part"]).select("owner", "part", F.expr("pmod(xxhash64(node, 1), lots)").alias("lot"), "node", F.lit(True).alias("asks"))
    held = members.join(lots, ["owner", "part"]).select(
        "owner", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("lots") - 1)).alias("lot"), "node", F.lit(False).alias("asks"))

    def look_up(key, table):
        nodes, asks = table["node"].to_numpy(), table["asks"].to_numpy()
        sets = [np.asarray(x.values, dtype=np.int64).view(np.uint64) for x in table["grams"]]
        tree = [k for k in np.flatnonzero(~asks)]
        tree.sort(key=lambda k: sets[k].astype(">u8").tobytes())
        ids, kept = [int(nodes[k]) for k in tree], [sets[k] for k in tree]
        links = [(int(nodes[k]), b) for k in np.flatnonzero(asks) if tree for b in _overlapping(sets[k], ids, kept, percent) if b != nodes[k]]
        return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})

    return asking.union(held).join(sets, "node").groupBy("owner", "part", "lot").applyInArrow(look_up, "a long, b long")


def sets_of(docs: DataFrame, nodes: DataFrame, firsts: DataFrame, size: int) -> DataFrame:
    """``node`` and ``grams`` of each of the distinct ``nodes``; ``firsts`` names a document of each node.

    A bitmap of fixed size tells the tasks which documents may be needed, so that other texts are
    neither hashed nor shuffled.  Where it lets too many through, the join drops them.
    """
    bit = F.expr(f"pmod(xxhash64(doc_id), {SIEVE_BITS})")
    marked = nodes.join(firsts, "node").select((bit + 1).alias("bit"))
    pieces = marked.groupBy(F.bitmap_bucket_number("bit").alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    sieve = np.zeros(SIEVE_BITS // 8, dtype=np.uint8)
    for row in pieces.collect():
        start = (row["piece"] - 1) * len(row["bits"])
        sieve[start:start + len(row["bits"])] = np.frombuffer(row["bits"], dtype=np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(sieve)

    def run(batches):
        for batch in batches:
            bits = batch["bit"].to_numpy()
            some = batch.filter(pa.array((shared.value[bits >> 3] >> (bits & 7) & 1).astype(bool)))
            for part in text_blocks([some], "text"):
                sets = _sets(part["text"], size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                     pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "grams"])

    found = docs.select(bit.alias("bit"), "text").mapInArrow(run, "node long, grams array<long>")
    return store(found.join(nodes, "node", "left_semi").dropDuplicates(["node"]), "sets")


def _with_leaders(placed: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs of a leader ``a`` and a node ``b`` that share enough n-grams at their beginnings.

    Each n-gram has up to ``LEADERS`` leaders, drawn anew in each turn from the component that most
    of its nodes are in; the nodes of all other components are compared with them.  In the first
    turn components are null: the leaders come from all nodes and are compared with all.
    """
    drawn = [F.min(F.struct(F.xxhash64("node", F.lit(turn * LEADERS + k)), "node"))["node"] for k in range(LEADERS)]
    leaders = (placed.groupBy("gram", "component").agg(F.count("*").alias("size"), F.array_distinct(F.array(*drawn)).alias("leaders"))
               .groupBy("gram").agg(F.max_by(F.struct("component", "leaders"), F.struct("size", "component")).alias("main")))
    return (placed.join(leaders, "gram").where("component is null or component <> main.component")
            .select(F.explode("main.leaders").alias("a"), F.col("node").alias("b"), "n").where("a <> b")
            .groupBy("a", "b", "n").count().where(F.col("count") >= _common(F.col("n"), F.col("n"), percent)).select("a", "b"))


def link_documents(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Documents link when their sets of ``size``-word n-grams have a Jaccard similarity of at least
    ``percent`` hundredths; ``component_id`` is the smallest doc_id that links lead to.  A text of
    fewer words is one n-gram.  A null or blank text has no n-grams and no links: its component is
    its own doc_id.  Equal texts always link.  Rows without doc_id take part but never name a
    component unless no other row is in it (then it is null).  Other columns are ignored.
    """
    summary = store(summarize_sets(docs, size), "set-summary")
    late = _late_grams(summary)
    total = summary.agg(F.sum("n")).first()[0] or 0
    parts = 1 + total * (100 - percent) // 100 // MERGE_GRAMS
    starts = store(shared_beginnings(docs, size, percent, late, parts), "shared-beginnings")

    firsts = summary.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    def search(probes, members, name):
        probes, members = store(probes, f"{name}-probes"), store(members, f"{name}-members")
        nodes = probes.select("node").union(members.select("node")).distinct()
        return store(search_trees(probes, members, sets_of(docs, nodes, firsts, size), percent), f"{name}-links")

    def compare(pairs, name):
        pairs = store(pairs, f"{name}-pairs")
        parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / TREE_SETS).alias("parts"))
        members = pairs.join(parts, "a").select(F.col("a").alias("owner"), F.expr("pmod(xxhash64(b), parts)").alias("part"), F.col("b").alias("node"))
        return pairs, search(members.select("owner", "part", F.col("owner").alias("node")).distinct(), members, name)

    placed = starts.withColumn("component", F.lit(None).cast("long"))
    tried, links = compare(_with_leaders(placed, 0, percent), "first")
    new, asked, turn = links, tried, 0
    while True:
        groups = components(links)
        placed = starts.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        if new.count() <= GOING_ON * asked.count():
            break
        turn += 1
        asked, new = compare(_with_leaders(placed, turn, percent).join(tried, ["a", "b"], "left_anti"), "more")
        tried, links = tried.union(asked), links.union(new)

    parts = groups.groupBy("component").agg(F.ceil(F.count("*") / TREE_SETS).alias("parts"))
    spread = (placed.groupBy("gram", "component").count().groupBy("gram")
              .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("groups"), F.sum("count").alias("nodes")))
    later = F.expr("row_number() over (partition by node order by nodes desc, gram)")
    part = F.expr("pmod(xxhash64(node), coalesce(parts, 1))")
    still = (placed.join(spread, "gram").withColumn("later", later).where("groups > 1")
             .join(parts, "component", "left").withColumn("part", part))
    still = store(still.select("gram", "node", "n", "component", "part", "main", "later"), "open-beginnings")
    x = still.where("component <> main").alias("x")
    y = (still.groupBy("gram", "component", "part", "main").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.max("later").alias("later"))).alias("y")
    fewest = _fewest(F.col("x.n"), F.col("y.low"), F.col("y.high"), percent)
    fits = ((F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") != F.col("y.component"))
            & ((F.col("y.component") == F.col("y.main")) | (F.col("x.component") < F.col("y.component")))
            & (F.col("y.low") * percent <= F.col("x.n") * 100) & (F.col("x.n") * percent <= F.col("y.high") * 100)
            & (F.least("x.later", "y.later") >= fewest))
    probes = x.join(y, fits).select(F.col("y.component").alias("owner"), F.col("y.part").alias("part"), F.col("x.node").alias("node")).distinct()
    members = still.select(F.col("component").alias("owner"), "part", "node").distinct().join(probes, ["owner", "part"], "left_semi")
    groups = components(links.union(search(probes, members, "last")))

    named = (firsts.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = named.join(names, "component").select("node", "component_id")
    return summary.join(ids, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one document of every group of near copies, the one with the smallest doc_id.

    Of rows equal in doc_id and text one stays; rows without doc_id all stay.
    """
    kept = link_documents(docs, size, percent).where("doc_id = component_id").select("doc_id").distinct()
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
            .unionByName(docs.where("doc_id is null")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near copies of every document of a corpus."""
    return link_documents(read(spark, folder, "documents"))
