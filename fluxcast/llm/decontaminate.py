"""Finding benchmark items inside documents by shared word n-grams.

A place in a text counts if the window from there on, as long as the item, is similar enough.  Such
a window can lack only a certain share of the item's n-grams.  So every item is looked up by a few
more n-grams than that, the ones that the fewest items have: a window without any of them is not
similar enough, and no place is missed.  All windows around the n-grams found are compared exactly,
by word n-grams weighted with how often they occur.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.llm.shingles import shingles_of, text_blocks, words_of
from fluxcast.llm.tables import read

#: Items searched for in one pass over the documents; a longer benchmark takes more passes.
ITEMS_AT_ONCE = 20_000
BLOCK_TEXT = 1 << 19
#: N-grams of windows compared at a time; it bounds memory and changes no result.
WINDOW_GRAMS = 1 << 18


class Item:
    """An item's n-grams with their weights, and how many of them a similar window shares at least."""

    def __init__(self, number: int, grams: np.ndarray, least: float):
        self.number, self.total = number, len(grams)
        self.needed = int(np.ceil(least * len(grams) - 1e-9))
        self.grams, self.weights = np.unique(grams, return_counts=True)

    def similarity(self, grams: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Weighted Jaccard similarity with the ``counts`` n-grams from each of ``starts`` on."""
        step = np.arange(self.total)
        found = grams[np.minimum(starts[:, None] + step, len(grams) - 1)]
        place = np.minimum(np.searchsorted(self.grams, found), len(self.grams) - 1)
        hit = (self.grams[place] == found) & (step < counts[:, None])
        cell = (np.arange(len(starts))[:, None] * len(self.grams) + place)[hit]
        times = np.bincount(cell, minlength=len(starts) * len(self.grams)).reshape(len(starts), -1)
        shared = np.minimum(times, self.weights).sum(axis=1)
        return shared / (self.total + np.minimum(counts, self.total) - shared)

    def windows(self, grams: np.ndarray, bounds: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and first n-gram of all windows that hold one of the places ``found`` and enough n-grams of the item."""
        row = np.searchsorted(bounds, found, side="right") - 1
        low = np.maximum(bounds[row], found - self.total + 1)
        low[1:] = np.maximum(low[1:], found[:-1] + 1)
        sizes = found - low + 1
        starts = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        row = np.repeat(row, sizes)
        first = starts[0]
        span = grams[first:starts[-1] + self.total]
        place = np.minimum(np.searchsorted(self.grams, span), len(self.grams) - 1)
        held = np.concatenate([[0], np.cumsum(self.grams[place] == span)])
        enough = held[np.minimum(starts + self.total, bounds[row + 1]) - first] - held[starts - first] >= self.needed
        return row[enough], starts[enough]


class Benchmark:
    """Items, and the n-grams that they are looked up by."""

    def __init__(self, texts: list[str], size: int, least: float):
        """Blank items are left out."""
        grams, bounds = shingles_of(*words_of(pa.array(texts, pa.string())), size)
        self.items = [Item(int(k), grams[bounds[k]:bounds[k + 1]], least) for k in np.flatnonzero(np.diff(bounds))]
        known, holders = np.unique(np.concatenate([np.zeros(0, np.uint64), *(x.grams for x in self.items)]), return_counts=True)
        keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for k, item in enumerate(self.items):
            rarest = np.argsort(holders[np.searchsorted(known, item.grams)], kind="stable")
            some = np.searchsorted(np.cumsum(item.weights[rarest]), item.total - item.needed + 1) + 1
            keys.append(item.grams[rarest[:some]])
            owners.append(np.full(len(keys[-1]), k))
        key, owner = np.concatenate(keys), np.concatenate(owners)
        by = np.argsort(key, kind="stable")
        self.key, self.owner = key[by], owner[by]
        self.mask = np.uint64((1 << max(16, int(16 * len(key)).bit_length())) - 1)
        self.marks = np.zeros(int(self.mask) + 1, dtype=bool)
        self.marks[(key & self.mask).astype(np.int64)] = True

    def candidates(self, grams: np.ndarray):
        """(item, places of its n-grams in ``grams``) for all items that have some there."""
        maybe = np.flatnonzero(self.marks[(grams & self.mask).astype(np.int64)])
        low, high = (np.searchsorted(self.key, grams[maybe], side=side) for side in ("left", "right"))
        times = high - low
        place = np.repeat(maybe, times)
        owner = self.owner[np.arange(len(place)) + np.repeat(low - np.cumsum(times) + times, times)]
        by = np.argsort(owner, kind="stable")
        cuts = np.flatnonzero(np.diff(owner[by])) + 1
        for part in np.split(by, cuts) if len(by) else ():
            yield self.items[owner[part[0]]], place[part]


def find_items(column: pa.Array, benchmark: Benchmark, size: int, least: float):
    """Row, item number, similarity and first word of every item found in a text column, the best place each."""
    grams, bounds = shingles_of(*words_of(column), size)
    best: dict[tuple[int, int], tuple[float, int]] = {}
    for item, found in benchmark.candidates(grams):
        row, starts = item.windows(grams, bounds, found)
        step = max(1, WINDOW_GRAMS // item.total)
        for start in range(0, len(starts), step):
            rows, firsts = row[start:start + step], starts[start:start + step]
            alike = item.similarity(grams, firsts, np.minimum(bounds[rows + 1] - firsts, item.total))
            for k in np.flatnonzero(alike >= least):
                key = (int(rows[k]), item.number)
                best[key] = max(best.get(key, (0.0, 0)), (float(alike[k]), -int(firsts[k] - bounds[rows[k]])))
    return [(r, number, alike, -first) for (r, number), (alike, first) in sorted(best.items())]


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 5, least: float = 0.75) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity``, ``first_word`` for every benchmark item that a document holds.

    A place counts if a window as long as the item has a weighted ``size``-word Jaccard similarity
    of at least ``least`` with it; the best place of each document and item is returned.  Null and
    blank texts hold nothing.  Items of fewer than ``size`` words are found only as a whole document.
    Repeated documents are reported as often as they occur, repeated items once per row.  Other
    columns are ignored.  The benchmark goes to the executors in parts of ``ITEMS_AT_ONCE`` items.
    """
    spark, found = docs.sparkSession, None
    parts = -(-benchmark.count() // ITEMS_AT_ONCE) or 1
    for part in range(parts):
        rows = benchmark.where(F.expr(f"pmod(xxhash64(item_id, text), {parts}) = {part}")).select("item_id", "text").collect()
        ids = [r["item_id"] for r in rows]
        shared = spark.sparkContext.broadcast(Benchmark([r["text"] or "" for r in rows], size, least))

        def run(batches, ids=ids, shared=shared):
            for batch in text_blocks(batches, "text", BLOCK_TEXT):
                hits = find_items(batch["text"], shared.value, size, least)
                rows, numbers, alike, first = zip(*hits) if hits else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array([ids[n] for n in numbers], pa.int64()),
                     pa.array(alike, pa.float64()), pa.array(first, pa.int64())], ["doc_id", "item_id", "similarity", "first_word"])

        more = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, similarity double, first_word long")
        found = more if found is None else found.union(more)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item; documents without doc_id stay."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a corpus that holds a benchmark item, with the item."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
