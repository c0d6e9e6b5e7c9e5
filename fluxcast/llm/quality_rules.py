"""Quality rules for text: plain counts, and how predictable the text is for a model of the whole corpus.

The model is a modified Kneser-Ney model of runs of five characters.  Spark counts the runs of all
texts and derives every shorter order, the discounts and the probabilities with joins and
aggregates; each order is then kept as one sorted array of hashes and one of probabilities, which
every task can search.  Runs that the arrays have no room for get their probabilities by a join, so
a document's perplexity doesn't depend on that room.  A document is rejected if its perplexity lies outside the band that is
usual for its language: above it is noise, below it is repetition.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxcast.llm.shingles import _PLACES, _SPACE, EXACT_LETTERS, hash_words, mix, text_blocks, text_bytes, word_bounds
from fluxcast.llm.tables import read, store

ORDER = 5
#: Bits of a character.  Characters from 3072 on share 1024 codes, so a run of five fits a long.
BITS = 12
#: Runs of one order that the shared arrays hold, at most: the most frequent ones.
MODEL_RUNS = 1 << 24
#: Distance of the perplexity band from the middle half of a language's documents, in widths of that half.
BAND = 3.0
#: Characters handled at a time; it bounds memory and changes no result.
PIECE = 1 << 22
#: Letters of average surprise that every text is averaged with, since a short text varies more.
USUAL_LETTERS = 600
#: Which character codes are letters; shared codes are.
_LETTERS = np.array([code >= 3072 or chr(code).isalpha() for code in range(1 << BITS)])
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def characters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all characters, and where each text begins; a text begins with ``ORDER - 1`` zeros."""
    data, _ = text_bytes(column)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    codes = np.where(points < 3072, np.maximum(points, 1), 3072 + points % 1024).astype(np.uint16)
    codes[(points >= 9) & (points <= 13)] = 32
    lengths = pc.fill_null(pc.utf8_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(lengths + ORDER - 1) - lengths - ORDER + 1
    padded = np.zeros(len(codes) + (ORDER - 1) * len(lengths), np.uint16)
    padded[np.arange(len(codes)) + np.repeat((np.arange(len(lengths)) + 1) * (ORDER - 1), lengths)] = codes
    return padded, starts


def runs_of(codes: np.ndarray):
    """Pieces of a text column: the places of their characters, and the run of five that ends at each."""
    for low in range(0, len(codes), PIECE):
        part = codes[max(0, low - ORDER + 1):low + PIECE].astype(np.int64)
        runs = np.zeros(max(0, len(part) - ORDER + 1), np.int64)
        for k in range(ORDER):
            runs = (runs << BITS) | part[k:k + len(runs)]
        real = part[ORDER - 1:] > 0
        yield np.flatnonzero(real) + max(low, ORDER - 1), runs[real]


def count_runs(docs: DataFrame) -> DataFrame:
    """``run`` and ``n``: how often each run of five characters occurs in column ``text``."""
    def count(batches):
        for batch in text_blocks(batches, "text", PIECE):
            for _, runs in runs_of(characters(batch["text"])[0]):
                found, times = np.unique(runs, return_counts=True)
                yield pa.RecordBatch.from_pydict({"run": found, "n": times})

    return docs.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))


class HashArray:
    """Numbers for runs, as a sorted array of hashes that the first bits of a hash lead into."""

    def __init__(self, runs: np.ndarray, values: np.ndarray):
        hashes = mix(runs.astype(np.uint64))
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], values[order].astype(np.float32)
        self.bits = np.uint64(64 - max(1, len(runs)).bit_length())
        lead = (self.hashes >> self.bits).astype(np.int64)
        counts = np.bincount(lead, minlength=1 << int(64 - self.bits))
        self.first = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        self.deepest = int(counts.max())

    def find(self, runs: np.ndarray, missing: float) -> np.ndarray:
        """The number of each run, or ``missing``."""
        out = np.full(len(runs), missing, np.float32)
        if not len(self.hashes):
            return out
        wanted = mix(runs.astype(np.uint64))
        place, left = self.first[(wanted >> self.bits).astype(np.int64)], None
        for _ in range(self.deepest):
            hit = self.hashes[np.minimum(place, len(self.hashes) - 1)] == wanted
            at = np.flatnonzero(hit)
            out[at if left is None else left[at]] = self.values[place[at]]
            rest = np.flatnonzero(~hit)
            left = rest if left is None else left[rest]
            wanted, place = wanted[rest], place[rest] + 1
        return out


@dataclass
class Model:
    """Log-probabilities of runs and log-weights of their beginnings, per order from 1 on.

    ``rare`` has the longest runs that the arrays don't hold (``run``, ``value``), or is None if they hold all.
    """

    runs: list[HashArray]
    weights: list[HashArray]
    unseen: float
    rare: DataFrame | None = None

    def price(self, runs: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log-probability of the last character of each run, given the others.

        A run that the arrays don't hold is priced by its shorter ones.
        """
        if not order:
            return np.full(len(runs), self.unseen, np.float32)
        runs = runs & ((1 << BITS * order) - 1)
        out = self.runs[order - 1].find(runs, np.nan)
        missing = np.flatnonzero(np.isnan(out))
        if len(missing):
            out[missing] = self.weights[order - 1].find(runs[missing] >> BITS, 0.0) + self.price(runs[missing], order - 1)
        return out


def _discounts(counts: DataFrame) -> tuple[list[float], int]:
    """What modified Kneser-Ney takes off runs seen once, twice and more often; and the least count in the arrays."""
    once, twice, thrice, four, total = counts.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)), F.count("*")).first()
    share = once / max(once + 2 * twice, 1)
    off = [k - (k + 1) * share * more / few if few and more else k / 2 for k, few, more in ((1, once, twice), (2, twice, thrice), (3, thrice, four))]
    least = 1 if total <= MODEL_RUNS else 1 + counts.agg(F.percentile_approx("n", 1 - MODEL_RUNS / total, 10_000)).first()[0]
    return [min(max(d, 0.0), k) for k, d in enumerate(off, 1)], least


def fit(docs: DataFrame) -> Model:
    """The model of all texts of ``docs``; without texts, every character has the same price."""
    counts = [store(count_runs(docs), "runs")]
    for order in range(ORDER - 1, 0, -1):
        # Shorter runs count by the number of different characters seen before them.
        shorter = F.col("run").bitwiseAND((1 << BITS * order) - 1)
        counts.append(store(counts[-1].groupBy(shorter.alias("run")).agg(F.count("*").alias("n")), "runs"))
    letters = counts[-1].count()
    lower, runs, weights, whole = None, [], [], True
    for table in reversed(counts):
        (one, two, more), least = _discounts(table)
        table = table.withColumn("beginning", F.shiftright("run", BITS))
        off = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        own, held = F.col("n") - off, F.col("n") >= least
        sums = table.groupBy("beginning").agg(
            F.sum("n").alias("total"), (1 - F.sum(own) / F.sum("n")).alias("weight"),
            (1 - F.sum(F.when(held, own).otherwise(0.0)) / F.sum("n")).alias("rest"))
        priced = table.join(sums, "beginning").withColumn("own", own / F.col("total"))
        if lower is None:
            priced = priced.withColumn("p", F.col("own") + F.col("weight") / letters)
        else:
            end = F.col("run").bitwiseAND((1 << BITS * len(runs)) - 1)
            priced = priced.withColumn("end", end).join(lower, "end").withColumn("p", F.col("own") + F.col("weight") * F.col("lower"))
        priced = store(priced.select("run", "p", (held & (F.col("own") > 0)).alias("held")), "prices")
        lower = priced.select(F.col("run").alias("end"), F.col("p").alias("lower"))
        kept = priced.where("held").select("run", F.log("p").alias("value")).toArrow()
        begun = sums.where("rest < 1").select(F.col("beginning").alias("run"), F.log(F.greatest("rest", F.lit(1e-9))).alias("value")).toArrow()
        runs.append(HashArray(kept["run"].to_numpy(), kept["value"].to_numpy()))
        weights.append(HashArray(begun["run"].to_numpy(), begun["value"].to_numpy()))
        whole = whole and least == 1
    rare = None if whole else priced.where("not held").select("run", F.log("p").cast("float").alias("value"))
    return Model(runs, weights, -math.log(max(letters, 1)), rare)


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many marked places lie in each text."""
    return np.diff(np.searchsorted(np.flatnonzero(marks), offsets))


def _own(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within a text."""
    return mix(hashes + (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def base_counts(column: pa.Array, window: int = 8) -> dict[str, np.ndarray]:
    """Plain counts of each text, a null being an empty one.

    Words, their characters, symbols of markup and code, lines equal to an earlier line, and words
    inside runs of ``window`` words that the text holds twice or more.
    """
    data, offsets = text_bytes(column)
    starts, ends, word_offsets = word_bounds(data, offsets)
    inner = (data & 0xC0) != 0x80
    breaks = np.union1d(np.flatnonzero(data == 10), offsets[1:] - 1) if len(data) else np.zeros(0, np.int64)
    begins = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    begins = begins[begins < len(data)]
    ends_at = breaks[np.searchsorted(breaks, begins)] if len(begins) else begins
    ends_at = ends_at + (data[ends_at] != 10)
    filled = np.searchsorted(starts, ends_at) > np.searchsorted(starts, begins)
    begins, ends_at = begins[filled], ends_at[filled]
    line_text = np.searchsorted(offsets, begins, side="right") - 1
    _, first = np.unique(_own(hash_words(data, begins, ends_at, EXACT_LETTERS), line_text), return_index=True)
    texts = len(offsets) - 1
    repeated = np.bincount(line_text, minlength=texts) - np.bincount(line_text[first], minlength=texts)

    words = hash_words(data, starts, ends, EXACT_LETTERS)
    covered = np.zeros(len(words) + 1, np.int64)
    if len(words) >= window:
        runs = np.zeros(len(words) - window + 1, np.uint64)
        for k in range(window):
            runs += words[k:k + len(runs)] * _PLACES[k]
        text = np.repeat(np.arange(texts), np.diff(word_offsets))
        places = np.flatnonzero(text[:len(runs)] == text[window - 1:])
        runs = _own(runs[places], text[places])
        ordered = np.sort(runs)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(twice):
            at = places[twice[np.minimum(np.searchsorted(twice, runs), len(twice) - 1)] == runs]
            covered[at] += 1
            covered[at + window] -= 1
    return {"n_words": np.diff(word_offsets), "word_chars": _per_text(inner & ~_SPACE[data], offsets),
            "n_symbols": _per_text(_SYMBOLS[data], offsets), "n_dup_lines": repeated,
            "n_repeat_words": _per_text(np.cumsum(covered[:-1]) > 0, word_offsets)}


def measure(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang``, the plain counts, ``letters`` and ``surprise``: the text's negative log-probability.

    ``model`` is that of ``docs`` themselves, so it has a probability for every run of their texts.
    """
    shared, whole = docs.sparkSession.sparkContext.broadcast(replace(model, rare=None)), model.rare is None

    def run(batches):
        for batch in text_blocks(batches, "text"):
            codes, starts = characters(batch["text"])
            prices, bounds = np.zeros(len(codes), np.float32), np.append(starts, len(codes))
            rare = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for places, runs in runs_of(codes):
                found = shared.value.price(runs) if whole else shared.value.runs[-1].find(runs, np.nan)
                missing = np.isnan(found)
                prices[places] = np.where(missing, 0, found)
                rare.append((places[missing], runs[missing]))
            places, runs = map(np.concatenate, zip(*rare))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "lang": batch["lang"], **base_counts(batch["text"]), "letters": _per_text(_LETTERS[codes], bounds),
                "surprise": -np.add.reduceat(prices, starts, dtype=np.float64),
                "rare": pa.ListArray.from_arrays(pa.array(np.searchsorted(places, bounds), pa.int32()), pa.array(runs))})

    kinds = ", ".join(f"{docs.schema[name].name} {docs.schema[name].dataType.simpleString()}" for name in ("doc_id", "lang"))
    rows = docs.select("doc_id", "lang", "text").mapInArrow(
        run, f"{kinds}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, letters long, surprise double, "
             "rare array<long>")
    if whole:
        return rows.drop("rare")
    rows = store(rows.withColumn("row", F.monotonically_increasing_id()), "partly_priced")
    more = rows.select("row", F.explode("rare").alias("run")).join(model.rare, "run").groupBy("row").agg(F.sum("value").alias("more"))
    return rows.join(more, "row", "left").withColumn("surprise", F.col("surprise") - F.coalesce("more", F.lit(0.0))).drop("row", "rare", "more")


def judge(docs: DataFrame, band: float = BAND) -> DataFrame:
    """One row per document with its counts, ``perplexity`` per letter, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in repeated runs of eight.
    ``kept``: not so, and the perplexity lies inside the band of the document's language, which is
    drawn around the documents that pass the plain rules.  A null language is one of its own.
    Perplexity is taken per letter, so strewn symbols and digits raise it; a text without letters has none.
    ``docs`` has ``doc_id``, ``lang`` and ``text``; other columns are ignored.
    """
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    rows = store(measure(docs, fit(docs)).withColumn("base_failed", failed), "measured")
    same, sound = F.col("lang").eqNullSafe(F.col("of")), rows.where("not base_failed")
    mean = sound.groupBy(F.col("lang").alias("of")).agg(F.expr("sum(surprise) / greatest(sum(letters), 1)").alias("mean"))
    own = (F.col("surprise") + USUAL_LETTERS * F.col("mean")) / (F.col("letters") + USUAL_LETTERS)
    quarters = sound.join(mean, same).groupBy("of").agg(F.percentile_approx(own, [0.25, 0.75], 10_000).alias("quarters"), F.first("mean").alias("mean"))
    low, high = F.col("quarters")[0], F.col("quarters")[1]
    usual = own.between(low - band * (high - low), high + band * (high - low))
    return rows.join(quarters, same, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"),
        F.exp(F.try_divide("surprise", "letters")).alias("perplexity"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules applied to all documents."""
    return judge(read(spark, folder, "documents"))
