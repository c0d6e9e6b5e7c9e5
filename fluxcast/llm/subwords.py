"""A text classifier on subwords: hashed character n-gram vectors, averaged into a linear softmax.

A word is the mean of the vectors of its n-grams, a text the mean of its words.  Vectors and
softmax are trained together in numpy, so a misspelt word that was never seen shares the n-gram
vectors of the word it stands for.  After training, every n-gram bucket has one number per
class, so scoring a text is a sum of table entries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fluxcast.llm.shingles import _BYTE, _PLACES, hash_words, mix, text_bytes, word_bounds

GRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 18
#: Every text is averaged with so many words that say nothing, so a few odd words decide little.
NEUTRAL_WORDS = 30
#: Matrix entries and distinct words handled at a time; they bound memory and change no result.
PIECE_ENTRIES, PIECE_WORDS = 1 << 20, 1 << 15
#: Word ends, as byte values that no UTF-8 text contains.
_OPEN, _CLOSE = 0xFE, 0xFF


class Sums:
    """A sparse matrix of row means: each row averages the columns listed for it, row after row.

    ``lengths`` is the number of entries of every row.  The entries are held once, for both ways.
    """

    def __init__(self, lengths: np.ndarray, column: np.ndarray, weight: np.ndarray, columns: int):
        self.lengths, self.columns = lengths, columns
        self.column, self.weight = column.astype(np.int32, copy=False), weight.astype(np.float32, copy=False)
        self.bounds = np.concatenate([[0], np.cumsum(lengths)])
        cuts = np.searchsorted(self.bounds, np.arange(PIECE_ENTRIES, self.bounds[-1], PIECE_ENTRIES))
        self.cuts = np.unique([0, *cuts, len(lengths)])

    def apply(self, values: np.ndarray, back: bool = False) -> np.ndarray:
        out = np.zeros((self.columns if back else len(self.lengths), values.shape[1]))
        for low, high in zip(self.cuts[:-1], self.cuts[1:]):
            start, end = self.bounds[low], self.bounds[high]
            column, weight, lengths = self.column[start:end], self.weight[start:end], self.lengths[low:high]
            filled = np.flatnonzero(lengths)
            for k in range(values.shape[1] if end > start else 0):
                if back:
                    out[:, k] += np.bincount(column, np.repeat(values[low:high, k], lengths) * weight, self.columns)
                else:
                    out[low + filled, k] = np.add.reduceat(values[:, k][column] * weight, self.bounds[low:high][filled] - start)
        return out.astype(np.float32)


def _gram_buckets(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, gram_bounds: np.ndarray) -> np.ndarray:
    """The buckets of all n-grams of the words that begin at ``starts``, word after word."""
    bounds = np.concatenate([[0], np.cumsum(lengths + 2)])
    letters = np.empty(bounds[-1], dtype=np.uint8)
    letters[bounds[:-1]], letters[bounds[1:] - 1] = _OPEN, _CLOSE
    inside = np.ones(len(letters), dtype=bool)
    inside[bounds[:-1]] = inside[bounds[1:] - 1] = False
    letters[inside] = data[np.flatnonzero(inside) + np.repeat(starts - bounds[:-1] - 1, lengths)]
    codes, word = _BYTE[letters], np.repeat(np.arange(len(starts), dtype=np.int32), lengths + 2)
    buckets, place = np.empty(gram_bounds[-1], dtype=np.int32), gram_bounds[:-1].copy()
    for size in GRAM_SIZES:
        counts = np.maximum(lengths + 3 - size, 0)
        if len(codes) >= size:
            sums = np.zeros(len(codes) - size + 1, dtype=np.uint64)
            for k in range(size):
                sums += codes[k:k + len(sums)] * _PLACES[k]
            sums = sums[word[:len(sums)] == word[size - 1:]]
            to = np.repeat(place - np.cumsum(counts) + counts, counts) + np.arange(len(sums))
            buckets[to] = mix(sums + np.uint64(size)) % np.uint64(BUCKETS)
            place += counts
    return buckets


def words_and_grams(column: pa.Array):
    """Distinct words of a text column with their n-gram buckets, and where they occur.

    Returns the words of all rows in order (as numbers of distinct words), each row's offsets in
    them, the buckets of all distinct words, and each word's offsets in those.
    """
    data, offsets = text_bytes(column)
    starts, ends, word_offsets = word_bounds(data, offsets)
    _, first, number = np.unique(hash_words(data, starts, ends), return_index=True, return_inverse=True)
    starts, lengths = starts[first], (ends - starts)[first]
    gram_bounds = np.concatenate([[0], np.cumsum(sum(np.maximum(lengths + 3 - size, 0) for size in GRAM_SIZES))]).astype(np.int64)
    buckets = np.empty(gram_bounds[-1], dtype=np.int32)
    for low in range(0, len(first), PIECE_WORDS):
        part = slice(low, low + PIECE_WORDS)
        here = gram_bounds[low:low + PIECE_WORDS + 1]
        buckets[here[0]:here[-1]] = _gram_buckets(data, starts[part], lengths[part], here - here[0])
    return number, word_offsets, buckets, gram_bounds


def _means(values: np.ndarray, bounds: np.ndarray, neutral: int = 0) -> np.ndarray:
    """The mean of each range of rows and ``neutral`` rows of zeros; an empty range gives 0."""
    sums = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, axis=0, dtype=np.float64)])
    return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds) + neutral, 1)[:, None]


@dataclass
class Classifier:
    """Class weights per n-gram bucket, and the weights of a text without words."""

    buckets: np.ndarray
    bias: np.ndarray

    def predict(self, column: pa.Array) -> np.ndarray:
        """Class probabilities of each text, from all of its words; a null is an empty text."""
        number, offsets, grams, bounds = words_and_grams(column)
        per_word = np.concatenate([np.zeros((0, self.buckets.shape[1])), *(
            _means(self.buckets[grams[bounds[k]:bounds[min(k + PIECE_WORDS, len(bounds) - 1)]]], bounds[k:k + PIECE_WORDS + 1] - bounds[k])
            for k in range(0, len(bounds) - 1, PIECE_WORDS))])
        return softmax(_means(per_word[number], offsets, NEUTRAL_WORDS) + self.bias)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Row-wise probabilities."""
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def _calibrate(logits: np.ndarray, labels: np.ndarray, classes: int, steps: int = 300) -> tuple[float, np.ndarray]:
    """Slope and bias with which held-back logits give the likeliest probabilities."""
    slope, bias, target = 1.0, np.zeros(classes), np.eye(classes)[labels]
    unit = np.square(logits).mean() + 1e-9
    for _ in range(steps):
        error = (softmax(slope * logits + bias) - target) / len(labels)
        slope = max(0.0, slope - float((error * logits).sum()) / unit)
        bias = bias - error.sum(axis=0)
    return slope, bias


def _even_cut(logits: np.ndarray, labels: np.ndarray) -> float:
    """The difference of two classes' logits that as many texts exceed as have label 1."""
    falling = np.sort(logits[:, 0] - logits[:, 1])
    count = min(max(int(labels.sum()), 1), len(falling) - 1)
    return -float(falling[count - 1] + falling[count]) / 2


def train(texts: pa.Array, labels: np.ndarray, classes: int, width: int = 2, steps: int = 60,
          rare: float = 1000.0, seed: int = 7, cut: float | None = None) -> Classifier:
    """Fit n-gram vectors and softmax together by accelerated gradient steps on all texts at once.

    Steps are scaled by how much each n-gram varies between texts, so that rare n-grams can carry
    a verdict; ``rare`` holds back those that few texts have.  Classes weigh the same in sum,
    however rare they are.  Every fifth text is held back to calibrate the probabilities.  With
    ``cut``, for two classes, as many held-back texts score ``cut`` or more as have label 1.
    Without texts, or with a single class, every prediction is the share of the classes.
    """
    shares = (np.bincount(labels, minlength=classes) + 0.5) / (len(labels) + 0.5 * classes)
    table, prior = np.zeros((BUCKETS, classes), np.float32), np.log(shares)
    late = np.arange(len(labels)) % 5 == 4
    if len(np.unique(labels[~late])) < 2:
        return Classifier(table, prior)
    table, bias = _fit(texts.filter(pa.array(~late)), labels[~late], classes, width, steps, rare, seed)
    logits = np.log(Classifier(table, bias).predict(texts.filter(pa.array(late))) + 1e-12)
    slope, shift = _calibrate(logits, labels[late], classes)
    if cut is not None and slope > 0 and late.sum() > 1:
        aim = _even_cut(slope * logits + shift, labels[late])
        shift = shift + np.array([0, np.log(cut / (1 - cut)) - aim])
    return Classifier((slope * table).astype(np.float32), slope * bias + shift)


def _fit(texts, labels, classes, width, steps, rare, seed) -> tuple[np.ndarray, np.ndarray]:
    """Class weights per n-gram bucket and bias, for classes of equal weight."""
    number, offsets, grams, bounds = words_and_grams(texts)
    text = np.repeat(np.arange(len(labels)), np.diff(offsets))
    lengths = np.diff(offsets) + NEUTRAL_WORDS
    pairs, times = np.unique(text * len(bounds) + number, return_counts=True)
    text, of_text = pairs // len(bounds), pairs % len(bounds)
    del number, pairs
    sizes = np.diff(bounds)
    in_texts = np.bincount(of_text, minlength=len(sizes)).astype(np.float32)
    once = np.broadcast_to(np.float32(1), len(grams))
    often = Sums(sizes, grams, once, BUCKETS).apply(in_texts[:, None], back=True)[:, 0] >= 5
    known = np.flatnonzero(often)
    place = np.zeros(BUCKETS, dtype=np.int32)
    place[known] = np.arange(len(known))
    share = np.repeat((1 / np.maximum(sizes, 1)).astype(np.float32), sizes)
    share[~often[grams]] = 0
    words = Sums(sizes, place[grams], share, len(known))
    del grams, share
    docs = Sums(np.bincount(text, minlength=len(labels)), of_text, times / lengths[text], len(sizes))
    del text, of_text, times
    random = np.random.default_rng(seed)
    cost = (1 / (classes * np.maximum(np.bincount(labels, minlength=classes), 1)))[labels][:, None].astype(np.float32)

    def ahead(vectors):
        return docs.apply(words.apply(vectors))

    def back(errors):
        return words.apply(docs.apply(errors.astype(np.float32), True), True)

    signs = random.choice([-1.0, 1.0], (len(labels), 8))
    spread = np.square(back(signs * np.sqrt(cost))).mean(axis=1, keepdims=True)
    typical = 1 / lengths.mean() / 8
    scale = np.sqrt(1 / (spread + rare * typical**2 * cost.mean())).astype(np.float32)
    probe = random.normal(0, 1, (len(known), 1)).astype(np.float32)
    for _ in range(10):
        probe = scale * back(cost * ahead(scale * probe))
        steepest = float(np.linalg.norm(probe))
        probe /= steepest
    target = np.eye(classes, dtype=np.float32)[labels]
    top = random.normal(0, 1, (width, classes)).astype(np.float32)
    top -= top.mean(axis=1, keepdims=True)
    top /= np.linalg.norm(top, 2)
    vectors, bias = np.zeros((len(known), width), np.float32), np.zeros(classes, np.float32)
    before = vectors
    for step in range(steps):
        ahead_of = vectors + step / (step + 3) * (vectors - before)
        hidden = ahead(scale * ahead_of)
        error = (softmax(hidden @ top + bias) - target) * cost
        before = vectors
        vectors = ahead_of - scale * back(error @ top.T) / steepest
        top = top - 0.1 * hidden.T @ error / (np.square(hidden).mean() + 1e-6) / width
        bias = bias - error.sum(axis=0)
    table = np.zeros((BUCKETS, classes), np.float32)
    table[known] = scale * vectors @ top
    return table, bias
