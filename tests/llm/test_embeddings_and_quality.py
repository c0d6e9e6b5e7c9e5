"""Whitening, hard negatives and quality rules on small made-up tables, against direct computation."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fluxcast.llm import hard_negatives, quality_rules, whitening
from tests.llm.test_text_operators import documents, prose


@pytest.mark.parametrize("vectors", [
    np.random.default_rng(1).normal(0, 100, (200, 24)), np.repeat(np.random.default_rng(2).integers(-3, 4, (5, 8)), 30, axis=0),
    np.eye(6)[np.arange(60) % 6], np.random.default_rng(3).normal(0, 1, (90, 9)) * 10.0**np.arange(-4, 5), np.zeros((3, 2)), np.ones((5, 1))])
def test_spectra_follow_every_added_vector(vectors):
    values, directions = np.zeros(vectors.shape[1]), np.eye(vectors.shape[1])
    for vector in vectors.astype(float):
        values, directions = whitening.add_vector(values, directions, vector)
    scatter = vectors.T @ vectors
    size = 1e-12 * (1 + np.abs(scatter).max())
    assert np.abs(directions.T @ directions - np.eye(len(values))).max() < 1e-12
    assert np.abs(directions * values @ directions.T - scatter).max() < size


def test_whitened_components_equal_a_direct_decomposition(spark):
    draw = np.random.default_rng(4)
    whole = (draw.normal(0, 50, (300, 6)) @ draw.normal(0, 1, (6, 6)) + 1e5).astype(int)
    rows = [(k, v.tolist(), "clash") for k, v in enumerate(whole)] + [(300, None, "clash")]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, whitened string").repartition(7)
    model = whitening.fit(table)
    done = whitening.whiten(table, model, 3)
    found = {r["vec_id"]: r for r in done.collect()}
    centred = whole - whole.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 300)
    expected = (centred @ directions / np.sqrt(values))[:, ::-1][:, :3]
    got = np.array([found[k]["whitened"] for k in range(300)])
    assert len(found) == 300 and np.allclose(model.values, values[::-1], rtol=1e-10)
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    exact = [sum((300 * int(x) - int(s)) ** 2 for x, s in zip(v, whole.sum(axis=0))) for v in whole]
    assert [found[k]["deviation"] for k in range(300)] == exact
    assert whitening.identity_error(done, 3) < 1e-9


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id long, vector array<long>")
    for table, count in ((same, 2), (same.limit(0), 0)):
        rows = whitening.whiten(table, whitening.fit(table), 3).collect()
        assert [r["whitened"] for r in rows] == [[]] * count


def mined(vectors, labels, positives=3, negatives=3):
    """Hard negatives of every tenth row by comparing everything."""
    scores, out = vectors @ vectors.T, set()
    for a in range(0, len(vectors), 10):
        order = [int(k) for k in np.lexsort((np.arange(len(vectors)), -scores[a])) if k != a]
        for p in [k for k in order if labels[k] == labels[a]][:positives]:
            fits = [k for k in order if labels[k] != labels[a] and 80 * scores[a, p] <= 100 * scores[a, k] <= 100 * scores[a, p]]
            out |= {(a, p, rank, k, int(scores[a, p]), int(scores[a, k])) for rank, k in enumerate(fits[:negatives], 1)}
    return out


@pytest.mark.parametrize("copies", [0, 200])
def test_hard_negatives_equal_brute_force_over_several_pieces(spark, monkeypatch, copies):
    for name, size in (("PIECE_ROWS", 70), ("REQUEST_ROWS", 25), ("LEAF_ROWS", 8), ("SLICE_ROWS", 5)):
        monkeypatch.setattr(hard_negatives, name, size)
    draw = np.random.default_rng(6)
    vectors, labels = draw.integers(-9, 10, (450, 5)), draw.integers(0, 4, 450)
    vectors[100:100 + copies] = vectors[7]
    rows = [(k, int(label), v.astype(float).tolist(), "clash") for k, (v, label) in enumerate(zip(vectors, labels))]
    rows += [(None, 1, [1.0] * 5, "x"), (1000, None, [1.0] * 5, "x"), (1010, 1, None, "x"), rows[20]]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<double>, area string")
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, 3, 3).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == mined(vectors, labels)


def test_hard_negatives_of_an_empty_table(spark):
    assert hard_negatives.mine(spark.createDataFrame([], "vec_id long, label int, vector array<double>"), F.col("vec_id") == 0).count() == 0


WORD = r"[^\x20\x09-\x0D]+"


def counted(text: str | None, window: int = 8) -> tuple[int, ...]:
    text = text or ""
    words, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
    runs = Counter(tuple(words[k:k + window]) for k in range(len(words) - window + 1))
    inside = {k + j for k in range(len(words) - window + 1) if runs[tuple(words[k:k + window])] > 1 for j in range(window)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_plain_counts_equal_brute_force():
    texts = [None, "", " ", "\n\n", "a\na\nA\n a\na", "\na", "a\n", "é é\né é\n", "# <b> 日本\r\n日本", "x " * 9, "x " * 8, f"{prose(1, 9)} {prose(2, 5)} {prose(1, 9)}",
             prose(3, 20) + "\n" + prose(3, 20), prose(4, 7), "a", "   "]
    found = quality_rules.base_counts(pa.array(texts))
    assert [tuple(int(c[k]) for c in found.values()) for k in range(len(texts))] == [counted(t) for t in texts]
    assert all(len(c) == 0 for c in quality_rules.base_counts(pa.array([], pa.string())).values())


def kneser_ney(texts: list[str], order: int = 5) -> dict[tuple, float]:
    """Interpolated modified Kneser-Ney probabilities of all runs of characters, from the definition.

    Where too few runs are rare, half of the count is taken off.
    """
    counts = Counter(tuple(("\0" * (order - 1) + t)[k:k + order]) for t in texts for k in range(len(t)))
    levels = [counts]
    for _ in range(order - 1):
        levels.append(Counter(run[1:] for run in levels[-1]))
    lower = {(): 1 / len(levels[-1])}
    for level in reversed(levels):
        n = [sum(c == k for c in level.values()) for k in range(5)]
        y = n[1] / max(n[1] + 2 * n[2], 1)
        off = [0, *(min(max(k - (k + 1) * y * n[k + 1] / n[k], 0), k) if n[k] and n[k + 1] else k / 2 for k in (1, 2, 3))]
        total, rest = Counter(), Counter()
        for run, c in level.items():
            total[run[:-1]] += c
            rest[run[:-1]] += off[min(c, 3)]
        lower = {run: (c - off[min(c, 3)] + rest[run[:-1]] * lower[run[1:]]) / total[run[:-1]] for run, c in level.items()}
    return lower


def test_model_gives_kneser_ney_probabilities(spark, monkeypatch):
    texts = [prose(k, 30) for k in range(40)]
    monkeypatch.setattr(quality_rules, "PIECE", 1000)
    model = quality_rules.fit(documents(spark, [*texts, None, ""]))
    expected = kneser_ney(texts)
    codes, _ = quality_rules.characters(pa.array(texts))
    padded = "".join("\0" * 4 + t for t in texts)
    for places, runs in quality_rules.runs_of(codes):
        prices = model.price(runs)
        assert np.allclose(prices, [np.log(expected[tuple(padded[p - 4:p + 1])]) for p in places], atol=1e-4)
    # All characters that can follow an unseen beginning share one whole probability.
    letters = np.unique(codes[codes > 0]).astype(np.int64)
    assert np.exp(model.price((ord("x") << 48 | ord("q") << 36 | ord("a") << 24 | ord("n") << 12) + letters)).sum() == pytest.approx(1, abs=0.01)


def test_rare_runs_fall_back_when_the_model_is_full(spark, monkeypatch):
    texts = [prose(k, 40) for k in range(30)]
    monkeypatch.setattr(quality_rules, "MODEL_RUNS", 300)
    model = quality_rules.fit(documents(spark, texts))
    assert all(len(level.hashes) <= 301 for level in model.runs)
    prices = np.concatenate([model.price(runs) for _, runs in quality_rules.runs_of(quality_rules.characters(pa.array(texts))[0])])
    assert np.isfinite(prices).all() and (prices <= 1e-5).all()


def test_room_for_runs_changes_no_judgement(spark, monkeypatch):
    # Made-up documents, two of them with the same number; some are strewn with symbols.
    texts = [prose(k, 25 + k) for k in range(60)] + [" ".join(w + "%&#$"[k % 4] * 3 for k, w in enumerate(prose(900, 80).split())), None, ""]
    docs = documents(spark, texts).withColumns({"doc_id": F.expr("if(doc_id = 1, 0, doc_id)"), "lang": F.lit("xx")})

    def judged():
        return sorted(quality_rules.judge(docs).collect(), key=lambda r: (r["doc_id"], r["n_words"]))

    whole = judged()
    monkeypatch.setattr(quality_rules, "MODEL_RUNS", 200)
    for row, expected in zip(judged(), whole, strict=True):
        assert row[:-1] == expected[:-1] and (row["perplexity"] or 0) == pytest.approx(expected["perplexity"] or 0, rel=1e-5)


def test_noise_is_rejected_and_prose_kept(spark):
    # Made-up documents; the last ones are strewn with symbols.
    texts = [prose(k, 25 + k) for k in range(200)] + [" ".join(w + "%&#$"[k % 4] * 3 for k, w in enumerate(prose(900 + s, 80).split())) for s in range(6)]
    texts += [None, "", "too short", (prose(5, 9) + "\n") * 9]
    docs = documents(spark, texts).withColumn("lang", F.expr("if(doc_id % 3 = 0, null, 'xx')"))
    rows = {r["doc_id"]: r for r in quality_rules.judge(docs).collect()}
    assert len(rows) == len(texts) and [rows[k]["base_failed"] for k in range(206, 210)] == [True] * 4
    assert not any(rows[k]["kept"] for k in range(200, 210)) and sum(rows[k]["kept"] for k in range(200)) >= 196
    assert quality_rules.judge(docs.limit(0)).count() == 0
