"""Cross-validation scores come in one row per model and fold."""

from __future__ import annotations

from fluxcast.plans import models


def test_scores_per_model_and_fold(spark, sf_small):
    rows = models.cross_validate_models(spark, sf_small, ("tree",)).collect()
    assert sorted((r["model"], r["fold"]) for r in rows) == [(m, f) for m in ("linear", "tree") for f in range(5)]
    assert all(r["mse"] > 0 and r["rows"] > 0 for r in rows)
