"""Shrunken signal scores: gamma functions, the fitted prior, and each pair's score and bound."""

from __future__ import annotations

import math

import numpy as np

from aevigil.functions.gamma import digamma, gamma_cdf, log_gamma
from aevigil.operators.shrunken import Prior, fit_prior, shrunken_signals


def test_gamma_functions():
    x = np.array([0.001, 0.3, 1.0, 4.5, 80.0, 3000.0])
    assert np.allclose(log_gamma(x), [math.lgamma(v) for v in x], rtol=1e-11, atol=1e-11)
    assert np.allclose(digamma(x), [(math.lgamma(v * 1.0001) - math.lgamma(v * 0.9999)) / (v * 0.0002) for v in x], rtol=1e-5, atol=1e-4)
    draws = np.random.default_rng(0)
    for shape in (1.0, 2.5, 40.0, 900.0):
        sample = draws.gamma(shape, size=200_000)
        points = np.quantile(sample, [0.01, 0.05, 0.5, 0.95])
        assert np.allclose(gamma_cdf(np.full(4, shape), points), [0.01, 0.05, 0.5, 0.95], atol=3e-3)


def test_fit_finds_a_known_prior():
    rng = np.random.default_rng(1)
    true = Prior(0.2, 2.0, 0.4, 20.0, 25.0)
    n = 20_000
    ratio = np.where(rng.random(n) < true.weight, rng.gamma(true.shape1, 1 / true.rate1, n), rng.gamma(true.shape2, 1 / true.rate2, n))
    expected = np.exp(rng.normal(1, 1.2, n))
    cases = rng.poisson(ratio * expected).astype(float)
    seen = cases > 0
    found = fit_prior(cases[seen], expected[seen], np.ones(seen.sum()), expected[~seen], np.ones((~seen).sum()))
    assert found.log_likelihood(cases, expected).sum() >= true.log_likelihood(cases, expected).sum() - 1
    means = sorted([found.shape1 / found.rate1, found.shape2 / found.rate2])
    assert abs(means[0] - 0.8) < 0.1 and abs(means[1] - 5) < 0.7


def test_scores_follow_from_the_prior(spark):
    # Made-up cases: one pair far above what is usual, one reported once, and cases that count nowhere.
    rows = [(f"d{i % 12}", f"e{i % 7}") for i in range(2000)] + [("d1", "rare")] + [("d2", "e9")] * 60 + [(None, "e1"), ("d1", None)]
    found = shrunken_signals(spark.createDataFrame(rows, "drug_name string, adverse_event string")).collect()
    assert len(found) == 12 * 7 + 2 and sum(r.cases for r in found) == 2061
    rng = np.random.default_rng(3)
    for r in found[:10] + [r for r in found if r.adverse_event in ("rare", "e9")]:
        prior = Prior(r.weight, r.shape1, r.rate1, r.shape2, r.rate2)
        parts = prior.parts(np.array([r.cases]), np.array([r.expected]))[:, 0]
        first = rng.random(200_000) < 1 / (1 + np.exp(parts[1] - parts[0]))
        shape, rate = np.where(first, r.shape1, r.shape2) + r.cases, np.where(first, r.rate1, r.rate2) + r.expected
        ratio = rng.gamma(shape) / rate
        assert math.isclose(r.score, np.exp(np.log(ratio).mean()), rel_tol=0.02)
        assert math.isclose(r.lower, np.quantile(ratio, 0.05), rel_tol=0.03)
    by_event = {r.adverse_event: r.score for r in found if r.adverse_event in ("rare", "e9")}
    assert by_event["e9"] == max(r.score for r in found) > by_event["rare"]
    assert shrunken_signals(spark.createDataFrame([], "drug_name string, adverse_event string")).collect() == []
