"""Label probabilities of short chains against all labellings written out."""

from __future__ import annotations

import itertools

import numpy as np

from aevigil.llm import language_id


def test_probabilities_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    first, labels = np.array([0, 1, 5, 8]), 3
    scores, transitions = 2 * rng.normal(size=(8, labels)), 2 * rng.normal(size=(labels, labels))
    single, double = np.zeros((8, labels)), np.zeros((8, labels, labels))
    for a, b in itertools.pairwise(first):
        total = 0.0
        for chain in itertools.product(range(labels), repeat=b - a):
            weight = np.exp(sum(scores[a + i, k] for i, k in enumerate(chain)) + sum(transitions[p] for p in itertools.pairwise(chain)))
            total += weight
            for i, k in enumerate(chain):
                single[a + i, k] += weight
                if i:
                    double[a + i, chain[i - 1], k] += weight
        single[a:b] /= total
        double[a:b] /= total
    ahead, back, own = language_id.messages(scores, first, transitions)
    follows = np.setdiff1d(np.arange(8), first)
    assert np.allclose(language_id.marginals(ahead, back), single)
    assert np.allclose(language_id.pair_marginals(ahead, back, own, transitions, follows), double[follows])
