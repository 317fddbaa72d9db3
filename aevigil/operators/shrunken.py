"""Signal scores of drug and event pairs that few cases can't inflate.

A pair's ratio of reported to expected cases is uncertain when few are
expected. All ratios are taken to follow one common distribution, a mixture of
two gamma distributions, which is fitted to the counts of all combinations of
drugs and events, also those never reported. A pair's score is what its own
cases and that distribution together say about its ratio: with many cases its
own ratio, with few close to what is usual.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aevigil.functions.gamma import digamma, gamma_cdf, log_gamma
from aevigil.session import checkpoint_root

LEAST, MOST = 0.001, 1000.0
#: Pairs are fitted in classes: expected cases this close in ln, and counts of this many digits.
WIDTH, DIGITS = 0.01, 3
QUANTILE = 0.05


@dataclass(frozen=True)
class Prior:
    """A ratio follows a gamma distribution of shape1 and rate1 with probability ``weight``, else the second one."""

    weight: float
    shape1: float
    rate1: float
    shape2: float
    rate2: float

    def parts(self, cases: np.ndarray, expected: np.ndarray) -> np.ndarray:
        """ln of each part's probability of these cases, its weight included, without the factor all parts share."""
        out = []
        for weight, shape, rate in ((self.weight, self.shape1, self.rate1), (1 - self.weight, self.shape2, self.rate2)):
            seen = log_gamma(shape + cases) - log_gamma(np.array(shape)) + shape * np.log(rate / (rate + expected)) - cases * np.log(rate + expected)
            out.append(np.log(max(weight, 1e-300)) + seen)
        return np.array(out)

    def log_likelihood(self, cases: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return np.logaddexp(*self.parts(cases, expected))


def _prior(point: np.ndarray) -> Prior:
    return Prior(float(1 / (1 + np.exp(-point[0]))), *np.exp(np.clip(point[1:], np.log(LEAST), np.log(MOST))).tolist())


def highest(value: Callable[[np.ndarray], float], start: np.ndarray) -> np.ndarray:
    """Climb to a point from which a simplex of trial points finds nothing higher, begun anew until that holds."""
    best, reached = start, value(start)
    while True:
        points = [best, *(best + step for step in np.diag(np.where(best > 1, -0.7, 0.7)))]
        heights = [value(p) for p in points]
        for _ in range(400):
            order = np.argsort(heights)[::-1]
            points, heights = [points[i] for i in order], [heights[i] for i in order]
            if heights[0] - heights[-1] < 1e-3:
                break
            centre, worst = np.mean(points[:-1], axis=0), points[-1]
            tried = centre + (centre - worst)
            height = value(tried)
            if height > heights[0]:
                further = centre + 2 * (centre - worst)
                if (h := value(further)) > height:
                    tried, height = further, h
            elif height <= heights[-2]:
                tried = centre + 0.5 * ((tried if height > heights[-1] else worst) - centre)
                height = value(tried)
                if height <= heights[-1]:
                    points = [points[0], *(points[0] + 0.5 * (p - points[0]) for p in points[1:])]
                    heights = [heights[0], *(value(p) for p in points[1:])]
                    continue
            points[-1], heights[-1] = tried, height
        top = int(np.argmax(heights))
        if heights[top] < reached + 0.01:
            return points[top]
        best, reached = points[top], heights[top]


def fit_prior(cases: np.ndarray, expected: np.ndarray, number: np.ndarray, silent: np.ndarray, of_silent: np.ndarray) -> Prior:
    """The likeliest prior of ``number`` pairs with these cases, and ``of_silent`` ones that expect ``silent`` cases and have none."""
    none = np.zeros_like(silent)

    def value(point: np.ndarray) -> float:
        prior = _prior(point)
        return float(number @ prior.log_likelihood(cases, expected) + of_silent @ prior.log_likelihood(none, silent))

    starts = [(0.0, 0.2, 0.1, 2.0, 4.0), (0.3, 1.0, 1.0, 50.0, 50.0), (0.1, 0.5, 0.05, 1.0, 1.0)]
    found = [highest(value, np.array([np.log((w + 0.01) / (1 - w)), *np.log(rest)])) for w, *rest in starts]
    return _prior(max(found, key=value))


def shrunken_scores(prior: Prior) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Adds each pair's score and the ratio's lower bound."""
    shapes, rates = np.array([[prior.shape1], [prior.shape2]]), np.array([[prior.rate1], [prior.rate2]])

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            cases, expected = rows["cases"].to_numpy(float), rows["expected"].to_numpy(float)
            parts = prior.parts(cases, expected)
            share = np.exp(parts - np.logaddexp(*parts))
            shape, rate = shapes + cases, rates + expected
            low, high = np.full(len(rows), -60.0), np.log((shape / rate).max(0)) + 3 if len(rows) else np.zeros(0)
            for _ in range(50):
                middle = (low + high) / 2
                below = (share * gamma_cdf(shape, np.exp(middle) * rate)).sum(0) < QUANTILE
                low, high = np.where(below, middle, low), np.where(below, high, middle)
            yield rows.assign(score=np.exp((share * (digamma(shape) - np.log(rate))).sum(0)), lower=np.exp(high))

    return add


def shrunken_signals(cases: DataFrame) -> DataFrame:
    """Every drug and event pair with a case: its cases, expected cases, shrunken score and lower bound, and the prior.

    The score is the exponential of the expected ln of the ratio, the lower
    bound the ratio's 5% quantile. Cases without a drug or an event count
    nowhere. The fit reads classes of like pairs, whose number grows far slower
    than that of the pairs, and the numbers of drugs and events by their cases.
    The cases are counted once, as the fit and the scores both start from the pairs.
    """
    checkpoint_root(cases.sparkSession)
    pairs = cases.where("drug_name IS NOT NULL AND adverse_event IS NOT NULL").groupBy("drug_name", "adverse_event").agg(F.count(F.lit(1)).alias("cases")).checkpoint()
    drugs = pairs.groupBy("drug_name").agg(F.sum("cases").alias("of_drug"))
    events = pairs.groupBy("adverse_event").agg(F.sum("cases").alias("of_event"))
    total = pairs.agg(F.sum("cases")).first()[0] or 0
    expected = (F.col("of_drug") * F.col("of_event") / F.lit(float(total or 1))).alias("expected")
    table = pairs.join(drugs, "drug_name").join(events, "adverse_event").select("drug_name", "adverse_event", "cases", expected)

    def rounded(count: str) -> F.Column:
        unit = F.pow(F.lit(10.0), F.greatest(F.floor(F.log10(count)) - (DIGITS - 1), F.lit(0)))
        return F.round(F.col(count) / unit) * unit

    near = F.round(F.log("expected") / WIDTH)
    classes = table.groupBy(rounded("cases"), near).agg(F.avg("cases"), F.avg("expected"), F.count(F.lit(1)).cast("double"))
    seen = np.array([tuple(r)[2:] for r in classes.collect()]).reshape(-1, 3).T
    sizes = [np.array([tuple(r) for r in df.groupBy(rounded(c)).agg(F.count(F.lit(1))).collect()], float).reshape(-1, 2).T for df, c in ((drugs, "of_drug"), (events, "of_event"))]
    (drug, n_drugs), (event, n_events) = sizes
    combinations = np.outer(drug, event).ravel() / (total or 1), np.outer(n_drugs, n_events).ravel()
    # Combinations with a case are among all of them, and are taken off again.
    silent, of_silent = np.append(combinations[0], seen[1]), np.append(combinations[1], -seen[2])
    prior = fit_prior(*seen, silent, of_silent) if total else Prior(1.0, 1.0, 1.0, 1.0, 1.0)
    scored = table.mapInPandas(shrunken_scores(prior), "drug_name string, adverse_event string, cases long, expected double, score double, lower double")
    return scored.select("*", *[F.lit(v).alias(k) for k, v in zip(Prior.__dataclass_fields__, astuple(prior))])
