"""Approximate aggregates stay within their stated error of the exact answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aevigil.plans import report_queries
from aevigil.sources import tables
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_report_estimate(spark, folder):
    base = f"{data_root()}/{folder}"
    exact = {
        r.drug_name: r.n
        for r in tables.reports(spark, base).groupBy("drug_name").agg(F.count_distinct("report_id").alias("n")).collect()
    }
    got = {r.drug_name: r.distinct_reports for r in report_queries.approx_distinct_reports_by_drug(spark, base).collect()}
    assert set(got) == set(exact)
    for drug, n in exact.items():
        assert abs(got[drug] - n) <= 0.05 * n + 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_score_quantiles_rank_error(spark, folder):
    base = f"{data_root()}/{folder}"
    scores = {}
    for r in tables.reports(spark, base).select("adverse_event", "seriousness_score").collect():
        if r.seriousness_score is not None:
            scores.setdefault(r.adverse_event, []).append(r.seriousness_score)
    got = {r.adverse_event: r for r in report_queries.approx_score_quantiles_by_event(spark, base).collect()}
    assert set(got) == set(scores)
    for event, values in scores.items():
        values.sort()
        n = len(values)
        assert got[event].n == n
        for q, v in ((0.5, got[event].p50), (0.9, got[event].p90)):
            # The value covers ranks (below, below + copies] of the sorted scores.
            below = values.index(v)
            upto = n - values[::-1].index(v)
            assert below - 0.01 * n <= q * n <= upto + 0.01 * n
