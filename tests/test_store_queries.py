"""Jobs over the summary store against a replay in plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest
from aevigil.plans import store_queries
from aevigil.plans.summary_set import SUMMARIZED
from aevigil.schema import LONG_KEYS, STREAM_SUMMARIES
from aevigil.sources import tables
from tests.conftest import data_root


def long_rows(summaries, layout):
    """{(summary, drug, event, month, measure): value} of a replay."""
    out = {}
    for (name, key), values in summaries.rows().items():
        of = dict(zip(STREAM_SUMMARIES[name].keys, key))
        for (measure, _), value in zip(STREAM_SUMMARIES[name].measures, values):
            if measure in dict(layout[name].measures):
                out[name, *(of.get(k) for k in LONG_KEYS), measure] = value
    return out


def test_a_landing_period_keeps_only_what_summaries_need(spark):
    reports = tables.reports(spark, f"{data_root()}/sf0.001")
    months = store_queries.landing_months(reports)
    assert {tuple(rows.columns) for rows in months.values()} == {tuple(SUMMARIZED)}
    assert sum(rows.count() for rows in months.values()) == reports.count()
