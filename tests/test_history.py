"""The history of summary values against the state of every single day."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from aevigil.operators.history import summaries_on, summary_history
from aevigil.schema import STREAM_SUMMARIES
from aevigil.sources import tables
from tests.conftest import data_root
from tests.replay import Summaries

KEYS = ("drug_name", "adverse_event", "report_month")


def long_rows(summaries):
    """{(summary, three keys, measure): value}, as the long form names them."""
    out = {}
    for table, spec in STREAM_SUMMARIES.items():
        for key, values in summaries.tables[table].items():
            named = dict(zip(spec.keys, key))
            for (measure, _), value in zip(spec.measures, values, strict=True):
                out[(table, *(named.get(k) for k in KEYS), measure)] = float(value)
    return out


def test_every_day_equals_the_replay(spark):
    reports = tables.reports(spark, f"{data_root()}/odd").where("landed_at < '2023-11-01'")
    days = defaultdict(list)
    for r in reports.collect():
        days[r.landed_at.astimezone(dt.timezone.utc).date()].append(r.asDict())
    runs = defaultdict(list)
    state = Summaries()
    for day in sorted(days):
        state.replay(days[day])
        for key, value in long_rows(state).items():
            if not runs[key] or runs[key][-1][1] != value:
                runs[key].append((day, value))
    expected = set()
    for key, values in runs.items():
        ends = [start - dt.timedelta(days=1) for start, _ in values[1:]] + [None]
        expected |= {(*key, value, start, end) for (start, value), end in zip(values, ends)}
    history = summary_history(reports)
    found = [tuple(r) for r in history.collect()]
    assert len(found) == len(expected) and set(found) == expected
    on = sorted(days)[len(days) // 2]
    past = {tuple(r)[:5]: r.value for r in summaries_on(history, on.isoformat()).collect()}
    assert past == {key: [v for start, v in values if start <= on][-1] for key, values in runs.items() if values[0][0] <= on}
