"""What corrections replaced, against a replay event by event."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from aevigil.operators.correction_audit import correction_audit
from aevigil.sources import tables
from tests.brute import parse, validate_risk, validate_temporal
from tests.conftest import data_root
from tests.edge_rows import T1
from tests.replay import Summaries, strict_month

MEASURES = {"risk": {"custom_risk_score": 3}, "temporal": {"total_reports": 0, "severe_reports": 1}}
TABLES = {"risk": "drug_risk_scores", "temporal": "temporal_analysis"}


def accepted(payload):
    """(route, corrected key, new values) of an acceptable request, else None."""
    route, members = parse(payload)
    if route not in MEASURES:
        return None
    found = (validate_risk if route == "risk" else validate_temporal)(members)
    return (route, found[2], found[3:]) if found[0] == "accepted" else None


def walked(reports, requests):
    """Audit rows from applying one event after the other."""
    files = defaultdict(list)
    for r in reports:
        files[r["landed_at"]].append(r)
    events = [(at, 0, 0, rows) for at, rows in files.items()] + [(r["received_at"], 1, r["seq"], r["payload"]) for r in requests]
    state, rows, waiting = Summaries(), {}, defaultdict(list)
    for at, kind, seq, what in sorted(events, key=lambda e: e[:3]):
        if not kind:
            touched = {("risk", r["drug_name"]) for r in what} | {("temporal", strict_month(r["report_date"])) for r in what}
            state.land(what)
        elif found := accepted(what):
            route, key, new = found
            touched = {(route, key)}
            before = state.tables[TABLES[route]].get((key,), [None] * 4)
            olds = {m: before[i] for m, i in MEASURES[route].items()}
            state.correct(what)
        else:
            continue
        for place in touched:
            for row in waiting.pop(place, []):
                rows[row][-1] = at
        if kind:
            for (measure, old), value in zip(olds.items(), new):
                rows[seq, measure] = [key, at, old, value, None]
                waiting[route, key].append((seq, measure))
    return rows


def test_repeated_requests_follow_each_other(spark):
    # Made-up requests for a drug that no report names, two of them at the same time.
    payload = '{"type":"risk","drug_name":" Unseen ","custom_risk_score":%d}'
    later = T1 + dt.timedelta(days=1)
    requests = spark.createDataFrame([(3, payload % 7, T1), (2, payload % 7, later), (5, payload % 9, later)], "seq long, payload string, received_at timestamp")
    reports = tables.reports(spark, f"{data_root()}/odd")
    rows = {r.seq: (r.drug_name, r.old_value, r.new_value) for r in correction_audit(reports, requests).collect()}
    assert rows == {3: ("Unseen", None, 7), 2: ("Unseen", 7, 7), 5: ("Unseen", 7, 9)}
    assert correction_audit(reports, requests.limit(0)).count() == 0
    assert {r.old_value for r in correction_audit(reports.limit(0), requests).collect()} == {None, 7}
