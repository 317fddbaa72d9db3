"""Plain-Python replay of landed files, corrections and batch publishing, one event after the other."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

from tests.brute import parse, validate_risk, validate_temporal

SEVERE = {"Severe", "High", "Grave"}


def strict_month(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text).strftime("%Y-%m") if text[:4] != "0000" else None
    except ValueError:
        return None


class Summaries:
    """The seven tables in the streaming layout: {table: {key: [measures]}}."""

    def __init__(self):
        self.tables = defaultdict(dict)

    def add(self, table, key, values):
        row = self.tables[table].setdefault(key, [0] * len(values))
        row[:] = [(a or 0) + b for a, b in zip(row, values)]

    def land(self, rows):
        """Fold in the reports of one file."""
        drugs, events = set(), set()
        for r in rows:
            known, severe = int(r["report_id"] is not None), r["severity"] in SEVERE
            drug, event, score = r["drug_name"], r["adverse_event"], float(r["seriousness_score"] or 0)
            self.add("top_reported_drugs", (drug,), [known])
            self.add("frequent_adverse_events", (event,), [known])
            self.add("temporal_analysis", (strict_month(r["report_date"]),), [known, int(severe)])
            if severe:
                self.add("severe_reported_drugs", (drug,), [known])
            if "hospital" in (r["outcome"] or "").lower():
                self.add("hospitalization_signals", (drug, event), [known])
            self.add("drug_risk_scores", (drug,), [known, score, 0, 0])
            self.add("severe_adverse_events", (event,), [known, score, 0])
            drugs.add(drug)
            events.add(event)
        for drug in drugs:
            row = self.tables["drug_risk_scores"][(drug,)]
            row[2] = row[1] / row[0] if row[0] else 0.0
            row[3] = row[0] * row[2]
        for event in events:
            row = self.tables["severe_adverse_events"][(event,)]
            row[2] = row[1] / row[0] if row[0] else 0.0

    def correct(self, payload):
        """Apply one correction request if it is acceptable."""
        route, members = parse(payload)
        if route == "risk" and (found := validate_risk(members))[0] == "accepted":
            self.tables["drug_risk_scores"].setdefault((found[2],), [None] * 4)[3] = found[3]
        if route == "temporal" and (found := validate_temporal(members))[0] == "accepted":
            self.tables["temporal_analysis"][(found[2],)] = list(found[3:])

    def replay(self, reports, requests=()):
        """Apply files at their landing and requests at their receipt, files first on equal times."""
        files = defaultdict(list)
        for r in reports:
            files[r["landed_at"]].append(r)
        events = [(at, 0, 0, rows) for at, rows in files.items()] + [(r["received_at"], 1, r["seq"], r["payload"]) for r in requests]
        for _, kind, _, what in sorted(events, key=lambda e: e[:3]):
            self.correct(what) if kind else self.land(what)
        return self

    def rows(self):
        """{(table, key): measures} with rounded values."""
        return {(t, k): rounded(v) for t, keys in self.tables.items() for k, v in keys.items()}


def rounded(values):
    return tuple(None if v is None else float(f"{float(v):.10g}") for v in values)


def stored_rows(tables):
    """The rows of stored summary tables, as ``Summaries.rows`` gives them."""
    keys = {"hospitalization_signals": 2}
    out = {}
    for name, df in tables.items():
        n = keys.get(name, 1)
        for r in df.collect():
            assert (name, tuple(r)[:n]) not in out
            out[(name, tuple(r)[:n])] = rounded(tuple(r)[n:])
    return out
