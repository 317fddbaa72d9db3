"""Monthly alarms, expected late reports and misspelt drugs against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from aevigil.operators.alarms import monthly_nowcast, monthly_signal_alarms
from aevigil.operators.misspelt import misspelt_drugs
from aevigil.plans import report_queries
from aevigil.sources import tables
from tests.conftest import data_root
from tests.replay import strict_month


def test_alarms_equal_a_walk_through_the_months(spark):
    cases = report_queries.current_cases(spark, f"{data_root()}/odd").where("hash(drug_name) % 5 = 0 OR drug_name IS NULL")
    rows = [r for r in cases.collect() if r.drug_name is not None and r.adverse_event is not None and r.report_date is not None]
    n = Counter((r.drug_name, r.adverse_event, f"{r.report_date:%Y-%m}") for r in rows)
    months = sorted({m for _, _, m in n})
    drugs, events = Counter(), Counter()
    for (drug, event, month), k in n.items():
        drugs[drug, month] += k
        events[event, month] += k
    expected, so_far, all_cases = {}, Counter(), 0
    score = Counter()
    pairs = {(d, e) for d, e, _ in n}
    for month in months:
        all_cases += sum(k for (_, m), k in drugs.items() if m == month)
        for (event, m), k in events.items():
            so_far[event] += k if m == month else 0
        for drug, event in pairs:
            e = drugs[drug, month] * so_far[event] / all_cases
            k = n[drug, event, month]
            score[drug, event] = max(0.0, score[drug, event] + k * math.log(2) - e)
            if k:
                expected[drug, event, month] = (k, e, score[drug, event])
    found = {tuple(r)[:3]: r for r in monthly_signal_alarms(cases).collect()}
    assert found.keys() == expected.keys() and any(r.alarm for r in found.values())
    for key, (k, e, s) in expected.items():
        r = found[key]
        assert r.cases == k and math.isclose(r.expected, e, rel_tol=1e-9) and abs(r.score - s) < 1e-8
        assert r.alarm == (s >= 5) or abs(s - 5) < 1e-6


def test_late_reports_to_expect(spark):
    reports = tables.reports(spark, f"{data_root()}/odd")
    number = lambda month: int(month[:4]) * 12 + int(month[5:])
    rows = [(strict_month(r.report_date), number(f"{r.landed_at.astimezone(dt.timezone.utc):%Y-%m}")) for r in reports.collect() if r.report_id is not None]
    first, last = min(x for _, x in rows), max(x for _, x in rows)
    rows = [(month, landed) for month, landed in rows if month and first <= number(month) <= last]
    months = {month for month, _ in rows}
    count = lambda m, d: sum(1 for month, landed in rows if month == m and landed <= number(m) + d)
    growth = {}
    for d in range(1, last - first + 1):
        old = [m for m in months if number(m) + d <= last]
        before = sum(count(m, d - 1) for m in old)
        growth[d] = sum(count(m, d) for m in old) / before if before else 1
    found = {r.report_month: (r.total_reports, r.expected_reports) for r in monthly_nowcast(reports).collect()}
    assert found.keys() == months
    for m in months:
        total = sum(1 for month, _ in rows if month == m)
        ahead = math.prod(growth[d] for d in range(last - number(m) + 1, last - first + 1))
        assert found[m][0] == total and math.isclose(found[m][1], total * ahead, rel_tol=1e-9) and found[m][1] >= total
    assert monthly_nowcast(reports.limit(0)).collect() == []


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_misspelt_names_equal_all_pairs(spark):
    # Names made up for the tests.
    catalog = ["Alpha", "alpine", "Bêta", "beta ", "x", "Gamma/Delta", "  "]
    names = ["alpha", "Alpa", "lAhpa", "ALPHX", "alphine", "bta", "Béta", "", " ", None, "y", "xyz", "xyzt", "gamma delta", "a" * 5000, " ALPA", "Gamma/Delta "]
    reports = spark.createDataFrame([(n,) for n in names + names[:3]], "drug_name string")
    drugs = spark.createDataFrame([(n, None, None) for n in catalog], "drug_name string, drug_class string, manufacturer string")
    key = lambda n: n.strip().lower()
    expected = {}
    for name, n in Counter(names + names[:3]).items():
        if name is None or not key(name) or key(name) in {key(c) for c in catalog}:
            continue
        near = [(edits(key(name)[:50], key(c)), c) for c in catalog if key(c)]
        least = min(d for d, _ in near)
        best = [c for d, c in near if d == least and d <= 2]
        expected[name] = (n, best[0] if len(best) == 1 else None, least if best else None, len(best))
    assert {r.drug_name: tuple(r)[1:] for r in misspelt_drugs(reports, drugs).collect()} == expected
