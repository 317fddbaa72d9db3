"""The clean case table, its signals, and the audit of the two jobs, on hand-made rows."""

from __future__ import annotations

import datetime as dt
from aevigil.operators.reconcile import disagreements
from aevigil.schema import LONG_SCHEMA, REPORT_COLUMNS, REPORT_SCHEMA

CATALOG = "drug_name string, drug_class string, manufacturer string"


def report(spark, rows):
    """Made-up reports from (id, date, drug, event, score, day of landing)."""
    full = []
    for key, date, drug, event, score, day in rows:
        known = {"report_id": key, "report_date": date, "drug_name": drug, "adverse_event": event, "seriousness_score": score}
        full.append((*(known.get(c) for c in REPORT_COLUMNS), dt.datetime(2024, 1, day)))
    names = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REPORT_SCHEMA.fields)
    return spark.createDataFrame(full, f"{names}, landed_at timestamp")


def test_only_disagreeing_values_are_listed(spark):
    rows = lambda values: spark.createDataFrame([("s", d, None, None, "m", v) for d, v in values], LONG_SCHEMA)
    batch = rows([("same", 1.0), ("close", 1.0), ("off", 1.0), ("gone", None), (None, 2.0), ("null", None), ("both", None)])
    stream = rows([("same", 1.0), ("close", 1.0 + 1e-12), ("off", 1.1), (None, 3.0), ("null", 0.0), ("both", None)])
    found = {(r.drug_name, r.batch_value, r.stream_value) for r in disagreements(batch, stream).collect()}
    assert found == {("off", 1.0, 1.1), ("gone", None, None), (None, 2.0, 3.0), ("null", None, 0.0)}
