"""A tiny hand-made report set with the awkward cases the rules must handle.

All values are made up for the tests: repeated rows, a null id, a null drug,
a lower-case severity, an upper-case outcome, dates the two parsers disagree
on and null scores.
"""

from __future__ import annotations

import datetime as dt

from aevigil.schema import LANDED_COLUMNS

UTC = dt.timezone.utc
T1 = dt.datetime(2024, 3, 1, 10, 0, tzinfo=UTC)
T2 = dt.datetime(2024, 3, 2, 10, 0, tzinfo=UTC)

# (file, report_id, report_date, drug, event, severity, outcome, score)
EDGE = [
    (1, "E1", "2024-01-05", "Alpha", "Rash", "Severe", "Hospitalized", 8),
    (1, "E1", "2024-01-05", "Alpha", "Rash", "Severe", "Hospitalized", 8),
    (1, "E2", "2024-01-20", "Alpha", "Nausea", "Critical", "HOSPITALIZED", None),
    (1, None, "2024-02-01", "Beta", "Rash", "High", "Recovered", 9),
    (2, "E3", "2024-2-3", "Alpha", "Rash", "severe", "Not hospitalized", 2),
    (2, "E4", "not-a-date", None, "Nausea", "Grave", None, 10),
    (2, "E5", "2023-12-31", "Gamma", "Fatigue", "Mild", "Recovered", None),
]


def edge_reports(spark, files=(1, 2)):
    rows = []
    for f, rid, date, drug, event, sev, outcome, score in EDGE:
        if f not in files:
            continue
        landed = T1 if f == 1 else T2
        rows.append(
            (rid, date, drug, "Class", event, sev, outcome, "Adult", "Nowhere", "Maker", "Physician", score,
             f"reports_{f}.csv", landed)
        )
    schema = (
        "report_id string, report_date string, drug_name string, drug_class string, adverse_event string, "
        "severity string, outcome string, age_group string, country string, manufacturer string, "
        "source_type string, seriousness_score int, file_name string, landed_at timestamp"
    )
    df = spark.createDataFrame(rows, schema)
    return df.select(*LANDED_COLUMNS)
