"""Batch and streaming summaries on the hand-made edge reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aevigil.operators import summaries
from aevigil.plans.summary_set import report_cube, seven_summaries
from tests.edge_rows import edge_reports


def as_dict(df, key_cols, value_cols):
    out = {}
    for r in df.collect():
        k = tuple(r[c] for c in key_cols)
        out[k if len(k) > 1 else k[0]] = tuple(r[c] for c in value_cols) if len(value_cols) > 1 else r[value_cols[0]]
    return out


@pytest.fixture(scope="module")
def edge(spark):
    return edge_reports(spark).cache()


def test_drug_counts(edge):
    assert as_dict(summaries.drug_report_counts(edge), ["drug_name"], ["total_reports"]) == {
        "Alpha": 4, "Beta": 0, "Gamma": 1, None: 1,
    }
    assert as_dict(summaries.drug_severe_counts(edge), ["drug_name"], ["severe_reports"]) == {
        "Alpha": 2, "Beta": 0, None: 1,
    }


def test_event_tables(edge):
    assert as_dict(summaries.event_counts(edge), ["adverse_event"], ["event_count"]) == {
        "Rash": 3, "Nausea": 2, "Fatigue": 1,
    }
    assert as_dict(summaries.event_avg_seriousness(edge), ["adverse_event"], ["avg_seriousness_score"]) == {
        "Rash": 6.75, "Nausea": 10.0, "Fatigue": None,
    }
    stream = as_dict(summaries.event_seriousness_stream(edge), ["adverse_event"], ["avg_seriousness_score"])
    assert stream == {"Rash": 9.0, "Nausea": 5.0, "Fatigue": 0.0}


def test_monthly_batch_and_stream(edge):
    batch = as_dict(summaries.monthly_counts(edge, "batch"), ["report_month"], ["total_reports", "severe_reports"])
    assert batch == {"2023-12": (1, 0), "2024-01": (3, 2), "2024-02": (1, 1), None: (1, 1)}
    stream = as_dict(summaries.monthly_counts(edge, "stream"), ["report_month"], ["total_reports", "severe_reports"])
    assert stream == {"2023-12": (1, 0), "2024-01": (3, 2), "2024-02": (0, 1), None: (2, 1)}


def test_risk_batch_and_stream(edge):
    cols = ["total_reports", "avg_seriousness", "custom_risk_score"]
    batch = as_dict(summaries.drug_risk_scores(edge), ["drug_name"], cols)
    assert batch == {"Alpha": (4, 6.0, 24.0), "Beta": (0, 9.0, 0.0), "Gamma": (1, None, None), None: (1, 10.0, 10.0)}
    stream = as_dict(summaries.drug_risk_scores_stream(edge), ["drug_name"], cols)
    assert stream == {"Alpha": (4, 4.5, 18.0), "Beta": (0, 0.0, 0.0), "Gamma": (1, 0.0, 0.0), None: (1, 10.0, 10.0)}


def test_hospital_predicates(edge):
    batch = as_dict(summaries.hospitalization_signals(edge, "batch"), ["drug_name", "adverse_event"], ["hospitalization_count"])
    assert batch == {("Alpha", "Rash"): 3}
    stream = as_dict(summaries.hospitalization_signals(edge, "stream"), ["drug_name", "adverse_event"], ["hospitalization_count"])
    assert stream == {("Alpha", "Rash"): 3, ("Alpha", "Nausea"): 1}


@pytest.mark.parametrize("variant", ["batch", "stream"])
def test_cube_rollups_equal_direct_summaries(edge, variant):
    """The one-scan cube gives the same seven tables as the direct group-bys."""
    cube = seven_summaries(edge, variant)
    direct = {
        "top_reported_drugs": summaries.drug_report_counts(edge),
        "severe_reported_drugs": summaries.drug_severe_counts(edge),
        "frequent_adverse_events": summaries.event_counts(edge),
        "temporal_analysis": summaries.monthly_counts(edge, variant),
        "hospitalization_signals": summaries.hospitalization_signals(edge, variant),
        "severe_adverse_events": summaries.event_avg_seriousness(edge)
        if variant == "batch"
        else summaries.event_seriousness_stream(edge),
        "drug_risk_scores": summaries.drug_risk_scores(edge)
        if variant == "batch"
        else summaries.drug_risk_scores_stream(edge).select(
            "drug_name", "total_reports", "seriousness_sum", "avg_seriousness", "custom_risk_score"
        ),
    }
    for name, df in direct.items():
        got = sorted(map(tuple, cube[name].collect()), key=repr)
        want = sorted(map(tuple, df.select(*cube[name].columns).collect()), key=repr)
        assert got == want, name


def test_normalize_reports_by_variant(edge):
    batch = {r.report_id: (str(r.report_date), r.report_month) for r in summaries.normalize_reports(edge, "batch").collect()}
    stream = {r.report_id: (str(r.report_date), r.report_month) for r in summaries.normalize_reports(edge, "stream").collect()}
    assert batch["E3"] == ("2024-02-03", "2024-02") and stream["E3"] == ("None", None)
    assert batch["E4"] == ("None", None) and stream["E4"] == ("None", None)
    assert batch["E5"] == stream["E5"] == ("2023-12-31", "2023-12")


def test_quarantine_writes_failures_and_passes_valid_rows(spark, edge):
    from aevigil.operators import quality
    from aevigil.session import new_work_dir

    path = f"{new_work_dir(spark, 'quarantine')}/quarantine"
    valid = quality.quarantine_reports(edge, path)
    reasons = {(r.report_id, r.reason) for r in spark.read.parquet(path).collect()}
    assert reasons == {
        (None, "missing_id"),
        ("E2", "bad_score"),
        ("E3", "bad_date"),
        ("E4", "bad_date"),
        ("E5", "bad_score"),
    }
    assert sorted(r.report_id for r in valid.collect()) == ["E1", "E1"]


def test_report_cube_does_not_grow_with_the_months_of_each_pair(spark):
    rows = spark.range(600).selectExpr(
        "string(id) report_id", "date_format(add_months(DATE '2000-01-01', int(id % 200)), 'yyyy-MM-dd') report_date", "'D' || id % 3 drug_name",
        "'Rash' adverse_event", "'High' severity", "'Recovered' outcome", "1 seriousness_score",
    )
    cube = report_cube(rows)
    assert cube.count() == 3 + 200
    assert {r.n for r in cube.groupBy("by_month").agg(F.sum("n_ids").alias("n")).collect()} == {600}
