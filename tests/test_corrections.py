"""Correction routing, validation and application."""

from __future__ import annotations

import duckdb
import pytest

from aevigil.operators import corrections
from aevigil.plans import correction_queries as cq
from aevigil.session import new_work_dir
from tests.brute import parse, validate_risk, validate_temporal
from tests.conftest import data_root

# Requests made up for the tests, in the order they are received.
REQUESTS = [
    (1, '{"type":"risk","drug_name":" Alpha ","custom_risk_score":"50"}'),
    (2, '{"type":"risk","drug_name":"Alpha","custom_risk_score":99.5}'),
    (3, '{"type":"risk","drug_name":"Beta","custom_risk_score":7}'),
    (4, '{"type":"risk","drug_name":"Delta","custom_risk_score":0}'),
    (5, '{"type":"temporal","report_month":"2023-12","total_reports":"100","severe_reports":40}'),
    (6, '{"type":"risk","drug_name":"  ","custom_risk_score":1}'),
    (7, '{"type":"risk","drug_name":"Alpha","custom_risk_score":""}'),
    (8, '{"type":"temporal","report_month":"2024-01","total_reports":5}'),
    (9, '{"type":"temporal","report_month":"2024-01","total_reports":"3.7","severe_reports":1}'),
    (10, '{"type":"other"}'),
    (11, "not json"),
    (12, '[{"type": "risk"}]'),
    (13, '{"type":"risk","drug_name":"Alpha","custom_risk_score":1e1}'),
    (14, '{"type":"risk","drug_name":"\\u00a0Zed\\u00a0","custom_risk_score":"-3"}'),
    (15, '{"type":"temporal","report_month":" 2024-02 ","total_reports":12.5,"severe_reports":2}'),
    (16, '{"type":"risk","drug_name":"Alpha","custom_risk_score":true}'),
    (17, '{"type":"Risk","drug_name":"Alpha","custom_risk_score":1}'),
    (18, '{"type": "risk", "drug_name": "Q", '),
    (19, '{"type":"temporal","report_month":"2024-03","total_reports":"+4","severe_reports":"-1"}'),
    (20, '{"type":"temporal","report_month":"2024-03","total_reports":"99999999999999999999","severe_reports":1}'),
]


# Requests made up for the tests that hold other members' names in nested values and texts.
NESTED = [
    (21, '{"note":' + '{"a":[' * 12 + '{"custom_risk_score":1}' + "]}" * 12 + ',"type":"risk","drug_name":"Deep","custom_risk_score":5}'),
    (22, '{"note":{"custom_risk_score":1e1},"type":"risk","drug_name":"Text \\"custom_risk_score\\":7","custom_risk_score":10000000.0}'),
    (23, '{"type":"risk","drug_name":"Twice","custom_risk_score":3,"custom_risk_score":"4"}'),
]


@pytest.fixture(scope="module")
def requests_df(spark):
    return spark.createDataFrame(REQUESTS, "seq long, payload string")


@pytest.mark.parametrize("requests", [REQUESTS, NESTED])
def test_routes_and_reasons_match_plain_python(spark, requests):
    requests_df = spark.createDataFrame(requests, "seq long, payload string")
    routes = {r.seq: r.route for r in corrections.route_corrections(requests_df).collect()}
    assert routes == {s: parse(p)[0] for s, p in requests}
    risk = {r.seq: tuple(r)[1:] for r in corrections.validate_risk_corrections(requests_df).collect()}
    assert risk == {s: validate_risk(parse(p)[1]) for s, p in requests if parse(p)[0] == "risk"}
    temporal = {r.seq: tuple(r)[1:] for r in corrections.validate_temporal_corrections(requests_df).collect()}
    assert temporal == {s: validate_temporal(parse(p)[1]) for s, p in requests if parse(p)[0] == "temporal"}


def test_fixture_outcomes(requests_df):
    risk = {r.seq: (r.status, r.reason) for r in corrections.validate_risk_corrections(requests_df).collect()}
    assert risk[6] == ("rejected", "missing_field")
    assert risk[7] == ("rejected", "not_numeric")
    assert risk[13] == ("rejected", "not_numeric")
    temporal = {r.seq: (r.status, r.reason) for r in corrections.validate_temporal_corrections(requests_df).collect()}
    assert temporal[8] == ("rejected", "missing_field")
    assert temporal[9] == ("rejected", "not_integer")
    assert temporal[20] == ("rejected", "not_integer")
    assert temporal[19] == ("accepted", None)


def test_apply_risk_latest_wins_and_inserts(spark, requests_df):
    state = spark.createDataFrame(
        [("Alpha", 4, 6.0, 24.0), ("Beta", 0, 9.0, 0.0), (None, 1, 10.0, 10.0)],
        "drug_name string, total_reports long, avg_seriousness double, custom_risk_score double",
    )
    validated = corrections.validate_risk_corrections(requests_df)
    got = {r.drug_name: tuple(r)[1:] for r in corrections.apply_risk_corrections(state, validated).collect()}
    assert got == {
        "Alpha": (4, 6.0, 99.5),
        "Beta": (0, 9.0, 7.0),
        "Delta": (None, None, 0.0),
        "Zed": (None, None, -3.0),
        None: (1, 10.0, 10.0),
    }


def test_apply_temporal_replaces_and_inserts(spark, requests_df):
    state = spark.createDataFrame(
        [("2023-12", 1, 0), ("2024-01", 3, 2), (None, 1, 1)],
        "report_month string, total_reports long, severe_reports long",
    )
    validated = corrections.validate_temporal_corrections(requests_df)
    got = {r.report_month: tuple(r)[1:] for r in corrections.apply_temporal_corrections(state, validated).collect()}
    assert got == {"2023-12": (100, 40), "2024-01": (3, 2), None: (1, 1), "2024-03": (4, -1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_table_requests_match_plain_python(spark, folder):
    base = f"{data_root()}/{folder}"
    reqs = duckdb.sql(f"select seq, payload from '{base}/correction_requests.parquet'").fetchall()
    routes = {r.seq: r.route for r in cq.route_corrections(spark, base).collect()}
    assert routes == {s: parse(p)[0] for s, p in reqs}
    risk = {r.seq: tuple(r)[1:] for r in cq.validate_risk_corrections(spark, base).collect()}
    assert risk == {s: validate_risk(parse(p)[1]) for s, p in reqs if parse(p)[0] == "risk"}
    temporal = {r.seq: tuple(r)[1:] for r in cq.validate_temporal_corrections(spark, base).collect()}
    assert temporal == {s: validate_temporal(parse(p)[1]) for s, p in reqs if parse(p)[0] == "temporal"}
    summary = {(r.route, r.outcome): r.requests for r in cq.correction_reject_summary(spark, base).collect()}
    assert sum(summary.values()) == len(reqs)


def test_only_whole_objects_and_their_own_members_count(spark):
    # Made-up payloads, deliberately malformed.
    risk = '"type":"risk","drug_name":"A"'
    rows = [
        (1, "{%s,\"custom_risk_score\":5} {\"x\":1}" % risk),
        (2, "{'type':'risk','drug_name':'A','custom_risk_score':5}"),
        (3, "{\"note\":{\"custom_risk_score\":1},%s,\"custom_risk_score\":5}" % risk),
        (4, "{%s,\"custom_risk_score\":%s}" % (risk, "9" * 400)),
    ]
    requests = spark.createDataFrame(rows, "seq long, payload string")
    assert {r.seq: r.route for r in corrections.route_corrections(requests).collect()} == {1: "invalid_type", 2: "invalid_type", 3: "risk", 4: "risk"}
    found = {r.seq: (r.reason, r.custom_risk_score) for r in corrections.validate_risk_corrections(requests).collect()}
    assert found == {3: (None, 5.0), 4: ("not_numeric", None)}


def test_rejected_requests_are_kept_with_their_reasons(spark):
    path = new_work_dir(spark, "rejects")
    base, kept = f"{data_root()}/sf0.01", 0
    for apply, validate in (
        (cq.apply_risk_corrections, cq.validate_risk_corrections),
        (cq.apply_temporal_corrections, cq.validate_temporal_corrections),
    ):
        apply(spark, base, f"{path}/{apply.__name__}")
        want = sorted((r.seq, r.reason) for r in validate(spark, base).collect() if r.status == "rejected")
        assert sorted(map(tuple, spark.read.parquet(f"{path}/{apply.__name__}").collect())) == want
        kept += len(want)
    assert kept > 0
