"""Keyed merges on hand-made state and deltas, null keys included."""

from __future__ import annotations

from aevigil.operators import merge


def rows(df):
    return {tuple(r)[:1]: tuple(r)[1:] for r in df.collect()}


def test_keyed_upsert_replaces_and_matches_null_keys(spark):
    state = spark.createDataFrame([("A", 1), (None, 2), ("B", 3)], "k string, v long")
    changes = spark.createDataFrame([("A", 10), (None, 20), ("C", 30)], "k string, v long")
    assert rows(merge.keyed_upsert(state, changes, ["k"])) == {("A",): (10,), (None,): (20,), ("B",): (3,), ("C",): (30,)}


def test_counters_add_and_insert(spark):
    state = spark.createDataFrame([("A", 1), (None, 2)], "k string, n long")
    delta = spark.createDataFrame([("A", 5), (None, 1), ("C", 4)], "k string, n long")
    assert rows(merge.merge_counters(state, delta, ["k"], ["n"])) == {("A",): (6,), (None,): (3,), ("C",): (4,)}


def test_running_average_recomputes_only_keys_in_the_delta(spark):
    state = spark.createDataFrame(
        [("A", 2, 10.0, 5.0), ("B", 1, 3.0, 99.0), (None, 0, 0.0, 0.0)], "k string, n long, s double, m double"
    )
    delta = spark.createDataFrame([("A", 2, 2.0), (None, 0, 0.0), ("C", 0, 0.0)], "k string, n long, s double")
    got = rows(merge.merge_running_average(state, delta, ["k"], "n", "s", "m"))
    assert got == {("A",): (4, 12.0, 3.0), ("B",): (1, 3.0, 99.0), (None,): (0, 0.0, 0.0), ("C",): (0, 0.0, 0.0)}


def test_running_average_named_risk_stores_count_times_mean(spark):
    state = spark.createDataFrame([("A", 2, 10.0, 1.0)], "k string, n long, s double, custom_risk_score double")
    delta = spark.createDataFrame([("A", 1, 5.0)], "k string, n long, s double")
    got = rows(merge.merge_running_average(state, delta, ["k"], "n", "s", "custom_risk_score"))
    assert got == {("A",): (3, 15.0, 15.0)}
