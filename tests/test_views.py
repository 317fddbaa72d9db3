"""Ranked views: tie and null ordering, distributed ranking, JSON records."""

from __future__ import annotations

import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from aevigil.operators import views


def test_top_k_orders_nulls_and_ties(spark):
    df = spark.createDataFrame(
        [("b", 5), ("a", 5), (None, 5), ("c", None), ("d", 7), ("e", 1)], "drug_name string, n long"
    )
    got = [(r.rank, r.drug_name, r.n) for r in views.top_k(df, "n", ["drug_name"], 5).orderBy("rank").collect()]
    assert got == [(1, "d", 7), (2, None, 5), (3, "a", 5), (4, "b", 5), (5, "e", 1)]


def test_rank_all_equals_a_single_window(spark):
    rows = [(f"k{i % 97}", i % 13, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, m long, i long").repartition(7)
    order = [F.col("m").desc_nulls_last(), F.col("k").asc_nulls_first(), F.col("i").asc()]
    got = {r.i: r.rank for r in views.rank_all(df, order).collect()}
    want = {r.i: r.rank for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_timeline_puts_null_month_first(spark):
    df = spark.createDataFrame([("2024-02", 1, 0), (None, 2, 1), ("2023-12", 3, 0)], "report_month string, total_reports long, severe_reports long")
    got = [(r.rank, r.report_month) for r in views.monthly_timeline(df).orderBy("rank").collect()]
    assert got == [(1, None), (2, "2023-12"), (3, "2024-02")]
    assert [r.report_month for r in views.monthly_timeline(df, 2).orderBy("rank").collect()] == [None, "2023-12"]


def test_json_records_keep_nulls_and_text(spark):
    # Made-up names with quotes, a comma and non-ASCII text.
    df = spark.createDataFrame(
        [(1, 'A "quoted", name', None, 2.5), (2, "Ünïcödé • x", 3, None)],
        "rank int, drug_name string, total_reports long, custom_risk_score double",
    )
    recs = {r.rank: json.loads(r.record) for r in views.json_records(df, ["drug_name", "total_reports", "custom_risk_score"]).collect()}
    assert recs[1] == {"drug_name": 'A "quoted", name', "total_reports": None, "custom_risk_score": 2.5}
    assert recs[2] == {"drug_name": "Ünïcödé • x", "total_reports": 3, "custom_risk_score": None}


def test_signal_label_writes_null_sides(spark):
    df = spark.createDataFrame([("A", None, 2), (None, "E", 1)], "drug_name string, adverse_event string, hospitalization_count long")
    assert sorted(r.label for r in views.signal_labels(df).collect()) == ["A • null", "null • E"]


def test_written_json_lines_keep_null_fields(spark):
    from aevigil.session import new_work_dir

    df = spark.createDataFrame([(1, "A", None)], "rank int, drug_name string, custom_risk_score double")
    path = f"{new_work_dir(spark, 'json')}/view"
    views.write_json_records(df, path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert [json.loads(x) for x in lines] == [{"rank": 1, "drug_name": "A", "custom_risk_score": None}]
