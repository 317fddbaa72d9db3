"""Physical plans: pruning and pushdown reach the scan, no Python runs per row."""

from __future__ import annotations

from aevigil.plans import feed_queries, report_queries
from tests.conftest import data_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns_and_pushes_the_file_filter(spark):
    plan = plan_text(report_queries.drug_risk_scores(spark, f"{data_root()}/sf0.001"))
    assert "StringEndsWith(file_name,.csv)" in plan
    assert "ReadSchema: struct<report_id:string,drug_name:string,seriousness_score:int,file_name:string>" in plan


def test_aggregations_are_split_into_partial_and_final(spark):
    plan = plan_text(report_queries.hospitalization_signals(spark, f"{data_root()}/sf0.001"))
    assert "partial_count" in plan


def test_top_k_is_planned_as_a_bounded_sort(spark):
    df = report_queries.top_reported_drugs(spark, f"{data_root()}/sf0.001")
    assert "TakeOrderedAndProject" in plan_text(df)


def test_no_python_evaluation_in_report_and_feed_jobs(spark):
    base = f"{data_root()}/sf0.001"
    for df in [
        report_queries.monthly_counts(spark, base),
        report_queries.report_validation(spark, base),
        report_queries.unknown_drugs(spark, base),
        feed_queries.feed_ingest(spark, base),
    ]:
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
