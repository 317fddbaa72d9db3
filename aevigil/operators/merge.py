"""Keyed merges that fold a change set or a micro-batch delta into stored state.

These replace per-key read-modify-write loops with one distributed join or
aggregation per table. Null is a valid key value everywhere: joins match keys
with null-safe equality, so merging never creates a second null-key row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_IN_CHANGES = "_in_changes"


def _null_safe_outer(state: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on ``keys`` with null-safe matching.

    Left columns are prefixed ``s_``, right ``d_``; ``keys`` come out merged and
    ``_in_changes`` is true for keys present in ``changes``.
    """
    s = state.select(*[F.col(c).alias(f"s_{c}") for c in state.columns])
    d = changes.select(*[F.col(c).alias(f"d_{c}") for c in changes.columns], F.lit(True).alias(_IN_CHANGES))
    cond = None
    for k in keys:
        c = F.col(f"s_{k}").eqNullSafe(F.col(f"d_{k}"))
        cond = c if cond is None else cond & c
    joined = s.join(d, cond, "full_outer")
    merged_keys = [
        F.when(F.col(_IN_CHANGES).isNotNull(), F.col(f"d_{k}")).otherwise(F.col(f"s_{k}")).alias(k) for k in keys
    ]
    rest = [c for c in joined.columns if c not in {f"s_{k}" for k in keys} | {f"d_{k}" for k in keys}]
    return joined.select(*merged_keys, *rest).withColumn(_IN_CHANGES, F.coalesce(F.col(_IN_CHANGES), F.lit(False)))


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join two keyed tables on ``keys`` with null-safe matching; keys appear once."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def keyed_upsert(state: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace rows whose key is in ``changes``, insert new keys, keep the rest.

    Replacement, not addition: a changed key takes all of the change row's
    columns. Output columns are ``state``'s.
    """
    values = [c for c in state.columns if c not in keys]
    joined = _null_safe_outer(state, changes, keys)
    picked = [
        F.when(F.col(_IN_CHANGES), F.col(f"d_{c}") if c in changes.columns else F.lit(None))
        .otherwise(F.col(f"s_{c}"))
        .alias(c)
        for c in values
    ]
    return joined.select(*keys, *picked)


def merge_counters(state: DataFrame, delta: DataFrame, keys: Sequence[str], counts: Sequence[str]) -> DataFrame:
    """Add ``delta``'s counters to ``state``'s, inserting new keys.

    A union and a grouped sum: grouping treats null as a key, a side without
    the key adds 0, and the partial aggregation runs before the shuffle.
    """
    cols = [*keys, *counts]
    both = state.select(*cols).unionByName(delta.select(*cols))
    return both.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts])


def _mean(total: Column, count: Column) -> Column:
    return F.when(count == 0, F.lit(0.0)).otherwise(total / count)


def merge_running_average(
    state: DataFrame,
    delta: DataFrame,
    keys: Sequence[str],
    count_col: str,
    sum_col: str,
    avg_col: str,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Running mean per key: add counts and sums, recompute the mean for keys in ``delta``.

    Keys absent from ``delta`` keep their state row unchanged (including any
    correction it carries). A missing count or sum counts as 0; the mean is
    sum / count, 0.0 when the count is 0. When ``avg_col`` is
    ``custom_risk_score`` the stored value is count × mean. ``extra_cols`` are
    further state columns carried through unchanged for untouched keys and
    null for keys that only the delta holds.
    """
    joined = _null_safe_outer(state, delta, keys)
    count = (F.coalesce(F.col(f"s_{count_col}"), F.lit(0)) + F.coalesce(F.col(f"d_{count_col}"), F.lit(0))).cast(
        "long"
    )
    total = F.coalesce(F.col(f"s_{sum_col}").cast("double"), F.lit(0.0)) + F.coalesce(
        F.col(f"d_{sum_col}").cast("double"), F.lit(0.0)
    )
    mean = _mean(total, count)
    new_avg = count.cast("double") * mean if avg_col == "custom_risk_score" else mean
    touched = F.col(_IN_CHANGES)

    def pick(new: Column, name: str) -> Column:
        return F.when(touched, new).otherwise(F.col(f"s_{name}")).alias(name)

    return joined.select(
        *keys,
        pick(count, count_col),
        pick(total, sum_col),
        pick(new_avg, avg_col),
        *[F.col(f"s_{c}").alias(c) for c in extra_cols],
    )


def merge_risk_scores(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Fold per-drug (total_reports, seriousness_sum) into the streaming risk table.

    Drugs in ``delta`` get summed count and sum, mean = sum / count (0.0 when
    0) and risk = count × mean; other drugs keep their row, so a manual risk
    correction lasts until the drug's next report.
    """
    joined = _null_safe_outer(state, delta, ["drug_name"])
    count = (F.coalesce(F.col("s_total_reports"), F.lit(0)) + F.coalesce(F.col("d_total_reports"), F.lit(0))).cast(
        "long"
    )
    total = F.coalesce(F.col("s_seriousness_sum"), F.lit(0.0)) + F.coalesce(F.col("d_seriousness_sum"), F.lit(0.0))
    mean = _mean(total, count)
    touched = F.col(_IN_CHANGES)
    return joined.select(
        "drug_name",
        F.when(touched, count).otherwise(F.col("s_total_reports")).alias("total_reports"),
        F.when(touched, total).otherwise(F.col("s_seriousness_sum")).alias("seriousness_sum"),
        F.when(touched, mean).otherwise(F.col("s_avg_seriousness")).alias("avg_seriousness"),
        F.when(touched, count.cast("double") * mean).otherwise(F.col("s_custom_risk_score")).alias("custom_risk_score"),
    )


def merge_event_seriousness(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Fold per-event (report_count, seriousness_sum) into the streaming event table."""
    return merge_running_average(
        state, delta, ["adverse_event"], "report_count", "seriousness_sum", "avg_seriousness_score"
    )
