"""Signal jobs read the cases once, however often their counts are used."""

from __future__ import annotations

import datetime as dt

import pytest

from aevigil.operators.alarms import monthly_signal_alarms
from aevigil.operators.shrunken import shrunken_signals


@pytest.mark.parametrize("signals", [shrunken_signals, monthly_signal_alarms])
def test_signals_read_the_cases_once(spark, signals):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            read.add(len(rows))
            yield rows

    rows = [(f"drug{i % 7}", f"event{i % 5}", dt.date(2024, 1 + i % 4, 1)) for i in range(400)]
    schema = "drug_name string, adverse_event string, report_date date"
    assert signals(spark.createDataFrame(rows, schema).mapInPandas(counted, schema)).count() >= 35
    assert read.value == len(rows)
