"""Every query that has SQL stating its result returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from aevigil.plans import correction_queries, report_queries, store_queries
from aevigil.plans.sql_files import sql_names, sql_text
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root

MODULES = [report_queries, correction_queries, store_queries]


def query_function(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sql_names())
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_its_sql(spark, name, folder):
    base = f"{data_root()}/{folder}"
    df = query_function(name)(spark, base)
    expected, columns = duck(base, sql_text(name))
    assert df.columns == columns
    assert_same_rows([tuple(r) for r in df.collect()], expected)
