"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import eventrisk.plans
from tests.oracle import assert_same_rows, duckdb_result


def _pairs():
    out = []
    for mod in pkgutil.iter_modules(eventrisk.plans.__path__):
        m = importlib.import_module(f"eventrisk.plans.{mod.name}")
        for attr in dir(m):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(m, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(m, attr), id=f"{mod.name}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("job, sql", _pairs())
def test_job_matches_reference_sql(spark, sf001, job, sql):
    df = job(spark, sf001)
    expected = duckdb_result(sql, sf001)
    assert set(df.columns) == set(expected.columns), (df.columns, list(expected.columns))
    rows = [r.asDict(recursive=True) for r in df.collect()]
    assert_same_rows(rows, expected)
