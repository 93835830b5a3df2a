"""Every query that has equivalent SQL returns the same rows as that SQL.

Queries and their SQL sit side by side in the plan modules: a function
``name(spark, data_dir)`` and a constant ``NAME_SQL``.  Both run over the
same tables, at one scale factor and on the copy with odd rows (NULLs,
repeated rows and keys, malformed values).
"""

from __future__ import annotations

import inspect

import pytest

from tally.plans import audit, logs, purchases, requests, text

from .compare import assert_same_rows
from .conftest import duck_views

MODULES = (purchases, audit, requests, logs, text)


def _pairs():
    for module in MODULES:
        for name, func in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql is not None and not name.startswith("_"):
                yield pytest.param(func, sql, id=f"{module.__name__.rsplit('.', 1)[-1]}.{name}")


PAIRS = list(_pairs())


def test_plan_modules_carry_equivalent_sql():
    assert len(PAIRS) >= 70


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS)
def test_query_matches_equivalent_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    got = [tuple(r) for r in query(spark, data_dir).collect()]
    expected = duck_views(data_dir).execute(sql).fetchall()
    assert_same_rows(got, expected)
