"""Every report with a DuckDB SQL statement matches it on the sf0.01 tables and on the odd tables.

The odd tables hold NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from adpulse.plans import alerts, attributes, fallback, jobs, reporting, winners
from adpulse.plans.oracle import oracle_queries
from tests.compare import assert_same

MODULES = (jobs, winners, reporting, attributes, fallback, alerts)
SQL = oracle_queries()


def report(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, root, name, folder):
    base = root / folder
    assert_same(report(name)(spark, str(base)), base, SQL[name])
