"""Physical plans: no nested-loop or Cartesian joins, no Python row evaluation,
and scans read only the columns a query needs."""

from __future__ import annotations

import contextlib
import io

import pytest

from aspectlens.plans import catalog, relational
from tests.conftest import data_dir

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(catalog.QUERIES))
def test_plan_has_no_pair_loops_or_python_rows(spark, name):
    plan = _plan(catalog.QUERIES[name](spark, data_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_scorecard_scan_prunes_columns_and_pushes_filters(spark):
    plan = _plan(relational.business_scorecard(spark, data_dir("sf0.001")))
    business_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "categories" in line]
    assert business_scan and "address" not in business_scan[0]
    assert "PushedFilters" in plan and "IsNotNull(categories)" in plan
