"""Every report plans to JVM-side operators only: no Python evaluation, no Cartesian product."""

from __future__ import annotations

import pytest

from turnstile.catalog import reports

CATALOG = reports()
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", sorted(CATALOG))
def test_plan_stays_in_the_jvm(spark, small_dir, name):
    df = CATALOG[name](spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{name}: {found}"


@pytest.mark.parametrize("name", sorted(CATALOG))
def test_free_text_comment_is_never_read(spark, small_dir, name):
    plan = CATALOG[name](spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "comment:" not in plan and "comment#" not in plan, name
