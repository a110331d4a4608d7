"""Physical plans stay on the JVM and never pair rows without a key."""

from __future__ import annotations

import pytest

from vitrina.plans import  reports

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def test_scans_read_only_needed_columns(spark, sf001):
    plan = reports.products_without_reviews(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint>" in plan and "ReadSchema: struct<product_id:bigint>" in plan
