"""Physical plans: Python runs only where pages are parsed, and no review-sized step runs in one task."""

import pytest
from revlens.plans import exports as X

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_the_needed_columns_and_push_filters(spark, data_root):
    plan = executed_plan(X.review_yield(spark, str(data_root / "sf0.01")))
    assert "PushedFilters" in plan
    df = X.cleaned_export_reviews(spark, str(data_root / "sf0.01")).select("batch_id", "place_no", "stars")
    scan = executed_plan(df)
    assert "ReadSchema: struct<batch_id:bigint,place_no:bigint,review_seq:int,star:string" in scan
    assert "IsNotNull(comment)" in scan
