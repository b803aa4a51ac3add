"""Plan checks: built-in expressions only, no cross joins, no single-task stages over raw rows."""

import contextlib
import io

import pytest
from clickpulse.plans import traffic

PYTHON_NODES = ["ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]
PAIR_NODES = ["CartesianProduct", "BroadcastNestedLoopJoin"]
# The one job whose trigger is a sequential replay inside a pandas function.
PANDAS = {"count_or_time_snapshots"}


def physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_hourly_changelog_shuffles_only_times_and_users(spark, shop):
    rows = [(2, 5, None, "pv", 3_601), (1, 9, 1, "buy", 3_601), (2, 5, None, "pv", 3_601), (None, 1, 1, None, 3_601), (1, 1, 1, "pv", 3_700),
            (3, 1, 1, "pv", 7_199), (3, 1, 1, "pv", 7_200), (1, 1, 1, "pv", None)]
    changes = traffic.hourly_pv_uv_changelog(spark, shop(user_behavior=rows))
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert "user_id" in plan and not any(c in plan for c in ("item_id", "category_id", "behavior"))
    one, two = "1970-01-01 01:00:00", "1970-01-01 02:00:00"
    states = [(1, 1), (2, 2), (3, 3), (4, 3), (5, 3), (6, 4)]
    adds = [(one, 2 * pv - 1, True, pv, uv) for pv, uv in states]
    retractions = [(one, 2 * pv, False, pv, uv) for pv, uv in states[:-1]]
    assert sorted(map(tuple, changes.collect())) == sorted([*adds, *retractions, (two, 1, True, 1, 1)])
