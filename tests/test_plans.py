"""Plan shape: pushdown and pruning, hash aggregation, no Python in the hot path."""

from __future__ import annotations

from halfstar import jobs
from halfstar.operators import effects


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_ratings_scan_is_pruned_and_hash_aggregated(spark, tiny_dir):
    plan = _plan(jobs.current(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(movie_id), IsNotNull(ts)]" in plan
    assert "ingested_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_no_python_in_batch_jobs(spark, tiny_dir):
    for name in ["predict_interaction", "rating_quality_report", "qq_points",
                 "parse_rating_lines", "daily_top_movies"]:
        plan = _plan(getattr(jobs, name)(spark, tiny_dir))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_effect_tables_are_broadcast_when_small(spark, tiny_dir):
    train, later = jobs.temporal(spark, tiny_dir)
    model = effects.fit(train, 4.0)
    plan = _plan(effects.predict(later, model))
    assert "BroadcastHashJoin" in plan
