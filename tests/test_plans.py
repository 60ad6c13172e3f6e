"""Plan shape of the batch jobs: built-in expressions only, no all-pairs joins,
and scans that read only the columns a job needs."""

import os

import pytest

from lodestar.plans import cells, cluster, commerce, engagement, logs, people, pipetext, vectors

BATCH_JOBS = [
    (commerce, ["order_scan", "order_rejects", "view_scan", "monthly_profiles", "purchase_forecast",
                "unforecast_buyers", "forecast_accuracy", "holdout_lookup", "june_view_dates", "three_month_join",
                "forecast_by_store", "store_month_funnel"]),
    (engagement, ["request_urls", "like_captures", "top_liked", "weekly_engagement_top", "engagement_report",
                  "gender_counts", "posted_iso"]),
    (logs, ["access_log_fields", "access_log_report", "replicated_lines", "access_log_hourly",
            "access_log_top_clients"]),
    (pipetext, ["pipe_tokens", "word_count", "character_count", "tokens_to_cells", "token_cell_put"]),
    (cells, ["visible_cells", "cell_get", "cell_rows_render", "cell_delete", "counter_totals"]),
    (people, ["people_upsert", "people_by_name"]),
    (vectors, ["vector_norms", "cosine_pairs", "vector_top_similar", "term_flag_counts"]),
    (cluster, ["status_observations", "daily_index", "monitor_series", "monitor_series_long",
               "distinct_series_count", "monitor_gaps"]),
]
CASES = [(module, name) for module, names in BATCH_JOBS for name in names]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "MapInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_plan_has_no_python_or_all_pairs_operator(spark, data_root, module, name):
    plan = _plan(getattr(module, name)(spark, os.path.join(data_root, "odd")))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_scans_read_only_needed_columns(spark, data_root):
    tables = os.path.join(data_root, "odd")
    plan = _plan(engagement.top_liked(spark, tables))
    assert "ReadSchema: struct<url:string>" in plan or "struct<url:string>" in plan
    plan = _plan(people.people_by_name(spark, tables))
    assert "PushedFilters: [IsNotNull(name), EqualTo(name," in plan


def test_order_lines_filter_reaches_the_scan(spark, data_root):
    plan = _plan(commerce.order_scan(spark, os.path.join(data_root, "odd")))
    assert "StringStartsWith(file,orders/)" in plan


def test_forecast_shuffles_only_for_its_two_aggregations(spark, data_root):
    plan = _plan(commerce.purchase_forecast(spark, os.path.join(data_root, "odd")))
    assert plan.count("Exchange hashpartitioning") == 2


def test_top_k_plans_keep_k_rows_per_task(spark, data_root):
    tables = os.path.join(data_root, "odd")
    assert "TakeOrderedAndProject(limit=10" in _plan(engagement.top_liked(spark, tables))
    assert "TakeOrderedAndProject(limit=30" in _plan(commerce.june_view_dates(spark, tables))


def test_per_group_rankings_limit_rows_before_the_shuffle(spark, data_root):
    tables = os.path.join(data_root, "odd")
    for df in (engagement.weekly_engagement_top(spark, tables), engagement.engagement_report(spark, tables),
               vectors.vector_top_similar(spark, tables)):
        plan = _plan(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan, plan


def test_cosine_splits_hot_features_without_a_cap_or_forced_broadcast(spark, data_root):
    pairs = vectors.cosine_pairs(spark, os.path.join(data_root, "odd"))
    assert "TakeOrderedAndProject" not in _plan(pairs)
    assert "strategy=broadcast" not in pairs._jdf.queryExecution().toString()


def test_hot_keys_are_combined_before_the_shuffle(spark, data_root):
    tables = os.path.join(data_root, "odd")
    for df in (logs.access_log_report(spark, tables), cells.visible_cells(spark, tables),
               cluster.monitor_series(spark, tables), pipetext.word_count(spark, tables)):
        plan = _plan(df)
        assert "partial_" in plan, plan
