"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest

from tallymill.cli import discover_job_functions
from tests.helpers import physical_plan

QUERIES = discover_job_functions("queries")

EXPECTED_SHUFFLE_COUNTS = {
    "log_sample_seeded": 0,
    "pair_union_filter": 0,
    "sample_by_visitor": 0,
    "score_bands": 0,
    "score_columns_to_rows": 0,
    "class_ranks": 1,
    "keyed_statistics": 1,
    "pair_intersect": 1,
    "people_sources_reconcile": 1,
    "scaled_word_counts": 1,
    "site_visitors_approx": 1,
    "smallest_two_list": 1,
    "top_sites_by_views": 1,
    "word_count": 1,
    "hottest_days_per_month": 2,
    "pair_cogroup": 2,
    "people_json_schema": 2,
    "top_sites_by_visitors": 2,
    "visitors_day_over_day": 2,
}


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda name: physical_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(("name", "shuffles"), EXPECTED_SHUFFLE_COUNTS.items())
def test_queries_run_in_jvm_with_expected_shuffle_count(plan_of, name, shuffles):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    # Allow the Python fallback, which only reparses JSON lines that exceed Spark's parser limits.
    plan = re.sub(r"ArrowEvalPython \[_tagged_members\(CASE WHEN.*", "", plan, count=1)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert plan_of("pair_union_filter").count("GreaterThan(amount,3)") == 2
    self_join_plan = plan_of("score_self_join")
    assert "GreaterThan(score,60)" in self_join_plan
    assert "ReadSchema: struct<name:string,class_id:bigint>" in self_join_plan
    assert "ReadSchema: struct<name:string,score:int>" in self_join_plan


def test_top_rows_avoids_global_sort(plan_of):
    assert "TakeOrderedAndProject" in plan_of("top_sites_by_views")


@pytest.mark.parametrize(
    "name", ["smallest_two_rows", "smallest_two_list", "top_sites_per_region"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


def test_each_line_is_parsed_once(plan_of):
    assert plan_of("visitors_day_over_day").count("split(") == 1
    assert "split(" not in plan_of("top_site_audience_overlap")
    assert plan_of("people_json_schema").count("from_json(") == 1
