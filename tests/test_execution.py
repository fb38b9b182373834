"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from skyledger.queries.catalog import catalog


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name, session=spark, data_dir=sample_dir):
        result_df = catalog()[name].run(session, data_dir)
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_type: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("yearly_temperature_trend", 1),
        ("tmin_without_tmax_days", 1),
        ("station_year_completeness", 2),
        ("monthly_anomalies", 2),
        ("station_warming_trends", 2),
        ("temperature_consistency_checks", 2),
        ("station_rainfall_indices", 2),
        ("record_breaking_days", 2),
        ("heat_waves", 2),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        1,
        shuffles,
    )
    assert "Python" not in plan
    assert plan.index(") HashAggregate") < plan.index(") Exchange")


def test_gzip_scan_uses_predicate_pushdown_and_column_pruning(plan_of, published_dir):
    plan = plan_of("yearly_temperature_trend", data_dir=published_dir)
    assert "In(element, [TMAX,TMIN])" in plan
    assert (
        "struct<station_id:string,obs_date:string,element:string,value:double>" in plan
    )


def test_year_filter_with_limit_avoids_global_sort(plan_of):
    plan = plan_of("daily_head_sample")
    assert "StringStartsWith(obs_date,2020)" in plan
    assert (
        count_plan_nodes(plan, "TakeOrderedAndProject"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, 0)


def test_enrichment_uses_broadcast_join_with_salted_fallback(
    plan_of, spark_without_broadcasts
):
    broadcast_plan = plan_of("daily_enrichment")
    salted_plan = plan_of("daily_enrichment", spark_without_broadcasts)
    assert (
        count_plan_nodes(broadcast_plan, "BroadcastHashJoin"),
        count_plan_nodes(broadcast_plan, "Exchange"),
    ) == (1, 0)
    assert "Broadcast" not in salted_plan and "_salt" in salted_plan


def test_sampling_filters_to_sampled_buckets_before_shuffle(plan_of):
    plan = plan_of("stratified_daily_sample")
    assert plan.index(") BroadcastHashJoin") < plan.index(") Exchange")
    assert count_plan_nodes(plan, "Exchange") == 2


def test_country_extremes_applies_partial_top_k_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 3, Partial", plan_of("country_extremes"))


@pytest.mark.parametrize(
    "name",
    ["sample_station_distances", "farthest_station_pairs", "close_station_pairs"],
)
def test_station_pair_queries_use_equi_joins(plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(name))
