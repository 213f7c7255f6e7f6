"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from kerbline.plans import estimates, exports, features, network, profile, staffing


@pytest.fixture
def plan_of(spark, small_tables, capsys):
    def get_final_plan(job):
        result_df = job(spark, small_tables)
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize(
    "job",
    [
        network.nearest_junctions,
        staffing.recommend_resources,
        exports.infer_csv_schemas,
        profile.cause_zone_matrix,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(plan_of, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|SinglePartition", plan_of(job)
    )


def test_deduplication_shuffles_only_required_columns(plan_of):
    exchanges = " ".join(
        re.findall(r"Exchange hashpartitioning\(.*", plan_of(profile.top_junctions))
    )
    assert "junction" in exchanges and "description" not in exchanges


def test_filters_are_pushed_down_through_deduplication(plan_of):
    assert re.search(
        r"PushedFilters: \[[^]]*IsNotNull\(junction\)", plan_of(network.junction_nodes)
    )


def test_zone_overview_reads_three_columns_in_one_scan(plan_of):
    scans = re.findall(r"ReadSchema: (.*)", plan_of(estimates.approx_zone_overview))
    assert scans == ["struct<id:bigint,zone:string,junction:string>"]


def test_csv_preview_limit_is_applied_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit.*Partial", plan_of(exports.preview_csv_records))


def test_synthetic_events_are_encoded_without_explode_or_aggregation(plan_of):
    assert not re.search("Generate|Aggregate", plan_of(features.oversample_minority))
