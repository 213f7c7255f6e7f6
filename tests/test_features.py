"""Tests for stratified splitting and oversampling, using invariants and a brute-force reference."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from kerbline.operators import oversampling
from kerbline.operators.features import compute_class_balance, stratified_split
from kerbline.plans import features
from kerbline.plans.features_sql import CLASS_BALANCE, TRAINING_FEATURES, VOCABULARY
from kerbline.session import temporary_settings
from tests import brute_force
from tests.support import (
    assert_rows,
    event,
    make_df,
    read_input,
    records,
    run_sql,
    collect_tuples,
    write_input,
)


@pytest.fixture(scope="module")
def lopsided_tables(tmp_path_factory):
    """Imbalanced events (mostly closures) with duplicate features and ids, a skewed junction, nulls and outliers."""
    rng = random.Random(4)

    def make_random_event(index):
        return event(
            index // 2,
            index % 5 > 1,
            event_type=rng.choice(["planned", "", None]),
            event_cause=f"cause {index}" if index % 7 == 0 else rng.choice("abc"),
            zone="only",
            junction=rng.choice(["busy", f"J{index // 9}", None]),
            priority=rng.choice(["High", "high"]),
            latitude=rng.choice(
                [0.0, 999.0, None, rng.gauss(-24, 0.01), rng.gauss(-24, 0.01)]
            ),
            longitude=72.0,
            start_datetime=rng.choice(
                [None, f"2024-03-0{rng.randint(1, 4)} {rng.randint(10, 13)}:00:00"]
            ),
        )

    duplicates = [
        event(5000 + index, False, event_cause="a", junction=f"C{index % 2}")
        for index in range(150)
    ]
    return write_input(
        tmp_path_factory.mktemp("lopsided"),
        "road_events",
        [*map(make_random_event, range(1500)), *duplicates],
    )


@pytest.fixture(scope="module")
def reordered_tables(small_tables, tmp_path_factory):
    rows = read_input(small_tables, "road_events")
    return write_input(
        tmp_path_factory.mktemp("reordered"), "road_events", rows[::-1] + rows[:100]
    )


def load_minority_rows(folder):
    return brute_force.impute_minority_rows(
        run_sql(folder, TRAINING_FEATURES).to_pylist()
    )


@pytest.mark.parametrize("distinct_keys", [7, 9_000])
def test_lowest_hashes_are_held_out_and_spread_across_partitions(
    spark, as_if_large, distinct_keys
):
    keys_df = spark.range(0, 10_000, 1, 4).selectExpr(
        f"id % {distinct_keys} AS row_key", "int(id % 10 = 0) AS label"
    )
    split_df = stratified_split(
        keys_df.selectExpr("*", "xxhash64(42L, row_key) AS draw")
    )
    rows = collect_tuples(
        split_df.selectExpr("label", "draw", "split", "spark_partition_id()")
    )
    for label, size in enumerate([9_000, 1_000]):
        splits_in_hash_order = [row[2] for row in sorted(rows) if row[0] == label]
        assert splits_in_hash_order == ["test"] * (size // 5) + ["train"] * (
            size - size // 5
        )
    sizes = Counter(row[3] for row in rows)
    holdout_sizes = Counter(row[3] for row in rows if row[2] == "test")
    assert all(
        0.1 < holdout_sizes[partition] / size < 0.3
        for partition, size in sizes.items()
        if size > 1_500
    )


def test_split_preserves_class_proportions_and_ignores_id_order(spark, medium_tables):
    rows = collect_tuples(features.stratified_split(spark, medium_tables))
    history = run_sql(medium_tables, TRAINING_FEATURES).to_pylist()
    assert Counter(row[:2] for row in rows) == Counter(
        (row["id"], row["label"]) for row in history
    )
    sizes = Counter(row[1:] for row in rows)
    for split in run_sql(medium_tables, CLASS_BALANCE).to_pylist():
        assert (sizes[0, split["split"]], sizes[1, split["split"]]) == (
            split["negatives"],
            split["positives"],
        )
    for quartile in np.array_split([split == "test" for *_, split in sorted(rows)], 4):
        assert quartile.mean() == pytest.approx(0.2, abs=0.03)


@pytest.mark.parametrize(
    "size, closures, tested",
    [(10, 5, (1, 1)), (4, 2, (1, 0)), (12, 6, (2, 1)), (1, 1, (0, 1))],
)
def test_holdout_closure_count_rounds_half_down(spark, size, closures, tested):
    df = make_df(
        spark,
        "label int, row_key bigint",
        [(int(n < closures), n) for n in range(size)],
    )
    labels = [
        label
        for (label,) in collect_tuples(
            stratified_split(df).filter("split = 'test'").select("label")
        )
    ]
    assert (labels.count(0), labels.count(1)) == tested
    assert_rows(
        compute_class_balance(df)
        .filter("split = 'test'")
        .select("negatives", "positives"),
        [tested],
    )


@pytest.mark.parametrize(
    "job", [features.stratified_split, features.oversample_minority]
)
def test_sampling_is_independent_of_row_order_and_partitioning(
    spark, small_tables, reordered_tables, request, job
):
    expected = collect_tuples(job(spark, small_tables))
    request.getfixturevalue("as_if_large")
    assert_rows(job(spark, reordered_tables), expected)


@pytest.mark.parametrize("tables", ["medium_tables", "lopsided_tables"])
def test_neighbours_match_brute_force(spark, request, tables):
    folder = request.getfixturevalue(tables)
    minority = load_minority_rows(folder)
    distances = brute_force.feature_distances(minority)
    indexes_by_id = defaultdict(list)
    for index, row in enumerate(minority):
        indexes_by_id[row["id"]].append(index)
    nearest = np.sort(distances)[:, :5]

    exact_df = features.minority_neighbours(spark, folder)
    expected = [
        (row["id"], rank, float(d))
        for row, top_k in zip(minority, nearest)
        for rank, d in enumerate(top_k, 1)
    ]
    assert_rows(exact_df.drop("neighbour_id"), expected)

    approx_rows = collect_tuples(features.approx_minority_neighbours(spark, folder))
    assert Counter(row[:2] for row in approx_rows) == Counter(
        row[:2] for row in expected
    )
    assert (
        np.mean(
            [
                distance <= nearest[indexes_by_id[id], 4].max() + 1e-9
                for id, _, _, distance in approx_rows
            ]
        )
        >= 0.9
    )
    for id, _, neighbour_id, distance in collect_tuples(exact_df) + approx_rows:
        assert np.isclose(
            distances[np.ix_(indexes_by_id[id], indexes_by_id[neighbour_id])],
            distance,
            rtol=0,
            atol=1e-9,
        ).any()


@pytest.mark.parametrize("tables", ["small_tables", "lopsided_tables"])
def test_synthetic_samples_balance_classes_and_interpolate_neighbours(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    minority = load_minority_rows(folder)
    distances = brute_force.feature_distances(minority)
    indexes = {
        row["feature"]: row["feature_index"]
        for row in run_sql(folder, VOCABULARY).to_pylist()
    }
    samples = records(features.oversample_minority(spark, folder))
    expected_count = run_sql(folder, TRAINING_FEATURES).num_rows - 2 * len(minority)
    assert sorted(sample["sample_no"] for sample in samples) == list(
        range(1, expected_count + 1)
    )
    assert {sample["label"] for sample in samples} == {minority[0]["label"]}

    def is_valid_interpolation(sample, base, neighbour):
        start = brute_force.encode_features(minority[base])
        end = brute_force.encode_features(minority[neighbour])
        expected = {
            indexes[name]: start[name] + sample["fraction"] * (end[name] - start[name])
            for name in {*start, *end}
        }
        nonzero_indexes = sorted(index for index, value in expected.items() if value)
        return (
            distances[base, neighbour] <= np.sort(distances[base])[4] + 1e-9
            and nonzero_indexes == sample["feature_indexes"]
            and all(
                math.isclose(expected[index], value)
                for index, value in zip(nonzero_indexes, sample["feature_values"])
            )
        )

    for sample in samples:
        parent_ids = sample["base_id"], sample["neighbour_id"]
        parents = (
            [index for index, row in enumerate(minority) if row["id"] == id]
            for id in parent_ids
        )
        assert 0 <= sample["fraction"] < 1 and any(
            is_valid_interpolation(sample, *pair)
            for pair in itertools.product(*parents)
        )


def test_neighbours_are_found_without_adaptive_execution(spark, awkward_tables):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rank_counts = Counter(
            rank
            for _, rank, *_ in collect_tuples(
                features.minority_neighbours(spark, awkward_tables)
            )
        )
    negative_count = run_sql(
        awkward_tables, f"{TRAINING_FEATURES} WHERE label = 0"
    ).num_rows
    assert rank_counts == dict.fromkeys(range(1, 6), negative_count)


@pytest.mark.parametrize(("closures", "samples"), [(0, 0), (1, 0), (2, 6), (5, 0)])
def test_sample_count_for_tiny_minority_or_balanced_classes(
    spark, tmp_path, closures, samples
):
    folder = write_input(
        tmp_path, "road_events", [event(n, n < closures) for n in range(10)]
    )
    assert features.oversample_minority(spark, folder).count() == samples


def test_candidate_pairs_for_coordinate_outliers_scale_linearly(spark, monkeypatch):
    def hash_bucket(salt, num_buckets):
        return f"pmod(xxhash64(id, '{salt}'), {num_buckets})"

    def count_outlier_pairs_per_row(size):
        cardinalities = {
            "event_cause": 20,
            "zone": 30,
            "day_name": 7,
            "month": 8,
            "junction": size // 20,
        }
        df = spark.range(size).selectExpr(
            "id AS row_key",
            "1 AS label",
            f"double({hash_bucket('hour', 24)}) AS hour",
            *(
                f"string({hash_bucket(name, count)}) AS {name}"
                for name, count in cardinalities.items()
            ),
            f"CASE id % 100 WHEN 0 THEN 0D WHEN 1 THEN 999D ELSE 13 + {hash_bucket('y', 9999)} / 1e4 END AS latitude",
            f"77 + {hash_bucket('x', 9999)} / 1e4 AS longitude",
        )
        pairs_df = oversampling.find_nearest_neighbours(
            minority := oversampling.MinorityClass.of(df, size, size)
        )
        return (
            pairs_df.join(
                minority.members.table.filter("latitude IN (0, 999)"), "member", "semi"
            ).count()
            / size
        )

    monkeypatch.setattr(oversampling, "first_per_group", lambda pairs_df, *_: pairs_df)
    assert count_outlier_pairs_per_row(30_000) <= 1.2 * count_outlier_pairs_per_row(
        3_000
    )
