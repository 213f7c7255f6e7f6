"""Tests for the operators that keep large and skewed tables distributed across partitions."""

import itertools
import random
import statistics

import pytest
from pyspark.sql.functions import desc

from kerbline.operators.cleaning import drop_repeats
from kerbline.operators.features import compute_exact_medians
from kerbline.operators.joins import LookupTable
from kerbline.operators.ordering import add_row_numbers, with_running_sums
from tests.support import assert_rows, make_df, collect_tuples


@pytest.mark.usefixtures("as_if_large")
class TestAsIfLarge:
    def test_row_numbers_are_consecutive_across_range_partitions(self, spark):
        values = random.Random(1).sample(range(10_000), 500)
        numbered_df, totals = add_row_numbers(
            make_df(spark, "x int", zip(values)), [desc("x")], "place", top="max(x)"
        )
        assert numbered_df.rdd.getNumPartitions() > 1
        assert collect_tuples(numbered_df) == list(
            zip(sorted(values, reverse=True), itertools.count(1))
        )
        assert totals == {"rows": 500, "top": max(values)}

    def test_running_sums_span_partitions_and_reset_per_group(self, spark):
        rows = [
            (group, x)
            for group, size in {None: 150, "a": 3, "hot": 400, "z": 40}.items()
            for x in range(size)
        ]
        sums_df = with_running_sums(
            make_df(spark, "g string, x int", rows), ["g"], ["x"], n="1", total="x"
        )
        assert_rows(sums_df, [(group, x, x + 1, x * (x + 1) // 2) for group, x in rows])

    @pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
    def test_salted_join_matches_unsalted_join(self, spark, how):
        keys = ["hot"] * 200 + ["unlisted"] * 30 + [None] * 30 + ["a", "b"]
        skewed_df = make_df(
            spark, "k string, x int", zip(keys, itertools.count())
        ).repartition(8)
        lookup_df = make_df(
            spark,
            "k string, v int",
            [("hot", 1), ("hot", 2), ("a", 3), ("unused", 4), (None, 5)],
        )
        assert_rows(
            LookupTable.of(lookup_df).join(skewed_df, "k", how),
            collect_tuples(skewed_df.join(lookup_df, "k", how)),
        )

    def test_salting_spreads_identical_hot_key_rows_across_partitions(self, spark):
        skewed_df = make_df(spark, "k string", [("hot",)] * 200).repartition(8)
        joined_df = LookupTable.of(
            make_df(spark, "k string, v int", [("hot", 1)])
        ).join(skewed_df, "k")
        assert (
            len(set(collect_tuples(joined_df.selectExpr("spark_partition_id()")))) > 1
        )

    def test_medians_are_exact(self, spark):
        rng = random.Random(2)
        rows = [
            (rng.gauss(0, 1), n % 2, n if n else None, 10.0 * (n < 4) * n or None, None)
            for n in range(20_000)
        ]
        medians = compute_exact_medians(
            make_df(spark, "a double, b int, c int, d double, e double", rows), "abcde"
        )
        columns = zip("abcd", zip(*rows))
        assert medians == {
            name: statistics.median(x for x in values if x is not None)
            for name, values in columns
        }


def test_small_lookup_table_is_broadcast(spark, capsys):
    LookupTable.of(make_df(spark, "k int, v int", [(1, 2)])).join(
        spark.range(9).selectExpr("int(id) AS k"), "k"
    ).explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_deduplication_compares_all_columns_even_when_selecting_a_subset(spark):
    rows = [
        (1, "a", None, 0.0),
        (1, "a", None, -0.0),
        (1, None, "a", 0.0),
        (1, "a", "", 0.0),
        (2, "a", None, 0.0),
    ]
    events_df = make_df(spark, "id int, x string, y string, z double", rows * 2)
    assert_rows(drop_repeats(events_df, "id"), [(1,), (1,), (1,), (2,)])
    assert drop_repeats(events_df).count() == 4
