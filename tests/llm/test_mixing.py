import re
from collections import Counter

import numpy as np
import pytest

from kerbline.llm.mixing import permute_index, plan_mix
from kerbline.llm.queries import source_mix
from kerbline.llm.queries_sql import MIX_TARGETS
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, assert_rows, records, collect_tuples


def make_numbered_words(prefix, count):
    """Return a text of ``prefix:index`` words, so that each word can be traced to its origin."""
    return " \n".join(f"{prefix}:{i}" for i in range(count))


def assert_on_target(usage):
    sampled_counts = Counter()
    for row in usage:
        epochs = row["target"] / row["source_size"] if row["source_size"] else 0
        assert (
            int(epochs) * row["size"]
            <= row["taken"]
            <= min(3, int(epochs) + 1) * row["size"]
        )
        sampled_counts[row["source"], row["target"]] += row["taken"]
    assert all(
        abs(num_words - target) <= 0.5
        for (_, target), num_words in sampled_counts.items()
    )


def test_sample_corpus_matches_sql_targets(spark, small_tables):
    usage = source_mix(spark, small_tables).toArrow()
    assert_matches_sql(
        usage.select(["doc_id", "size", "source_size", "target"]),
        small_tables,
        MIX_TARGETS,
    )
    assert_on_target(usage.to_pylist())


@pytest.mark.parametrize("size", [1, 2, 1000])
def test_permute_index_is_bijective(spark, size):
    permuted_df = spark.range(size).selectExpr(
        *(f"{permute_index('id', size, key)} AS by_{key}" for key in "12")
    )
    first, second = zip(*collect_tuples(permuted_df))
    assert sorted(first) == sorted(second) == list(range(size))
    if size > 2:
        assert (
            np.abs(np.corrcoef([first, second, range(size)]) - np.eye(3)).max() < 0.15
        )


ROWS = [
    *(
        (doc_id, make_numbered_words(doc_id, doc_id % 23), "hot")
        for doc_id in range(90)
    ),
    (100, make_numbered_words("tiny", 11), "Z"),
    (101, make_numbered_words("long", 900), "é"),
    (102, None, "blank"),
    (103, " ", "blank"),
    *[(104, make_numbered_words("twin", 40), "")] * 2,
    (None, make_numbered_words("lost", 130), None),
]


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(
        with_clashing_columns(documents(spark, ROWS)),
        (5, 2, 1),
        block_words=8,
        shard_blocks=50,
    )


def test_redistributes_quota_of_exhausted_sources(mix):
    usage = records(mix.usage())
    assert len(usage) == len(ROWS)
    words_per_weight = (sum(row["size"] for row in usage) - 3 * 80 - 3 * 11) / 8
    targets = {
        "": 240,
        "Z": 33,
        "blank": 0,
        "hot": 5 * words_per_weight,
        "é": 2 * words_per_weight,
        None: words_per_weight,
    }
    assert {row["source"]: row["target"] for row in usage} == pytest.approx(targets)
    assert_on_target(usage)


def test_blocks_and_documents_contain_same_words(mix):
    blocks = records(mix.blocks())
    mixed = records(mix.documents())
    word_counts = Counter(word for block in blocks for word in block["words"])
    assert word_counts == Counter(word for row in mixed for word in row["text"].split())
    assert (
        word_counts["tiny:10"] == 3
        and word_counts["twin:0"] == 6
        and word_counts["long:899"] <= 1
    )
    sampled_counts = Counter()
    for row in records(mix.usage()):
        sampled_counts[row["doc_id"]] += row["taken"]
    assert (
        Counter(row["doc_id"] for row in mixed for _ in row["text"].split())
        == +sampled_counts
    )
    assert [row["text"] for row in mixed if row["doc_id"] == 100] == [
        make_numbered_words("tiny", 11)
    ] * 3
    assert_clashing_columns_preserved(mixed)


def test_shards_are_full_and_interleave_sources(mix):
    blocks = records(mix.blocks())
    assert sorted(50 * block["shard"] + block["slot"] for block in blocks) == list(
        range(len(blocks))
    )
    partial_block_counts = Counter(
        block["source"] for block in blocks if len(block["words"]) != 8
    )
    assert partial_block_counts == {"Z": 3, "hot": 2, "é": 1, None: 2}
    hot_blocks_per_shard = Counter(
        block["shard"] for block in blocks if block["source"] == "hot"
    )
    assert all(
        15 <= hot_blocks_per_shard[shard] <= 40 for shard in range(len(blocks) // 50)
    )


def test_mix_is_independent_of_partitioning(spark, mix, as_if_large):
    repartitioned_mix = plan_mix(
        documents(spark, ROWS[::-1]).repartition(5),
        (5, 2, 1),
        block_words=8,
        shard_blocks=50,
    )
    assert_rows(repartitioned_mix.usage(), collect_tuples(mix.usage()))


def test_accepts_weights_by_source_name(spark):
    usage = records(plan_mix(documents(spark, ROWS), {"Z": 1, None: 1}).usage())
    assert {row["source"]: row["taken"] for row in usage if row["taken"]} == {
        "Z": 33,
        None: 390,
    }


def test_query_plans_contain_no_python_udfs(mix, capsys):
    for df in (mix.usage(), mix.documents(), mix.blocks()):
        df.explain()
    assert not {"Python", "Arrow", "Pandas"} & set(
        re.findall("[A-Z][a-z]+", capsys.readouterr().out)
    )


def test_empty_input(spark):
    assert plan_mix(documents(spark, []), [1]).usage().isEmpty()
