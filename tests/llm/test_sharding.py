import xxhash

from kerbline.llm.queries import document_shards
from kerbline.llm.sharding import (
    build_directory,
    read_directory,
    read_by_key,
    write_shards,
)
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, read_input, records, collect_tuples

MAX_SHARD_BYTES = 2000
UNIFORM_ROWS = [(doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(300)]
EDGE_CASE_ROWS = [
    *((-1, generate_text(seed, 30)) for seed in range(50)),
    *[(-2, generate_text(0, 100))] * 5,
    (-3, generate_text(1, 50_000)),
    (None, "no id"),
    (None, None),
    (-4, None),
]


def shard_key_bits(doc_id, text):
    key_hash = (
        42
        if doc_id is None
        else xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
    )
    content_hash = 42 if text is None else xxhash.xxh64_intdigest(text.encode(), 42)
    return f"{key_hash:064b}"[:40] + f"{content_hash:064b}"[:22]


def split_shards_by_prefix(rows, prefix=""):
    """Recursively split rows by hash prefix, yielding each shard's id, depth, size in bytes and rows."""
    size = sum(len((text or "").encode()) for _, text in rows)
    if size > MAX_SHARD_BYTES and len(set(rows)) > 1:
        for bit in "01":
            yield from split_shards_by_prefix(
                [row for row in rows if shard_key_bits(*row)[len(prefix)] == bit],
                prefix + bit,
            )
    elif rows:
        yield int(f"1{prefix}", 2), len(prefix), size, rows


def test_written_shards_match_recursive_prefix_split(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    expected_shards = list(split_shards_by_prefix(UNIFORM_ROWS + EDGE_CASE_ROWS))
    written_df = write_shards(
        with_clashing_columns(documents(spark, UNIFORM_ROWS + EDGE_CASE_ROWS)),
        output_dir,
        MAX_SHARD_BYTES,
    )
    expected_rows = [
        (shard_id, *row) for shard_id, _, _, rows in expected_shards for row in rows
    ]
    assert_rows(written_df.select("shard_id", "doc_id", "text"), expected_rows)
    assert_clashing_columns_preserved(records(written_df))
    assert_rows(
        read_directory(spark, output_dir).drop("key"),
        [(*shard[:3], shard[2] > MAX_SHARD_BYTES) for shard in expected_shards],
    )
    assert sum(size > MAX_SHARD_BYTES for _, _, size, _ in expected_shards) == 2
    assert len(list(tmp_path.glob("out/shards/*/*.parquet"))) == len(expected_shards)
    for key in (7, -1, None, 1000):
        matching_rows = [row for row in UNIFORM_ROWS + EDGE_CASE_ROWS if row[0] == key]
        assert_rows(
            read_by_key(spark, output_dir, key).select("doc_id", "text"), matching_rows
        )


def test_new_rows_split_only_overflowing_shards(spark, as_if_large):
    def get_shard_assignments(rows):
        docs = documents(spark, rows)
        return dict(
            collect_tuples(
                build_directory(docs, MAX_SHARD_BYTES)
                .assign(docs)
                .select("doc_id", "shard_id")
            )
        )

    before = get_shard_assignments(UNIFORM_ROWS)
    after = get_shard_assignments([*UNIFORM_ROWS, (1000, "x" * 1900)])
    split_shard_ids = {
        shard_id for doc_id, shard_id in before.items() if after[doc_id] != shard_id
    }
    assert len(split_shard_ids) == 1 and f"{after[1000]:b}".startswith(
        f"{split_shard_ids.pop():b}"
    )


def test_output_lists_every_sample_document(spark, small_tables):
    expected = [
        (row["doc_id"], len(row["text"].encode()), False)
        for row in read_input(small_tables, "documents")
    ]
    assert_rows(
        document_shards(spark, small_tables).select("doc_id", "n_bytes", "oversized"),
        expected,
    )


def test_empty_input(spark, tmp_path):
    assert write_shards(
        documents(spark, []), str(tmp_path / "out"), MAX_SHARD_BYTES
    ).isEmpty()
    assert read_directory(spark, str(tmp_path / "out")).isEmpty()
