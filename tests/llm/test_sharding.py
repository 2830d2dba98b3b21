"""Tests for sharding by extendible hashing against a recursive bucket-splitting reference."""

from collections import Counter

import pytest
import xxhash

from creditloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_jvm_only_plan,
    make_documents_df,
    collect_sorted_records,
    with_clashing_columns,
)
from tests.support import assert_tables_equal


def reference_split_shards(sizes, max_bytes, prefix=""):
    if sum(sizes.values()) <= max_bytes or len(sizes) == 1:
        return dict.fromkeys(sizes, "b" + prefix)
    child_buckets = {"0": {}, "1": {}}
    for doc_id, size in sizes.items():
        hash_bits = f"{xxhash.xxh64_intdigest(doc_id.to_bytes(8, 'little'), 42):064b}"
        child_buckets[hash_bits[len(prefix)]][doc_id] = size
    return reference_split_shards(
        child_buckets["0"], max_bytes, prefix + "0"
    ) | reference_split_shards(child_buckets["1"], max_bytes, prefix + "1")


@pytest.mark.parametrize("limit", [100, 3000, 10**6])
def test_splits_only_oversized_buckets(spark, limit):
    texts = [
        *EDGE_CASE_TEXTS,
        "é" * 50,
        "x" * 101,
        "x" * 200_000,
        *("x" * (index * 37 % 90) for index in range(400)),
    ]
    sizes = {doc_id: len((text or "").encode()) for doc_id, text in enumerate(texts)}
    rows = collect_sorted_records(
        assign_shards(make_documents_df(spark, texts).repartition(3), limit), "doc_id"
    )
    assert len(rows) == len(texts)
    assert {row["doc_id"]: row["shard"] for row in rows} == reference_split_shards(
        sizes, limit
    )
    assert all(
        (row["depth"], row["n_bytes"]) == (len(row["shard"]) - 1, sizes[row["doc_id"]])
        for row in rows
    )


def test_skewed_ids_overflow_into_shards_within_size_limit(spark):
    skewed_rows = [
        (doc_id, "x" * (index * 13 % 100))
        for index in range(150)
        for doc_id in (7, None)
    ]
    rows = collect_sorted_records(
        assign_shards(make_documents_df(spark, ["y" * 30] * 50, skewed_rows), 100),
        "doc_id",
    )
    bytes_by_shard = Counter()
    for row in rows:
        bytes_by_shard[row["shard"]] += row["n_bytes"]
    assert len(rows) == 350 and max(bytes_by_shard.values()) <= 100


def test_writes_all_rows_with_one_file_per_shard(spark, tmp_path):
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, *["z" * 40] * 30]),
        "slot",
        "path",
        "leaf",
    )
    written_df = write_shards(docs_df, str(tmp_path / "shards"), 300)
    assert_tables_equal(written_df.drop("shard", "depth", "n_bytes"), docs_df)
    assert (
        len(list(tmp_path.glob("shards/shard=b*/*.parquet")))
        == written_df.select("shard").distinct().count()
        > 4
    )
    assert_jvm_only_plan(assign_shards(docs_df))


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        write_shards(make_documents_df(spark), str(tmp_path / "shards"))
        .select("doc_id", "shard")
        .count()
        == 0
    )
