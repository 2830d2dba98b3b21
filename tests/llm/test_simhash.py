"""Tests for SimHash fingerprinting and clustering against a brute-force, all-pairs reference."""

import random
from itertools import combinations

import pytest
import xxhash

from creditloom.llm.components import with_component_ids
from creditloom.llm.jobs import near_duplicate_documents, read_corpus_table
from creditloom.llm.simhash import (
    Ring,
    drop_near_duplicates,
    compute_fingerprints,
    cluster_fingerprints,
)
from creditloom.llm.tiles import assign_tiles
from creditloom.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_sorted_records,
    connected_components,
    with_clashing_columns,
    split_words,
)
from tests.support import get_sample_data_dir


def simhash(text):
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1))
        if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, distance=4):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= distance
    ]
    return connected_components(fingerprints, edges)


def test_fingerprints_match_reference_for_edge_case_short_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(length, length) for length in range(8)),
        "a b c d " * 9 + "e",
        generate_text(0, 70_000),
        None,
    ]
    actual = collect_sorted_records(
        compute_fingerprints(make_documents_df(spark, texts).coalesce(2)), "doc_id"
    )
    assert [row["fingerprint"] % 2**64 for row in actual] == [
        simhash(text) for text in texts
    ]


@pytest.mark.parametrize("keyed_segments", range(1, 6))
def test_fingerprints_within_distance_share_a_band_key(keyed_segments):
    ring = Ring(4, keyed_segments)
    masks = [mask for _, mask in ring.bands()]
    assert all(
        any(not mask & sum(changed_halves) for mask in masks)
        for changed_halves in combinations(ring.halves(0), 4)
    )


@pytest.mark.parametrize(
    ("distance", "keyed_segments", "max_slice_rows"),
    [(4, 1, 64), (4, 3, 2048), (6, 2, 64)],
)
def test_clusters_match_all_pairs_reference(
    spark, distance, keyed_segments, max_slice_rows
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(400)]
    neighbours = [
        centre
        ^ sum(2**bit for bit in rng.sample(range(64), distance + rng.randrange(2)))
        for centre in centres
    ]
    hot_bucket = [
        centres[0] ^ sum(2**bit for bit in rng.sample(range(40), distance + 2))
        for _ in range(400)
    ]
    fingerprints = {
        doc_id: value - 2**63
        for doc_id, value in enumerate(centres + neighbours + hot_bucket + centres[:9])
    }
    df = create_local_dataframe(
        spark, list(fingerprints.items()), "doc_id long, fingerprint long"
    )
    clusters_df = cluster_fingerprints(
        df, distance, keyed_segments, max_slice_rows
    ).select("doc_id", "component_id")
    assert sorted(clusters_df.collect()) == sorted(
        reference_components(fingerprints, distance).items()
    )


def test_skewed_bucket_is_split_into_small_tiles(spark):
    df = spark.range(3000).selectExpr(
        "id AS node", "0 AS band", "if(id < 1000, 0, id) AS bucket"
    )
    assert (
        assign_tiles(df, 50)
        .groupBy("bucket", "tile")
        .count()
        .groupBy()
        .max("count")
        .first()[0]
        < 150
    )


def test_rows_are_not_replicated_for_comparisons_within_a_clique(spark):
    df = spark.range(30_000).selectExpr("id AS node", "0 AS band", "id % 2 AS bucket")
    tiled_df = assign_tiles(df, 100, clique="if(node IN (1, 3), NULL, 7)")
    assert tiled_df.count() == 14_998 + 2 * (1 + 150)


def test_connected_components_when_graph_exceeds_task_edge_limit(spark):
    edges = [(node, node + 1) for node in range(150)] + [
        (400, node) for node in range(200, 300)
    ]
    edges += [(301, 302), (303, 303)]
    nodes_df = spark.range(401).selectExpr("id AS node", "id AS smallest_id")
    components_df = with_component_ids(
        nodes_df,
        create_local_dataframe(spark, edges, "a long, b long"),
        max_task_edges=20,
    )
    assert dict(
        components_df.select("node", "component_id").collect()
    ) == connected_components(range(401), edges)


def test_sample_corpus_matches_all_pairs_reference(spark):
    data_dir = get_sample_data_dir("sf0.001")
    fingerprints = {
        row.doc_id: simhash(row.text)
        for row in read_corpus_table(spark, data_dir).collect()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_components(fingerprints).items()
    ]
    assert sorted(near_duplicate_documents(spark, data_dir).collect()) == sorted(
        expected
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_text(0, 3000)
    other_text = generate_text(1, 100)
    docs_df = make_documents_df(
        spark,
        [text, text.upper(), text + " more", None, ""],
        [(None, other_text)] * 3 + [(None, text)],
    )
    docs_df = with_clashing_columns(docs_df, "fingerprint", "component_id")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [
        (row["doc_id"], row["text"])
        for row in collect_sorted_records(deduplicated_df, "doc_id")
    ] == [(0, text), (3, None), (None, other_text)]
    assert drop_near_duplicates(make_documents_df(spark)).count() == 0
