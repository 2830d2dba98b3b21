"""Tests for tokenization and sequence packing, including lossless round trips and least-squares optimality."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creditloom.llm.jobs import TOKENIZER, read_corpus_table, sequence_layout
from creditloom.llm.packing import build_sequences, pack_pieces
from creditloom.llm.packing_plan import (
    enumerate_exact_fills,
    fit_patterns,
    pack_greedily,
    plan_placements,
    solve_repeats,
)
from creditloom.llm.tokens import (
    TOKEN_ID_DTYPE,
    CachingEncoder,
    tokenize_pieces,
    tokenizer_path,
)
from creditloom.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_sorted_records,
    with_clashing_columns,
)
from tests.support import get_sample_data_dir


def reference_token_ids(texts, tokenizer_name=TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_caching_encoder_matches_reference_token_ids(name):
    encoder = CachingEncoder(
        Path(tokenizer_path(name)).read_text("utf-8"), max_known_ids=1000
    )
    tokenizer_edge_cases = ["it 's IT'S a<|endoftext|>b ΟΔΟΣ ́x    y\x85z\x1f 12,5"]
    for texts in (
        [None],
        [*EDGE_CASE_TEXTS, *tokenizer_edge_cases],
        [generate_text(0, 300), "one"],
        [generate_text(1, 30_000, 10**5)],
        tokenizer_edge_cases,
        [""],
    ):
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == reference_token_ids(texts, name)


@pytest.mark.parametrize("depth", [1, 2, 4])
def test_enumerates_all_exact_fills(depth):
    expected = [
        list(sizes)
        for sizes in combinations_with_replacement(range(13), depth)
        if sum(sizes) == 12
    ]
    assert enumerate_exact_fills(12, depth).tolist() == expected


@settings(max_examples=150)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=24)
)
def test_repeats_satisfy_nonnegative_least_squares_optimality(counts):
    histogram = np.array([0, *counts])
    fills = enumerate_exact_fills(len(counts), 3)
    weights = np.arange(len(histogram))
    matrix = weights * np.array(
        [np.bincount(fill, minlength=len(histogram)) for fill in fills]
    )
    repeats = solve_repeats(fills, histogram)
    negative_gradient = (
        matrix @ (weights * histogram - repeats @ matrix) / (1 + histogram.max())
    )
    assert (
        repeats.min() >= 0
        and negative_gradient.max() < 1e-5
        and np.abs(negative_gradient[repeats > 0]).max(initial=0) < 1e-5
    )


@settings(max_examples=150)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 50]), min_size=8, max_size=30))
def test_plan_places_each_piece_once_within_sequence_capacity(counts):
    lengths_by_size = defaultdict(list)
    sequence_lengths = Counter()
    for length in range(len(counts), 0, -1):
        lengths_by_size[-(-length * 8 // len(counts))] += [length] * counts[length - 1]
    unplaced = {
        (size, rank): length
        for size, lengths in lengths_by_size.items()
        for rank, length in enumerate(lengths)
    }
    for size, first_rank, end_rank, first_sequence, per_sequence in plan_placements(
        np.array([0, *counts]), 8, 3
    ):
        for rank in range(first_rank, end_rank):
            sequence_lengths[
                first_sequence + (rank - first_rank) // per_sequence
            ] += unplaced.pop((size, rank))
    assert not unplaced and all(
        0 < sequence_lengths[sequence_id] <= len(counts)
        for sequence_id in range(len(sequence_lengths))
    )


def test_least_squares_finds_optimal_packing_that_greedy_misses():
    histogram = np.bincount([5, 4, 4, 3, 2, 2] * 100, minlength=11)
    assert sum(pattern.repeats for pattern in fit_patterns(histogram, 3)) == 200
    assert sum(pattern.repeats for pattern in pack_greedily(histogram)) > 200


def test_short_documents_pack_with_low_padding():
    lengths = np.minimum(
        np.random.default_rng(0).lognormal(4, 1.1, 10**6).astype(int) + 1, 4096
    )
    *_, last_placement = plan_placements(np.bincount(lengths, minlength=4097), 256, 4)
    sequence_count = (
        last_placement.first_sequence
        + (last_placement.end_rank - last_placement.first_rank)
        // last_placement.per_sequence
    )
    assert lengths.sum() > 0.995 * 4096 * sequence_count


def test_document_tokens_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(seed, seed % 40) for seed in range(150)),
        *["same length"] * 100,
    ]
    packed_df = pack_pieces(
        tokenize_pieces(
            make_documents_df(spark, texts), tokenizer_path(TOKENIZER), 2, 100
        ),
        100,
        sizes=32,
    )
    sequence_rows = collect_sorted_records(
        build_sequences(packed_df, 100, pad_id=7), "sequence_id"
    )
    sequences = [
        np.frombuffer(row["ids"], TOKEN_ID_DTYPE).tolist() for row in sequence_rows
    ]
    assert all(
        ids[sum(row["lengths"]) :] == [7] * (100 - sum(row["lengths"]))
        for ids, row in zip(sequences, sequence_rows)
    )
    tokens_by_doc = defaultdict(list)
    for piece in collect_sorted_records(packed_df, "doc_id", "start"):
        tokens_by_doc[piece["doc_id"]] += sequences[piece["sequence_id"]][
            piece["offset"] :
        ][: piece["length"]]
    assert list(tokens_by_doc.values()) == [
        [*ids, 2] for ids in reference_token_ids(texts)
    ]


def test_sample_corpus_packs_contiguously_with_low_padding(spark):
    data_dir = get_sample_data_dir("sf0.01")
    docs = collect_sorted_records(read_corpus_table(spark, data_dir), "doc_id")
    expected = {
        doc["doc_id"]: [*ids, 2]
        for doc, ids in zip(docs, reference_token_ids([doc["text"] for doc in docs]))
    }
    sequence_lengths = Counter()
    for piece in collect_sorted_records(
        sequence_layout(spark, data_dir), "sequence_id", "offset"
    ):
        ids = np.array(expected[piece["doc_id"]], "<u4")
        assert piece["ids_crc32"] == zlib.crc32(
            ids[piece["start"] :][: piece["length"]].tobytes()
        )
        assert (piece["offset"], piece["doc_tokens"]) == (
            sequence_lengths[piece["sequence_id"]],
            len(ids),
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert (
        sequence_lengths.total()
        == sum(map(len, expected.values()))
        > 0.985 * 4096 * len(sequence_lengths)
    )
    assert max(sequence_lengths.values()) <= 4096


def test_handles_empty_input_duplicate_rows_and_extra_columns(spark):
    pieces_df = with_clashing_columns(
        create_local_dataframe(spark, [(None, 4)] * 4, "doc_id long, length long"),
        "offset",
        "piece",
    )
    rows = collect_sorted_records(pack_pieces(pieces_df, 8), "sequence_id", "offset")
    assert [(row["sequence_id"], row["offset"]) for row in rows] == [
        (0, 0),
        (0, 4),
        (1, 0),
        (1, 4),
    ]
    assert {row["piece"] for row in rows} == {"mine"}
    assert (
        pack_pieces(
            tokenize_pieces(make_documents_df(spark), tokenizer_path(TOKENIZER), 2, 8),
            8,
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="longer than a sequence"):
        pack_pieces(pieces_df, 3)
