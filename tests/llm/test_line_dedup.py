"""Tests for line-chunk deduplication against a sequential, set-based reference implementation."""

import random
from functools import partial

import pytest
import xxhash
from pyspark.sql import functions as F

from creditloom.llm import line_dedup
from creditloom.llm.line_dedup import (
    ChunkingConfig,
    drop_duplicate_chunks,
    line_chunks,
    remove_duplicate_chunks,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_sorted_records,
    with_clashing_columns,
    split_words,
)
from tests.support import configured


def generate_lines(first_seed, count):
    return [generate_text(seed, 8) for seed in range(first_seed, first_seed + count)]


def find_chunk_spans(text_lines, chunking):
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in text_lines]
    rolling_hashes = []
    for index in range(len(hashes)):
        window_hash = 2**63
        for lag, line_hash in zip(range(chunking.window), hashes[index::-1]):
            window_hash ^= (line_hash << lag | line_hash >> 64 - lag) % 2**64
        rolling_hashes.append(window_hash)
    horizon = chunking.horizon
    boundaries = [
        index + 1
        for index in range(horizon, len(hashes) - horizon - 1)
        if min(rolling_hashes[index - horizon : index])
        > rolling_hashes[index]
        <= min(rolling_hashes[index : index + horizon + 1])
    ]
    for start, end in zip([0, *boundaries], [*boundaries, len(hashes)]):
        chunk = text_lines[start:end]
        if (
            sum(bool(split_words(line)) for line in chunk) > 1
            and len("\n".join(chunk).encode()) >= chunking.min_bytes
        ):
            yield start, end


def find_bridge_spans(text_lines, chunking):
    nonblank_indices = [
        index
        for index, line in enumerate(text_lines)
        if split_words(line) and chunking.passage_words
    ]
    for indices in (nonblank_indices, nonblank_indices[::-1]):
        for offset, start in enumerate(indices):
            word_count = 0
            for line_count, index in enumerate(
                indices[offset : offset + chunking.passage_lines], 1
            ):
                word_count += len(split_words(text_lines[index]))
                if (
                    word_count > chunking.passage_words
                    or line_count == chunking.passage_lines
                ):
                    yield min(start, index), max(start, index) + 1
                    break


def reference_deduplicate(texts, chunking):
    seen = set()
    for text in texts:
        text_lines, dropped_indices = (text or "").split("\n"), set()
        for start, end in sorted(
            {
                *find_chunk_spans(text_lines, chunking),
                *find_bridge_spans(text_lines, chunking),
            }
        ):
            chunk_text = "\n".join(text_lines[start:end])
            if chunk_text in seen:
                dropped_indices.update(range(start, end))
            seen.add(chunk_text)
        yield text and "\n".join(
            line
            for index, line in enumerate(text_lines)
            if index not in dropped_indices
        ), len(dropped_indices)


def run_line_dedup(docs_df, *options):
    return [
        (row["text"], row["n_removed_lines"])
        for row in collect_sorted_records(
            remove_duplicate_chunks(docs_df, *options), "doc_id"
        )
    ]


@pytest.mark.parametrize(
    "chunking",
    [ChunkingConfig(), ChunkingConfig(3, 2, 0, None), ChunkingConfig(1, 4, 200, 20, 2)],
)
def test_matches_sequential_reference(spark, chunking):
    rng = random.Random(0)
    line_pool = [
        *generate_lines(0, 40),
        "",
        " ",
        generate_text(50, 50),
        generate_text(51, 51),
        *generate_lines(60, 20),
    ]
    passages = [line_pool[rng.randrange(64) :][: rng.randrange(20)] for _ in range(240)]
    texts = [
        "\n".join(sum(passages[start : start + 3], [])) for start in range(0, 240, 3)
    ]
    texts += [*EDGE_CASE_TEXTS * 2, *texts[:5], "\n".join(generate_lines(0, 20) * 100)]
    assert run_line_dedup(
        make_documents_df(spark, texts).repartition(4), chunking
    ) == list(reference_deduplicate(texts, chunking))


@pytest.mark.parametrize(
    ("chunking", "at_least"),
    [(ChunkingConfig(), 40), (ChunkingConfig(passage_words=None), 30)],
)
def test_detects_duplicate_passage_at_any_line_offset(spark, chunking, at_least):
    passage = generate_lines(0, 40)
    texts = [
        "\n".join(
            generate_lines(100 * offset + 100, offset)
            + passage
            + generate_lines(100 * offset + 150, 3)
        )
        for offset in range(8)
    ]
    first, *rest = run_line_dedup(make_documents_df(spark, texts), chunking)
    assert first == (texts[0], 0)
    for (text, removed_count), original in zip(rest, texts[1:]):
        assert removed_count >= at_least and set(original.split("\n")) - set(
            text.split("\n")
        ) <= set(passage)


def test_removes_entire_duplicate_passage_over_fifty_words_regardless_of_wrapping(
    spark,
):
    rng, texts, expected = random.Random(1), [], []
    for seed in range(0, 6000, 100):
        words = [f"p{seed}w{index}" for index in range(rng.randint(51, 90))]
        line_breaks = sorted(
            rng.sample(range(1, len(words)), rng.choice([0, 1, 2, 3, 6, 50]))
        )
        passage = [
            " ".join(words[start:end])
            for start, end in zip([0, *line_breaks], [*line_breaks, None])
        ]
        original = "\n".join(
            generate_lines(seed, 2) + passage + generate_lines(seed + 10, 1)
        )
        prefix = generate_lines(seed + 20, rng.randrange(4))
        suffix = generate_lines(seed + 30, rng.randrange(4))
        texts += [original, "\n".join(prefix + passage + suffix)]
        expected += [(original, 0), ("\n".join(prefix + suffix), len(passage))]
    assert run_line_dedup(make_documents_df(spark, texts)) == expected


def test_preserves_short_line_shared_across_documents(spark):
    texts = [
        "\n".join(
            [
                *generate_lines(seed, 3),
                generate_text(0, 50),
                *generate_lines(seed + 5, 3),
            ]
        )
        for seed in range(10, 200, 10)
    ]
    assert run_line_dedup(make_documents_df(spark, texts)) == [
        (text, 0) for text in texts
    ]


def test_collapses_consecutive_duplicate_lines(spark):
    assert run_line_dedup(
        make_documents_df(spark, ["start\n" + "same\n" * 20_000 + "end"])
    ) == [("start\nsame\nend", 19_999)]


def test_duplicate_document_lines_are_compared_only_once(spark):
    chunks_df = line_chunks(
        make_documents_df(spark, ["\n".join(generate_lines(0, 300))] * 2)
    )
    assert (
        line_dedup._find_duplicate_candidates(chunks_df)
        .selectExpr("sum(chunk.size)")
        .first()[0]
        == 2 * 300
    )


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    def make_colliding_chunks(*args):
        return line_chunks(*args).withColumn("chunk_hash", F.lit(0))

    monkeypatch.setattr(line_dedup, "line_chunks", make_colliding_chunks)
    texts = ["\n".join(generate_lines(seed, 10)) for seed in (0, 10, 0)]
    assert run_line_dedup(make_documents_df(spark, texts)) == [
        (texts[0], 0),
        (texts[1], 0),
        ("", 10),
    ]


def test_matches_reference_without_broadcast_joins(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup,
        "broadcast_if_small",
        partial(line_dedup.broadcast_if_small, max_bytes=0),
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "\n".join(generate_lines(seed, seed % 3) + generate_lines(0, 9))
            for seed in range(100, 400, 10)
        ),
    ] * 2
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert run_line_dedup(make_documents_df(spark, texts)) == list(
            reference_deduplicate(texts, ChunkingConfig())
        )


def test_removes_all_lines_of_very_long_duplicate_document(spark):
    text = "\n".join(
        f"line number {index} of a very long text" for index in range(50_000)
    )
    assert run_line_dedup(make_documents_df(spark, [text, text])) == [
        (text, 0),
        ("", 50_000),
    ]


def test_drop_preserves_extra_columns_duplicate_rows_and_unchanged_texts(spark):
    text = "\n".join(generate_lines(0, 6))
    docs_df = with_clashing_columns(
        make_documents_df(spark, [text, None, ""], [(None, text)] * 2),
        "chunks",
        "removed",
        "lines",
    )
    assert (
        collect_sorted_records(drop_duplicate_chunks(docs_df), "doc_id")
        == collect_sorted_records(docs_df, "doc_id")[1:]
    )
    assert remove_duplicate_chunks(make_documents_df(spark)).count() == 0
