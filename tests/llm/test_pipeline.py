"""Integration tests for the chained corpus pipeline stages and for jobs that read a corpus directory."""

import zlib
from collections import Counter

import pytest

from corpus_pipeline import STAGES, run_pipeline
from creditloom.llm.jobs import (
    document_shards,
    language_model_scores,
    quality_verdicts,
    read_corpus_table,
    source_mix,
)
from creditloom.session import create_local_dataframe
from creditloom.storage import materialize, write_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    collect_sorted_records,
    with_clashing_columns,
)


def write_corpus(spark, data_dir, rows):
    records = [
        (doc_id, text, None, source, text and len(text) or 0)
        for doc_id, text, source in rows
    ]
    docs_df = create_local_dataframe(
        spark,
        records,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    write_table(
        with_clashing_columns(docs_df, "kept", "copies", "length", "fingerprint"),
        data_dir,
        "documents",
    )
    write_table(
        spark.range(20).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic"),
        data_dir,
        "labels",
    )


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean_rows = [
        (seed, generate_text(seed, 150, 10**4), "ab"[seed % 2]) for seed in range(40)
    ]
    passage = generate_text(50, 60)
    dirty_rows = [
        (40, " | ".join(generate_text(40, 100).split()), "a"),
        (41, clean_rows[0][1], "a"),
        (42, generate_text(42, 100) + "\n" + passage, "a"),
        (43, passage + "\n" + generate_text(43, 100), "b"),
        (44, clean_rows[1][1].replace(" ", "  "), "b"),
        *[(None, generate_text(45, 100), None)] * 2,
        *((100 + index, text, None) for index, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    write_corpus(spark, str(tmp_path), clean_rows + dirty_rows)
    stage_dfs = [read_corpus_table(spark, str(tmp_path))]
    for name, stage in STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path)), name))
    _, filtered, line_deduped, doc_deduped, mixed, packed = (
        collect_sorted_records(df, "doc_id") for df in stage_dfs
    )

    assert [row["doc_id"] for row in filtered] == [
        *range(40),
        41,
        42,
        43,
        44,
        None,
        None,
    ]
    assert [row["doc_id"] for row in line_deduped] == [
        *range(40),
        42,
        43,
        44,
        None,
        None,
    ]
    assert (line_deduped[41]["text"], line_deduped[41]["n_chars"]) == (
        generate_text(43, 100),
        len(generate_text(43, 100)),
    )
    assert [row["doc_id"] for row in doc_deduped] == [*range(40), 42, 43, None]
    assert [row["text"] for row in doc_deduped[:40]] == [
        text for _, text, _ in clean_rows
    ]
    source_counts = Counter(row["source"] for row in mixed)
    assert (
        source_counts["a"] / source_counts["b"] == pytest.approx(5 / 2, rel=0.15)
        and source_counts[None] == 3
    )
    assert [row["doc_id"] for row in packed if row["start"] == 0] == [
        row["doc_id"] for row in mixed
    ]
    assert all(len(row["ids"]) == 4 * row["length"] for row in packed)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_corpus(spark, str(tmp_path), [])
    assert (
        run_pipeline(spark, str(tmp_path))
        .select("doc_id", "sequence_id", "ids")
        .count()
        == 0
    )


@pytest.mark.parametrize(
    "job", [document_shards, language_model_scores, quality_verdicts, source_mix]
)
def test_job_returns_one_row_per_edge_case_row(spark, tmp_path, job):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "a b", "s"),
        (9, "c", "s"),
    ] * 2
    write_corpus(spark, str(tmp_path), rows)
    assert Counter(
        row.doc_id for row in job(spark, str(tmp_path)).collect()
    ) == Counter(row[0] for row in rows)


def test_language_model_holds_out_ten_percent_of_documents(spark, tmp_path):
    write_corpus(
        spark,
        str(tmp_path),
        [(doc_id, f"word{doc_id}", "s") for doc_id in range(-20, 40)],
    )
    holdout_flags = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in range(-20, 40)
    ]
    scores = sorted(language_model_scores(spark, str(tmp_path)).collect())
    assert [row[1:5] for row in scores] == [
        (is_holdout, 2, 2 - is_holdout, 2 * holdout_flags.count(False))
        for is_holdout in holdout_flags
    ]
