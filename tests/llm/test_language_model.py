"""Tests for the n-gram model against a recursive, dictionary-based modified Kneser-Ney reference."""

from collections import Counter, defaultdict
from functools import cache
from math import log10

import numpy as np
import pytest
from pyarrow import fs

from creditloom.llm import hash_arrays
from creditloom.llm.hash_arrays import (
    ShardedHashTable,
    RecordLayout,
    get_mmap_path,
    mix_columns,
    fast_argsort,
)
from creditloom.llm.language_model import (
    LanguageModel,
    fit_language_model,
    score_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_sorted_records,
    with_clashing_columns,
    split_words,
)

BEGIN, END = 0, 1


def extract_ngrams(text, order):
    tokens = [BEGIN] * (order - 1) + split_words(text, lower=True) + [END]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def compute_discounts(counts):
    count_freqs = Counter(counts.values())
    if all(count_freqs[count] for count in (1, 2, 3, 4)):
        discounts = [
            k
            - (k + 1)
            * count_freqs[1]
            / (count_freqs[1] + 2 * count_freqs[2])
            * count_freqs[k + 1]
            / count_freqs[k]
            for k in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return [0, *discounts]
    return [0, 0.5, 1, 1.5]


def build_reference_model(texts, order):
    counts = {
        order: Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    discounts = {
        length: compute_discounts(ngram_counts)
        for length, ngram_counts in counts.items()
    }
    context_totals = Counter()
    backoff_mass = defaultdict(float)
    for length, ngram_counts in counts.items():
        for ngram, count in ngram_counts.items():
            context_totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discounts[length][min(count, 3)]

    @cache
    def probability(ngram):
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        count = counts[len(ngram)][ngram]
        context = ngram[:-1]
        if not context_totals[context]:
            return probability(ngram[1:])
        discounted_count = count - discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + backoff_mass[context] * probability(ngram[1:])
        ) / context_totals[context]

    for context in list(counts[order])[:20]:
        assert sum(
            probability(context[:-1] + word) for word in [*counts[1], ("unknown word",)]
        ) == pytest.approx(1)
    return probability


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, tmp_path, order):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 45, 30 + seed, 300) for seed in range(60)),
        generate_text(99, 20_000, 10**4),
    ]
    texts = [
        *train_texts,
        "Unseen WORDS É é",
        *(generate_text(seed, 80) for seed in range(100, 110)),
    ]
    fit_language_model(
        make_documents_df(spark, train_texts).repartition(3),
        order,
        str(tmp_path / "my modèle"),
    )
    model = LanguageModel.load(spark, str(tmp_path / "my modèle"))
    probability = build_reference_model(train_texts, order)
    unigram_counts = Counter(
        ngram for text in train_texts for ngram in extract_ngrams(text, 1)
    )
    smoothed_total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)
    assert (model.train_tokens, model.vocabulary_size) == (
        unigram_counts.total(),
        len(unigram_counts),
    )
    for row, text in zip(
        collect_sorted_records(
            score_documents(make_documents_df(spark, texts), model), "doc_id"
        ),
        texts,
        strict=True,
    ):
        token_counts = [unigram_counts[token] for token in extract_ngrams(text, 1)]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row["unigram_score"] == pytest.approx(
            sum(log10((count + 0.1) / smoothed_total) for count in token_counts),
            rel=1e-10,
        )
        assert row["score"] == pytest.approx(
            sum(map(log10, map(probability, extract_ngrams(text, order)))), rel=1e-10
        )


def test_shuffled_words_increase_perplexity_on_unseen_text(spark):
    sentences = [
        f"the {pet} sat on the {seat}"
        for pet in ("cat", "dog", "hen")
        for seat in ("mat", "box", "rug")
    ]
    model = fit_language_model(make_documents_df(spark, sentences[1:]))
    unseen_df = make_documents_df(spark, [sentences[0], "mat the the on cat sat"])
    fluent_row, shuffled_row = collect_sorted_records(
        score_documents(unseen_df, model), "doc_id"
    )
    assert 3 * fluent_row["perplexity"] < shuffled_row["perplexity"]


def test_handles_empty_input_duplicate_rows_and_extra_columns(spark):
    model = fit_language_model(make_documents_df(spark))
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows=[(None, "a b")] * 2), "score", "shard"
    )
    assert [tuple(row) for row in score_documents(docs_df, model).collect()] == [
        (None, 3, 0, 0.0, 0.0, 1.0)
    ] * 2
    assert score_documents(make_documents_df(spark), model).count() == 0


def test_lookup_returns_summed_values_after_partitioning(tmp_path, monkeypatch):
    monkeypatch.setattr(hash_arrays, "_PENDING_RECORDS", 1000)
    rng = np.random.default_rng(0)
    layout = RecordLayout(1, 1, 0, mix_columns)
    batches = rng.integers([[9000], [2**40]], size=(4, 2, 5000), dtype=np.uint64)
    hashes, aggregated = layout.gather(
        block for batch in batches for block in layout.deal(batch)
    )
    table = ShardedHashTable(str(tmp_path), 1, 0)
    expected = np.zeros(20_000, np.uint64)
    table.write(0, hashes, aggregated[1:])
    np.add.at(expected, *np.hstack(batches))
    assert np.array_equal(
        table.look_up(mix_columns(np.arange(20_000, dtype=np.uint64)[None]))[0],
        expected,
    )


def test_argsort_is_exact_when_only_low_bits_differ():
    values = np.random.default_rng(0).integers(3000, size=2000, dtype=np.uint64)
    assert np.array_equal(values[fast_argsort(values)], np.sort(values))


def test_non_local_file_is_copied_before_memory_mapping(spark, tmp_path):
    (tmp_path / "shard").write_bytes(b"content")
    with open(
        get_mmap_path(
            fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()), "shard"
        ),
        "rb",
    ) as local_copy:
        assert local_copy.read() == b"content" and not local_copy.name.startswith(
            str(tmp_path)
        )
