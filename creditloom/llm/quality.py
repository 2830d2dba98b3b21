"""Quality filtering with count-based heuristics and a hashed n-gram likelihood ratio against trusted text.

Unigrams and bigrams of tokens (words and punctuation runs) are hashed into a fixed number of buckets.
One multinomial over the buckets is fitted to trusted documents and another to the raw corpus (Xie et
al., 2023). A document's score is its mean log-likelihood ratio per n-gram: near zero if it resembles
trusted text, and strongly negative if its n-grams are rare in trusted text. Only built-in Spark
functions are used, and scoring does not shuffle text.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.arrays import array_literal
from creditloom.functions.names import Sql, literal
from creditloom.llm.rows import let, unnest_columns, nest_columns, expand_struct_once
from creditloom.llm.words import WORD_PATTERN
from creditloom.operators.joins import broadcast_if_small

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# In nats per n-gram. At this score a typical n-gram is 30% rarer in trusted text than in the corpus.
MIN_SCORE = -0.35

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
_TOKENS = f"regexp_extract_all(text, {literal(_TOKEN_PATTERN)}, 0)"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


@dataclass(frozen=True)
class QualityModel:
    """Log ratios of trusted to raw probability per hash bucket: unigram buckets first, then bigram buckets."""

    log_ratios: tuple[float, ...]


def fit_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    buckets: int = 2**14,
    smoothing: float = 4.0,
) -> QualityModel:
    """Fit the model in one pass, counting n-grams in all ``docs`` and in those with a ``doc_id`` in ``trusted_ids``.

    Each task shuffles at most ``2 * buckets`` partial aggregates, and the driver collects at most that many rows.
    Raw counts are scaled to the trusted total before ``smoothing`` is added to both, so rare buckets have
    little effect. Without trusted text every ratio is 1, and the model rejects nothing.
    """
    if buckets.bit_count() != 1:
        raise ValueError("buckets must be a power of two")
    unigram_bucket = _token_bucket("hash(own)", buckets)
    bigram_bucket = _pair_bucket("hash(own)", "hash(following)", buckets)
    trusted_df = broadcast_if_small(
        trusted_ids.select("doc_id").distinct().withColumn("trusted", F.lit(1))
    )
    counts = (
        docs.select("doc_id", "text")
        .join(trusted_df, "doc_id", "left")
        .selectExpr("trusted", f"{_TOKENS} AS own")
        .selectExpr(
            "trusted",
            "inline(arrays_zip(own, slice(own, 2, size(own)))) AS (own, following)",
        )
        .selectExpr(
            "trusted",
            f"stack(2, {unigram_bucket}, if(following IS NULL, NULL, {bigram_bucket})) AS bucket",
        )
        .where("bucket IS NOT NULL")
        .groupBy("bucket")
        .agg(F.count("trusted").alias("trusted"), F.count("*").alias("raw"))
        .collect()
    )
    trusted_fraction = sum(row.trusted for row in counts) / max(
        1, sum(row.raw for row in counts)
    )
    log_ratios = [0.0] * (2 * buckets)
    for row in counts:
        log_ratios[row.bucket] = round(
            math.log(
                (row.trusted + smoothing) / (row.raw * trusted_fraction + smoothing)
            ),
            4,
        )
    return QualityModel(tuple(log_ratios))


def assess_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add quality metrics and pass/fail flags to every row. Words are delimited by ASCII whitespace.

    - ``n_words``, ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``base_failed``: fewer than ``MIN_WORDS`` words, or over ``MAX_REPEAT_PERCENT`` of them repeated.
    - ``kept``: ``base_failed`` is false and ``quality_score`` is at least ``min_score``.

    Null or blank text gets zero for every metric and the score, and is rejected. Rows are evaluated
    independently, so duplicates get the same result. The cost per document is O(n log n) in its length.
    """
    output_columns = [*_METRIC_COLUMNS, "base_failed", "kept", "quality_score"]
    return unnest_columns(
        _with_quality_flags(docs, model, min_score),
        {name: name for name in output_columns},
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, unchanged."""
    return unnest_columns(_with_quality_flags(docs, model, min_score).where("kept"))


def _with_quality_flags(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    metrics = let(
        f"""named_struct(
            'n_words', bigint(size(words)),
            'word_chars', bigint(length(concat_ws('', words))),
            'n_symbols', bigint(regexp_count(text, {literal(_SYMBOL_PATTERN)})),
            'n_dup_lines', bigint(size(lines) - size(array_distinct(lines))),
            'n_repeat_words', if(size(words) < 4, 0L, {_count_repeated_words()}),
            'quality_score', {_mean_log_ratio(model)})""",
        words=f"regexp_extract_all(text, {literal(WORD_PATTERN)}, 0)",
        lines=f"filter(split(text, chr(10)), line -> line RLIKE {literal(WORD_PATTERN)})",
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (
        expand_struct_once(nest_columns(docs, {"text": "coalesce(text, '')"}), metrics)
        .withColumn("base_failed", F.expr(base_failed))
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality_score") >= min_score)
        )
    )


def _token_bucket(token_hash: Sql, buckets: int) -> Sql:
    return f"{token_hash} & {buckets - 1}"


def _pair_bucket(first_hash: Sql, second_hash: Sql, buckets: int) -> Sql:
    return f"((shiftright({first_hash}, {32 - buckets.bit_length()}) ^ {second_hash}) & {buckets - 1}) | {buckets}"


def _mean_log_ratio(model: QualityModel) -> Sql:
    buckets = len(model.log_ratios) // 2
    term = f"ratios[{_token_bucket('own', buckets)}] + ratios[{_pair_bucket('hashes[before]', 'own', buckets)}]"
    terms = f"transform(slice(hashes, 2, size(hashes)), (own, before) -> {term})"
    total = f"aggregate({terms}, ratios[{_token_bucket('hashes[0]', buckets)}], (total, step) -> total + step)"
    return let(
        f"if(size(hashes) = 0, 0D, {total} / (2 * size(hashes) - 1))",
        ratios=array_literal(model.log_ratios),
        hashes=f"transform({_TOKENS}, token -> hash(token))",
    )


def _count_repeated_words() -> Sql:
    """Build a SQL expression that counts the words covered by repeated trigrams, counting overlaps once.

    Sorting makes duplicate trigrams adjacent. Integers sort much faster than strings, so trigrams are first sorted
    by checksum, with the start offset in the low bits. Only those that share a checksum are then compared as text.
    """
    trigram = "concat_ws(' ', slice(words, start + 1, 3))"
    same_checksum = "shiftright(key ^ keys[before], 32) = 0L"
    pairs = f"transform(slice(keys, 2, size(keys)), (key, before) -> if({same_checksum}, array(keys[before], key), NULL))"
    is_duplicate = "own.phrase = get(windows, place - 1).phrase OR own.phrase = get(windows, place + 1).phrase"
    checksum = "shiftleft(sums[start], 2) ^ shiftleft(sums[start + 1], 1) ^ third"
    return let(
        "aggregate(gains, 0L, (total, gain) -> total + gain)",
        sums="transform(words, word -> crc32(word))",
        keys=f"sort_array(transform(slice(sums, 3, size(sums)), (third, start) -> shiftleft({checksum}, 32) | start))",
        suspects=f"transform(array_distinct(flatten(array_compact({pairs}))), key -> int(key & 4294967295L))",
        windows=f"sort_array(transform(suspects, start -> struct({trigram} AS phrase, start)))",
        starts=f"sort_array(filter(windows, (own, place) -> {is_duplicate}).start)",
        gains="transform(starts, (start, place) -> least(3, start - get(starts, place - 1)))",
    )
