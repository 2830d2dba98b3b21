"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) for scoring documents.

Fitting makes two passes over the corpus. The first counts words and assigns word ids. The second
counts the highest-order n-grams, and each order then emits the statistics for the next lower one:
continuation counts and the distribution of each context's successors. Nothing is pruned. Every step
shuffles on the hash of the full n-gram, so frequent words and contexts do not cause skew.

The model is kept in shared storage as sorted hash arrays and is never collected to one node. Scoring
memory-maps those files on the workers and needs no shuffle. It is fast as long as the model, which is
about the size of its training text, fits in a machine's page cache.

Tokens are ASCII-lowercased words, followed by one end token.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditloom.llm.hash_arrays import (
    BLOCK_SCHEMA,
    ShardedHashTable,
    RecordLayout,
    mix_hashes,
    mix_columns,
)
from creditloom.llm.rows import freeing_shuffles, get_shuffle_partitions
from creditloom.llm.words import (
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    split_text_batches,
)
from creditloom.storage import (
    join_path,
    exists,
    qualify_path,
    read_json,
    create_scratch_dir,
    write_json,
)

Batches = Iterable[pa.RecordBatch]

_UNKNOWN, _BEGIN, _FIRST_WORD = range(3)
# Cannot collide with a real word.
_END_TOKEN = "\n"
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# The n-gram's count, then its context statistics: total successor count and successors seen 1, 2 and 3+ times.
_NUM_COUNT_COLUMNS = 5
_BATCH_BYTES = 4 * 2**20
_TOKENS_PER_SHARD = 2**20
_MANIFEST_FILE = "model.json"
_SCORE_SCHEMA = "n_tokens long, n_known long, unigram_score double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """The storage location and global statistics of a fitted model.

    ``tallies[n - 1]`` holds the sum of all n-gram counts, then the number of n-grams with count 1, 2, 3, 4 and 5+.
    """

    folder: str
    order: int
    word_shard_bits: int
    ngram_shard_bits: int = 0
    train_tokens: int = 0
    vocabulary_size: int = 0
    tallies: Sequence[Sequence[int]] = ()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a fitted model from ``folder``."""
        manifest = read_json(spark, join_path(folder, _MANIFEST_FILE))
        if manifest is None:
            raise FileNotFoundError(f"{folder} holds no finished language model")
        return cls(**{**manifest, "folder": _arrow_uri(spark, folder)})

    def words(self) -> ShardedHashTable:
        """Return the table that maps a word's hash to its id and count."""
        return ShardedHashTable(
            join_path(self.folder, "words"), 2, self.word_shard_bits
        )

    def ngrams(self, length: int) -> ShardedHashTable:
        """Return the table that maps the hash of ``length`` word ids to that n-gram's counts."""
        return ShardedHashTable(
            join_path(self.folder, f"{length}-grams"),
            self.layout(length).sums,
            self.ngram_shard_bits,
        )

    def layout(self, length: int) -> RecordLayout:
        """Return the layout of records aggregated into :meth:`ngrams`. The highest order has no context statistics."""
        return RecordLayout(
            length,
            1 if length == self.order else _NUM_COUNT_COLUMNS,
            self.ngram_shard_bits,
            mix_columns,
        )

    def discounts(self, length: int) -> np.ndarray:
        """Return the discounts for n-grams of this length with counts of 0, 1, 2 and 3+."""
        histogram = self.tallies[length - 1]
        if all(histogram[1:5]):
            base_discount = histogram[1] / (histogram[1] + 2 * histogram[2])
            estimates = [
                count
                - (count + 1) * base_discount * histogram[count + 1] / histogram[count]
                for count in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *_FALLBACK_DISCOUNTS])


def fit_language_model(
    docs: DataFrame, order: int = 3, folder: str | None = None
) -> LanguageModel:
    """Fit a model and write it to a new ``folder``, by default a scratch directory scoped to the application.

    The folder must be mounted on the executors or accessible through ``pyarrow.fs``. Null text is treated as empty
    and adds one end token. Duplicate rows are each counted. A model fitted on no rows scores everything as 0.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select("text")
    if folder is not None and exists(spark, folder):
        raise FileExistsError(folder)
    folder = folder or create_scratch_dir(spark, "ngrams")
    model = LanguageModel(
        _arrow_uri(spark, folder),
        order,
        _required_shard_bits(get_shuffle_partitions(spark)),
    )
    with freeing_shuffles(spark):
        model = _count_words(texts, model)
        _count_ngrams(texts, model)
    model = replace(model, tallies=_collect_counts_of_counts(spark, model))
    write_json(spark, join_path(folder, _MANIFEST_FILE), asdict(model))
    return model


def score_documents(
    docs: DataFrame, model: LanguageModel, unigram_smoothing: float = 0.1
) -> DataFrame:
    """Return one row per input row, with ``doc_id`` and:

    - ``n_tokens``, including the end token, and ``n_known``, the number of those seen in training;
    - ``score``, the log10 probability of the text under the model, and per-token ``perplexity``;
    - ``unigram_score``, a baseline score from a unigram model with additive smoothing of ``unigram_smoothing``.

    Out-of-vocabulary words share one vocabulary entry. Null or empty text is scored as just the end token.
    """
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(_SCORE_SCHEMA)])
    scored = docs.select("doc_id", "text").mapInArrow(
        partial(_score_batches, model, unigram_smoothing), schema
    )
    return scored.selectExpr("*", "power(10, -score / n_tokens) AS perplexity")


def _arrow_uri(spark: SparkSession, folder: str) -> str:
    return re.sub("^s3a:", "s3:", qualify_path(spark, folder))


def _required_shard_bits(n_shards: int) -> int:
    return (n_shards - 1).bit_length()


def _count_words(texts: DataFrame, model: LanguageModel) -> LanguageModel:
    layout = RecordLayout(1, 1, model.word_shard_bits, lambda keys: keys[0])

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BATCH_BYTES):
            hashes, token_indices, _ = _tokenize(batch.column("text"))
            yield from layout.deal(
                np.stack([hashes, np.bincount(token_indices).astype(np.uint64)])
            )

    def write_shard(blocks: Batches) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        hashes, (_, counts) = layout.gather(blocks)
        # Frequent words get small ids, which compress well. Ids are interleaved across shards to avoid coordination.
        ranks = np.argsort(np.argsort(~counts, kind="stable")).astype(np.uint64)
        model.words().write(
            shard,
            hashes,
            np.stack([(ranks << layout.shard_bits) + shard + _FIRST_WORD, counts]),
        )
        yield pa.record_batch({"tokens": [int(counts.sum())], "words": [len(counts)]})

    by_shard = texts.mapInArrow(count_partition, BLOCK_SCHEMA).repartitionById(
        2**layout.shard_bits, "shard"
    )
    n_tokens, n_words = (
        by_shard.mapInArrow(write_shard, "tokens long, words long")
        .groupBy()
        .sum()
        .first()
    )
    n_shards = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        -(-n_tokens // _TOKENS_PER_SHARD),
    )
    return replace(
        model,
        train_tokens=n_tokens,
        vocabulary_size=n_words,
        ngram_shard_bits=_required_shard_bits(n_shards),
    )


def _count_ngrams(texts: DataFrame, model: LanguageModel) -> None:
    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        vocabulary = model.words()
        for batch in split_text_batches(batches, _BATCH_BYTES):
            hashes, token_indices, lengths = _tokenize(batch.column("text"))
            word_ids, positions = _pad(
                vocabulary.look_up(hashes)[0][token_indices], lengths, model.order
            )
            columns = [
                word_ids[positions - lag] for lag in reversed(range(model.order))
            ]
            yield from model.layout(model.order).deal(
                np.stack([*columns, np.ones(len(positions), np.uint64)])
            )

    def write_shard(length: int, blocks: Batches) -> Iterator[pa.RecordBatch]:
        hashes, records = model.layout(length).gather(blocks)
        model.ngrams(length).write(
            TaskContext.get().partitionId(), hashes, records[length:]
        )
        if length > 1:
            records = records[: length + 1].compress(records[length] > 0, axis=1)
            for lower_order_records in _derive_lower_order_counts(
                records[:length], records[length]
            ):
                yield from model.layout(length - 1).deal(lower_order_records)

    blocks = texts.mapInArrow(count_partition, BLOCK_SCHEMA)
    for length in range(model.order, 0, -1):
        blocks = blocks.repartitionById(
            2**model.ngram_shard_bits, "shard"
        ).mapInArrow(partial(write_shard, length), BLOCK_SCHEMA)
    blocks.write.format("noop").mode("append").save()


def _derive_lower_order_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> Iterator[np.ndarray]:
    """For each distinct n-gram, yield a continuation count of 1 for its suffix and context statistics for its prefix."""
    zeros = np.zeros_like(counts)
    yield np.stack([*ngrams[1:], zeros + 1, zeros, zeros, zeros, zeros])
    yield np.stack([*ngrams[:-1], zeros, counts, counts == 1, counts == 2, counts > 2])


def _collect_counts_of_counts(
    spark: SparkSession, model: LanguageModel
) -> list[list[int]]:
    columns = ["length", "total", "once", "twice", "thrice", "four_times", "more_often"]

    def summarize_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        for shard in (
            shard for batch in batches for shard in batch.column("id").to_pylist()
        ):
            for length in range(1, model.order + 1):
                counts = model.ngrams(length).column(shard, 0)
                row = [
                    length,
                    counts.sum(),
                    *np.bincount(np.minimum(counts, 5), minlength=6)[1:],
                ]
                yield pa.record_batch([[value] for value in row], names=columns)

    shard_stats = spark.range(2**model.ngram_shard_bits).mapInArrow(
        summarize_shards, ", ".join(f"{name} long" for name in columns)
    )
    return [
        list(row[1:])
        for row in sorted(shard_stats.groupBy("length").sum(*columns[1:]).collect())
    ]


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of the distinct tokens, each token's index into them, and the token count per text."""
    words, lengths = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    token_indices = np.insert(
        encoded.indices.to_numpy(), np.cumsum(lengths), len(encoded.dictionary)
    )
    return (
        hash_strings(pa.concat_arrays([encoded.dictionary, pa.array([_END_TOKEN])])),
        token_indices,
        lengths + 1,
    )


def _pad(
    word_ids: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``order - 1`` begin tokens to each text. Return the padded ids and the original tokens' positions."""
    offsets = lengths_to_offsets(lengths + order - 1)
    positions = concat_ranges(offsets[:-1] + order - 1, lengths)
    padded = np.full(offsets[-1], _BEGIN, np.uint64)
    padded[positions] = word_ids
    return padded, positions


def _score_batches(
    model: LanguageModel, smoothing: float, batches: Batches
) -> Iterator[pa.RecordBatch]:
    vocabulary = model.words()
    tables = [model.ngrams(length) for length in range(1, model.order + 1)]
    for batch in split_text_batches(batches, _BATCH_BYTES):
        hashes, token_indices, lengths = _tokenize(batch.column("text"))
        word_ids, counts = vocabulary.look_up(hashes)
        unigram_probabilities = (counts + smoothing) / (
            model.train_tokens + smoothing * (model.vocabulary_size + 1)
        )
        per_token = {
            "n_known": (counts > 0).astype(np.int64)[token_indices],
            "unigram_score": np.log10(unigram_probabilities)[token_indices],
            "score": np.log10(
                _interpolate_probabilities(
                    model, tables, *_pad(word_ids[token_indices], lengths, model.order)
                )
            ),
        }
        sums = {
            name: np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])
            for name, values in per_token.items()
        }
        yield pa.record_batch(
            {"doc_id": batch.column("doc_id"), "n_tokens": lengths, **sums}
        )


def _interpolate_probabilities(
    model: LanguageModel,
    tables: Sequence[ShardedHashTable],
    word_ids: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """Interpolate each order, starting from the uniform distribution. Unseen contexts back off to the lower order."""
    probabilities = np.full(len(positions), 1 / (model.vocabulary_size + 1))
    total, n1, n2, *n3_plus = model.tallies[0]
    context_stats = (total, n1, n2, sum(n3_plus))
    hashes = 0
    for length, table in enumerate(tables, 1):
        hashes = mix_hashes(np.roll(hashes, 1) if length > 1 else 0, word_ids)
        counts, *context_columns = table.look_up(hashes).view(np.int64)
        counts, discounts = counts[positions], model.discounts(length)
        total, *successor_counts = context_stats
        backoff_mass = sum(
            discount * n_successors
            for discount, n_successors in zip(discounts[1:], successor_counts)
        )
        discounted_counts = counts - discounts[np.minimum(counts, 3)]
        np.divide(
            discounted_counts + backoff_mass * probabilities,
            total,
            out=probabilities,
            where=total > 0,
        )
        context_stats = [column[positions - 1] for column in context_columns]
    return probabilities
