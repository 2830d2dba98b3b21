"""Pack document pieces into training sequences with little padding.

Spark computes a histogram of piece lengths, :mod:`creditloom.llm.packing_plan` converts it into
numbered slots for each size bucket, and each piece is assigned the slot matching its rank in its bucket.
The histogram and plan sizes are bounded by the sequence length, regardless of the number of pieces.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.arrays import array_literal
from creditloom.llm.packing_plan import plan_placements
from creditloom.llm.rows import (
    let,
    unnest_columns,
    nest_columns,
    get_shuffle_partitions,
)
from creditloom.llm.tokens import TOKEN_ID_DTYPE
from creditloom.operators.columns import derive_columns, summarize
from creditloom.session import create_local_dataframe
from creditloom.storage import materialize

MAX_TOKENS = 4096

_SALTS_PER_TASK = 8


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int = MAX_TOKENS,
    sizes: int = 256,
    max_depth: int = 4,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose ``length`` is between 1 and ``max_tokens``.

    Sequence ids start at 0, and the pieces within a sequence are contiguous. Lengths are rounded up into ``sizes``
    equal-width buckets, and the least-squares solver combines up to ``max_depth`` pieces per sequence.
    Duplicate rows are packed individually, and empty input produces no sequences. Out-of-range lengths raise
    ``ValueError``. Payload columns such as the token ids are shuffled at most once.
    """
    sizes = min(sizes, max_tokens)
    key_columns = {"piece": "monotonically_increasing_id()", "length": "bigint(length)"}
    materialized = materialize(nest_columns(pieces, key_columns), "pieces")
    bucketed = materialized.selectExpr(
        "piece",
        "length",
        f"(length * {sizes} + {max_tokens - 1}) div {max_tokens} AS size",
    )
    length_counts = _count_lengths(materialized, max_tokens)
    placements = create_local_dataframe(
        pieces.sparkSession,
        list(plan_placements(length_counts, sizes, max_depth)),
        "size long, first_rank long, end_rank long, first_sequence long, per_sequence long",
    )
    assigned = (
        _rank_within_size(bucketed, length_counts)
        .join(F.broadcast(placements), "size")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece",
            "length",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        )
    )
    offset = "sum(length) OVER (PARTITION BY sequence_id ORDER BY length DESC, piece) - length"
    layout = derive_columns(assigned, {"offset": offset}).drop("length")
    return unnest_columns(
        materialized.join(layout, "piece"),
        {"sequence_id": "sequence_id", "offset": "offset"},
    )


def build_sequences(
    packed: DataFrame, max_tokens: int = MAX_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``ids`` padded to ``max_tokens``, and piece ``lengths``."""
    grouped = summarize(
        packed,
        ["sequence_id"],
        {"parts": "sort_array(collect_list(struct(offset, length, ids)))"},
    )
    concatenated_ids = "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids))"
    pad_hex = np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()
    padded_ids = let(
        f"rpad(joined, {max_tokens * TOKEN_ID_DTYPE.itemsize}, X'{pad_hex}')",
        joined=concatenated_ids,
    )
    return grouped.selectExpr(
        "sequence_id", f"{padded_ids} AS ids", "parts.length AS lengths"
    )


def _count_lengths(pieces: DataFrame, max_tokens: int) -> np.ndarray:
    counts = np.zeros(max_tokens + 1, np.int64)
    for length, count in (
        pieces.groupBy(F.expr(f"if(length BETWEEN 1 AND {max_tokens}, length, 0)"))
        .count()
        .collect()
    ):
        counts[length] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces are empty or longer than a sequence")
    return counts


def _rank_within_size(bucketed: DataFrame, length_counts: np.ndarray) -> DataFrame:
    """Rank the pieces in each size bucket from 0, longest first. Frequent lengths are salted to avoid skew."""
    n_salts = (
        length_counts
        * _SALTS_PER_TASK
        * get_shuffle_partitions(bucketed.sparkSession)
        // max(1, length_counts.sum())
        + 1
    )
    salted = derive_columns(
        bucketed,
        {
            "lane": f"pmod(xxhash64(piece), int({array_literal(n_salts.tolist())}[int(length)]))"
        },
    )
    keys = ["size", "length", "lane"]
    rank_offset = "sum(count) OVER (PARTITION BY size ORDER BY length DESC, lane) - count AS earlier"
    rank = "earlier + row_number() OVER (PARTITION BY size, length, lane ORDER BY xxhash64(piece), piece) - 1"
    return derive_columns(
        salted.join(salted.groupBy(*keys).count().selectExpr(*keys, rank_offset), keys),
        {"rank": rank},
    )
