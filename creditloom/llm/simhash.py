"""Near-duplicate detection with SimHash (Charikar, 2002) and pigeonring filtering (Qin and Xiao, 2018).

To match fingerprints within Hamming distance k, the 64 bits are split into a ring of k + 1 segments.
Every matching pair has a starting segment from which each chain of l consecutive segments differs in at
most l * k / (k + 1) bits, its proportional share of k. Rows are therefore bucketed once per starting
segment, the rest of the chain prunes each bucket's candidate pairs, and only the remaining pairs get the
full Hamming check. The filter has no false negatives.

Identical fingerprints are deduplicated first, and each bucket emits only a spanning forest of its
matches, so a group of duplicates never produces a quadratic number of edges.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from creditloom.llm.components import merge_labels, with_component_ids
from creditloom.llm.rows import (
    DOCUMENT_KEY,
    ROW_STRUCT,
    join_lookup,
    unnest_columns,
    nest_columns,
)
from creditloom.llm.tiles import ALONE, LEFT, MAX_SLICE_ROWS, assign_tiles, map_tiles
from creditloom.llm.words import (
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    split_text_batches,
)
from creditloom.operators.columns import alias_expressions, summarize
from creditloom.operators.joins import left_join_lookup
from creditloom.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
FINGERPRINT_BITS = 64

_SEED = 42
_BATCH_BYTES = 2**18
_TARGET_BUCKET_ROWS = 32


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return :func:`compute_fingerprints` output plus ``component_id``, the connected component's smallest ``doc_id``.

    Null texts and texts without words have fingerprint zero and are matched normally. Duplicate rows get
    the same result. ``component_id`` is null only if every id in the component is null.
    """
    return cluster_fingerprints(
        materialize(compute_fingerprints(docs, shingle_words), "fingerprints"),
        max_distance,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to one unchanged row per connected component, keeping the document with the smallest id."""
    canonical_df = find_near_duplicates(docs, shingle_words, max_distance).where(
        "doc_id <=> component_id"
    )
    key_counts = materialize(canonical_df.groupBy(*DOCUMENT_KEY).count(), "keepers")
    nested_df = nest_columns(docs, DOCUMENT_KEY)
    join_keys = list(DOCUMENT_KEY)
    deduped_df = join_lookup(
        nested_df, key_counts.where("count = 1"), join_keys, "left_semi"
    )
    if not (duplicate_keys := key_counts.where("count > 1")).isEmpty():
        agg_exprs = {ROW_STRUCT: f"min_by({ROW_STRUCT}, to_json({ROW_STRUCT}))"}
        deduped_df = deduped_df.unionByName(
            summarize(
                join_lookup(nested_df, duplicate_keys, join_keys, "left_semi"),
                join_keys,
                agg_exprs,
            )
        )
    return unnest_columns(deduped_df)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the SimHash ``fingerprint`` for each row.

    A fingerprint bit is set if it is set in over half of the shingle hashes. Shingles are ``shingle_words``
    consecutive words, ASCII-lowercased and joined by spaces; a shorter text forms a single shingle.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BATCH_BYTES):
            fingerprints = _majority_bits(
                *_shingle_hashes(batch.column("text"), shingle_words)
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints.view(np.int64))
            )

    keyed_df = docs.selectExpr(*alias_expressions(DOCUMENT_KEY), "text")
    return keyed_df.mapInArrow(
        fingerprint_batches, keyed_df.drop("text").schema.add("fingerprint", LongType())
    )


def cluster_fingerprints(
    df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    keyed_segments: int | None = None,
    max_slice_rows: int = MAX_SLICE_ROWS,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame with ``doc_id`` and ``fingerprint`` columns.

    ``keyed_segments`` is the number of chain segments in the bucket key, by default enough to keep buckets
    small for the number of fingerprints. Like ``max_slice_rows``, it affects performance but not the result.
    """
    df = df.withColumnRenamed("fingerprint", "node")
    nodes = materialize(
        summarize(df, ["node"], {"smallest_id": "min(doc_id)"}), "nodes"
    )
    ring = (
        Ring(max_distance, keyed_segments)
        if keyed_segments
        else Ring.for_size(max_distance, nodes.count())
    )
    bucket_exprs = ", ".join(
        f"node & {np.uint64(mask).astype(np.int64)}L" for _, mask in ring.bands()
    )
    tiled_df = assign_tiles(
        nodes.selectExpr(
            "node", f"posexplode(array({bucket_exprs})) AS (band, bucket)"
        ),
        max_slice_rows,
    )
    components = with_component_ids(
        nodes, map_tiles(tiled_df, ring.spanning_links, "a long, b long")
    )
    return left_join_lookup(
        df, components.drop("smallest_id"), ["node"]
    ).withColumnRenamed("node", "fingerprint")


@dataclass(frozen=True)
class Ring:
    """A pigeonring filter over ``max_distance + 1`` segments that buckets on each chain's first ``keyed_segments``."""

    max_distance: int
    keyed_segments: int

    def __post_init__(self) -> None:
        if (
            not 1
            <= self.keyed_segments
            <= self.max_distance + 1
            <= FINGERPRINT_BITS // 2
        ):
            raise ValueError(
                f"max_distance must be below {FINGERPRINT_BITS // 2}, and keyed_segments from 1 to one more than it"
            )

    @classmethod
    def for_size(cls, max_distance: int, count: int) -> "Ring":
        """Return the ring with the shortest key that keeps buckets small for ``count`` unrelated fingerprints."""
        ring = cls(max_distance, 1)
        while (
            ring.keyed_segments <= max_distance
            and count >> ring.bands()[0][1].bit_count() > _TARGET_BUCKET_ROWS
        ):
            ring = cls(max_distance, ring.keyed_segments + 1)
        return ring

    def budget(self, num_segments: int) -> int:
        """Return the maximum Hamming distance allowed for a chain of ``num_segments`` segments."""
        return num_segments * self.max_distance // (self.max_distance + 1)

    def halves(self, start: int) -> list[int]:
        """Return the bit masks of all half segments in ring order, beginning at segment ``start``."""
        count = 2 * (self.max_distance + 1)
        masks = [
            2**high - 2**low
            for low, high in pairwise(
                FINGERPRINT_BITS * half // count for half in range(count + 1)
            )
        ]
        return masks[2 * start :] + masks[: 2 * start]

    def bands(self) -> list[tuple[int, int]]:
        """Return (start, mask) bands such that any pair whose keyed chain is within budget matches on some mask.

        Each differing bit affects one half segment, so the masks exclude halves in every combination the budgets allow.
        """
        keyed_halves = range(2 * self.keyed_segments)
        exclusions = [
            excluded
            for excluded in combinations(keyed_halves, self.budget(self.keyed_segments))
            if all(
                num_excluded <= self.budget(half // 2 + 1)
                for num_excluded, half in enumerate(excluded, 1)
            )
        ]
        masks_by_start = {
            start: self.halves(start) for start in range(self.max_distance + 1)
        }
        return [
            (start, sum(masks[half] for half in keyed_halves if half not in excluded))
            for start, masks in masks_by_start.items()
            for excluded in exclusions
        ]

    def spanning_links(
        self, batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> pa.RecordBatch:
        """Return the edges (a, b) of a spanning forest over the matches in these tiles, at most one per row."""
        nodes = batch.column("node").to_numpy()
        bands = batch.column("band").to_numpy()
        chain_masks = np.array(
            [list(accumulate(self.halves(start)))[1::2] for start, _ in self.bands()],
            np.uint64,
        ).T
        labels = np.arange(len(nodes))
        for left, right in _iter_candidate_pairs(
            batch.column("side").to_numpy(), tile_offsets
        ):
            is_candidate = labels[left] != labels[right]
            # The last chain covers the whole ring, so it is the full Hamming check.
            for length in range(self.keyed_segments, len(chain_masks) + 1):
                left = left[is_candidate]
                right = right[is_candidate]
                differing_bits = (nodes[left] ^ nodes[right]).view(
                    np.uint64
                ) & chain_masks[length - 1][bands[left]]
                is_candidate = np.bitwise_count(differing_bits) <= self.budget(length)
            labels = merge_labels(labels, left[is_candidate], right[is_candidate])
        has_parent = labels != np.arange(len(nodes))
        return pa.record_batch({"a": nodes[has_parent], "b": nodes[labels[has_parent]]})


def _iter_candidate_pairs(
    sides: np.ndarray, tile_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (left, right) index arrays across all tiles, pairing each row with its next candidate at every step."""
    tile_sizes = np.diff(tile_offsets)
    left = np.arange(len(sides))
    tile_ends = np.repeat(tile_offsets[1:], tile_sizes)
    first_right = np.repeat(
        tile_offsets[:-1]
        + np.add.reduceat(sides == LEFT, tile_offsets[:-1], dtype=np.int64),
        tile_sizes,
    )
    right = np.select(
        [sides == ALONE, sides == LEFT], [left + 1, first_right], tile_ends
    )
    while (in_bounds := right < tile_ends[left]).any():
        left, right = left[in_bounds], right[in_bounds]
        yield left, right
        right = right + 1


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes and the shingle count of each text."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    widths = np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
    tokens = words.take(
        concat_ranges(
            concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts), widths
        )
    )
    return (
        hash_strings(
            pc.binary_join(
                pa.ListArray.from_arrays(lengths_to_offsets(widths), tokens), " "
            ),
            _SEED,
        ),
        shingle_counts,
    )


def _majority_bits(hashes: np.ndarray, shingle_counts: np.ndarray) -> np.ndarray:
    fingerprints = np.zeros(len(shingle_counts), np.uint64)
    has_shingles = shingle_counts > 0
    starts = lengths_to_offsets(shingle_counts)[:-1][has_shingles]
    total_votes = shingle_counts[has_shingles]
    for bit in range(FINGERPRINT_BITS):
        fingerprints[has_shingles] |= (
            2 * np.add.reduceat(hashes >> bit & 1, starts) > total_votes
        ).astype(np.uint64) << bit
    return fingerprints
