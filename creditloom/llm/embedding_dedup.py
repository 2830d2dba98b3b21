"""Near-duplicate detection for embeddings: filter candidates by binary code, then verify in double precision.

Identical vectors are deduplicated first. The distinct vectors are bucketed with random-hyperplane LSH,
using enough bands that a pair at the similarity threshold shares a bucket with high probability. Only codes
(see :mod:`creditloom.llm.binary_codes`) are shuffled to the buckets. Within a bucket, a pair is a candidate
if the upper confidence bound of its estimate reaches the threshold and it did not collide in an earlier
band. Full vectors are then fetched only for rows in a candidate pair. Tasks return counts and a spanning
forest, never the full set of pairs.

Large clusters of near duplicates skip internal pairwise comparison. Vectors within half the threshold angle
of a centroid form a clique: by the triangle inequality they all match, so their links are simply counted.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.llm.binary_codes import Codes, encode, random_rotation
from creditloom.llm.components import merge_labels, with_component_ids
from creditloom.llm.hash_arrays import mix_hashes
from creditloom.llm.rows import join_lookup
from creditloom.llm.tiles import (
    ALONE,
    LEFT,
    MAX_SLICE_ROWS,
    TILE_KEYS,
    assign_tiles,
    map_tiles,
)
from creditloom.operators.columns import derive_columns, summarize
from creditloom.operators.ordered import top_n_rows
from creditloom.storage import materialize

MIN_COSINE = 0.95

_TARGET_BUCKET_ROWS = 512
_MIN_SAMPLED_MEMBERS = 3
_ROUNDING_MARGIN = 1e-9
_MAX_BAND_BITS = 31
_ENCODE_BATCH_ROWS = 2048
_TILE_ASSIGNMENT_SCHEMA = "band int, bucket long, tile long, side tinyint, node long"
_IS_VALID_EMBEDDING = """coalesce(
    forall(embedding, part -> abs(part) < double('inf')) AND exists(embedding, part -> part != 0), false)"""
# A 128-bit digest is the join key from rows back to their distinct vector, to avoid shuffling embeddings twice.
_DIGEST = {
    "digest_high": "xxhash64(embedding)",
    "digest_low": "xxhash64(size(embedding), embedding)",
}


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = 1e-4,
    deviations: float = 5.0,
    seed: int = 0,
    sample_size: int = 2048,
    max_slice_rows: int = MAX_SLICE_ROWS,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) with cosine similarity of at least ``min_cosine``, with no false positives.

    Returns each row's ``vec_id``, ``n_links`` (the number of other rows directly linked), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether ``vec_id`` equals ``component_id``). A pair exactly
    at the threshold shares no bucket with probability ``miss_rate``, and is filtered out only if its estimate is
    ``deviations`` standard deviations too low. More similar pairs are missed far less often, and identical vectors
    never are. Clique centroids come from a sample of ``sample_size`` distinct vectors; this is only an
    optimization, and every row is still indexed.

    Vectors that are null, empty or all zeros, or that contain a null or non-finite value, are never linked.
    Vectors of different dimensions are not linked to each other. Duplicate rows are linked to each other.
    """
    if not (0 < min_cosine < 1 and 0 < miss_rate < 1):
        raise ValueError("min_cosine and miss_rate must lie between 0 and 1")
    hashed_embeddings = derive_columns(
        embeddings.select("vec_id", "embedding"), _DIGEST
    )
    search = _Search.for_size(
        hashed_embeddings.count(), min_cosine, miss_rate, deviations, seed
    )
    index = materialize(
        _build_index(hashed_embeddings.where(_IS_VALID_EMBEDDING), search, sample_size),
        "index",
    )
    edges = materialize(
        _find_similarity_edges(index, search, max_slice_rows).unionByName(
            _build_clique_edges(index)
        ),
        "links",
    )

    degrees = summarize(edges, ["a"], {"partners": "sum(partners)"}).withColumnRenamed(
        "a", "node"
    )
    nodes = index.select("node", "smallest_id", "copies", *_DIGEST)
    labelled_nodes = with_component_ids(nodes, edges).join(degrees, "node", "left")
    component_id_expr = "if(node IS NULL, vec_id, component_id)"
    return join_lookup(
        hashed_embeddings.drop("embedding"), labelled_nodes, list(_DIGEST)
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links",
        f"{component_id_expr} AS component_id",
        f"vec_id <=> {component_id_expr} AS kept",
    )


@dataclass(frozen=True)
class _Search:
    min_cosine: float
    deviations: float
    seed: int
    bands: int
    band_bits: int

    @classmethod
    def for_size(
        cls,
        row_count: int,
        min_cosine: float,
        miss_rate: float,
        deviations: float,
        seed: int,
    ) -> "_Search":
        """Choose enough bits per band to keep buckets small, then enough bands to meet ``miss_rate``."""
        band_bits = min(
            max(1, (row_count // _TARGET_BUCKET_ROWS).bit_length()), _MAX_BAND_BITS
        )
        collision_prob = (1 - math.acos(min_cosine) / math.pi) ** band_bits
        return cls(
            min_cosine,
            deviations,
            seed,
            math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)),
            band_bits,
        )

    def find_centres(self, sample: pa.RecordBatch) -> np.ndarray:
        """Return the normalized centroid of each near-duplicate cluster in the sample, largest cluster first."""
        vectors = _normalize_vectors(sample)
        centroids = []
        adjacency = vectors @ vectors.T >= self.min_cosine
        unassigned = np.ones(len(vectors), bool)
        for leader in np.argsort(-adjacency.sum(axis=1), kind="stable"):
            members = adjacency[leader] & unassigned
            if members.sum() >= _MIN_SAMPLED_MEMBERS:
                vector_sum = vectors[members].sum(axis=0)
                centroids.append(vector_sum / np.linalg.norm(vector_sum))
                unassigned &= ~members
        return np.reshape(centroids, (-1, vectors.shape[1]))

    def index(
        self, centroids: dict[int, np.ndarray], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Append each vector's ``clique`` (null if none), binary ``code`` and LSH bucket ``keys`` (one per band)."""
        min_centroid_cosine = (
            math.cos(math.acos(self.min_cosine) / 2) + _ROUNDING_MARGIN
        )
        projections = {}
        for dimension, batch in _batch_by_dimension(batches, _ENCODE_BATCH_ROWS):
            if dimension not in projections:
                rng = np.random.default_rng([self.seed, dimension])
                rotation = random_rotation(dimension, rng)
                projections[dimension] = rotation, rng.standard_normal(
                    (dimension, self.bands * self.band_bits)
                )
            vectors, cliques = _normalize_vectors(batch), pa.nulls(
                len(batch), pa.int32()
            )
            if len(centroids.get(dimension, ())):
                in_clique = vectors @ centroids[dimension].T >= min_centroid_cosine
                cliques = pa.array(
                    in_clique.argmax(axis=1), pa.int32(), mask=~in_clique.any(axis=1)
                )
            batch = batch.append_column("clique", cliques)
            rotated, lsh_projections = (
                vectors @ projection for projection in projections[dimension]
            )
            digests = batch.column("digest_high").to_numpy().view(np.uint64)
            codes = encode(
                rotated,
                mix_hashes(
                    digests[:, None], np.arange(rotated.shape[1], dtype=np.uint64)
                )
                / 2.0**64,
            )
            bucket_keys = (lsh_projections.reshape(len(batch), self.bands, -1) > 0) @ (
                1 << np.arange(self.band_bits, dtype=np.int32)
            )
            batch = batch.append_column(
                "code", pa.array([code.tobytes() for code in codes], pa.binary())
            )
            yield batch.append_column(
                "keys", pa.array(list(bucket_keys), pa.list_(pa.int32()))
            )

    def screen(self, batch: pa.RecordBatch, tile_offsets: np.ndarray) -> pa.RecordBatch:
        """Return the tile assignments of rows that belong to a candidate pair."""
        is_candidate = np.zeros(len(batch), bool)
        for tile, left, right, candidate_pairs in self._open_pairs(batch, tile_offsets):
            is_candidate[tile][left] |= candidate_pairs.any(axis=1)
            is_candidate[tile][right] |= candidate_pairs.any(axis=0)
        return batch.select([*TILE_KEYS, "side", "node"]).filter(is_candidate)

    def confirm(
        self, batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> pa.RecordBatch:
        """Verify candidate pairs using exact cosine similarity.

        Returns each matched node ``a``, its root within the tile ``b``, and its matching row count ``partners``.
        """
        nodes = batch.column("node").to_numpy()
        copy_counts = batch.column("copies").to_numpy()
        match_counts = np.zeros(len(batch), np.int64)
        roots = nodes.copy()
        for tile, left, right, candidate_pairs in self._open_pairs(batch, tile_offsets):
            vectors = _normalize_vectors(batch[tile])
            matches = candidate_pairs & (
                vectors[left] @ vectors[right].T >= self.min_cosine
            )
            match_counts[tile][left] += matches @ copy_counts[tile][right]
            match_counts[tile][right] += copy_counts[tile][left] @ matches
            left_indices, right_indices = np.nonzero(matches)
            roots[tile] = nodes[tile][
                merge_labels(
                    np.arange(len(vectors)), left_indices, right_indices + right.start
                )
            ]
        return pa.record_batch(
            {"a": nodes, "b": roots, "partners": match_counts}
        ).filter(match_counts > 0)

    def _open_pairs(
        self, batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> Iterator[tuple[slice, slice, slice, np.ndarray]]:
        """Yield (tile slice, left slice, right slice, candidate pair mask) for each tile with candidate pairs."""
        sides = batch.column("side").to_numpy()
        dimensions = batch.column("dimension").to_numpy()
        packed_codes, bucket_keys = (
            batch.column(name).to_numpy(zero_copy_only=False)
            for name in ("code", "keys")
        )
        cliques = batch.column("clique").fill_null(-1).to_numpy()
        for start, end in pairwise(tile_offsets.tolist()):
            tile = slice(start, end)
            is_self_join = sides[start] == ALONE
            left_count = int(np.count_nonzero(sides[tile] == LEFT))
            left = slice(0, end - start if is_self_join else left_count)
            right = slice(left_count, end - start)
            codes = Codes.unpack(b"".join(packed_codes[tile]), int(dimensions[start]))
            upper_bounds = codes.estimates(
                left, right
            ) + self.deviations * codes.deviations(left, right, self.min_cosine)
            candidate_pairs = (
                np.triu(upper_bounds >= self.min_cosine, 1)
                if is_self_join
                else upper_bounds >= self.min_cosine
            )
            if candidate_pairs.any():
                candidate_pairs &= (
                    cliques[tile][left, None] != cliques[tile][right]
                ) | (cliques[tile][right] < 0)
                left_indices, right_indices = np.nonzero(candidate_pairs)
                for prior_band_keys in np.stack(bucket_keys[tile]).T:
                    collided = (
                        prior_band_keys[left][left_indices]
                        == prior_band_keys[right][right_indices]
                    )
                    candidate_pairs[left_indices[collided], right_indices[collided]] = (
                        False
                    )
                    left_indices = left_indices[~collided]
                    right_indices = right_indices[~collided]
            if candidate_pairs.any():
                yield tile, left, right, candidate_pairs


def _build_index(
    valid_embeddings: DataFrame, search: _Search, sample_size: int
) -> DataFrame:
    aggregations = {
        "embedding": "first(embedding)",
        "smallest_id": "min(vec_id)",
        "copies": "count(*)",
    }
    node_columns = {
        "node": "monotonically_increasing_id()",
        "dimension": "size(embedding)",
    }
    distinct_vectors = materialize(
        derive_columns(
            summarize(valid_embeddings, _DIGEST, aggregations), node_columns
        ),
        "vectors",
    )
    sample = (
        top_n_rows(distinct_vectors, list(_DIGEST), sample_size)
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    centroids = {
        dimension: search.find_centres(batch)
        for dimension, batch in _batch_by_dimension(sample, sample_size)
    }
    index_fields = StructType.fromDDL("clique int, code binary, keys array<int>")
    return distinct_vectors.mapInArrow(
        partial(search.index, centroids),
        StructType([*distinct_vectors.schema, *index_fields]),
    )


def _find_similarity_edges(
    index: DataFrame, search: _Search, max_slice_rows: int
) -> DataFrame:
    prior_band_keys = {"keys": "slice(keys, 1, band)"}
    banded = index.selectExpr(
        "node",
        "dimension",
        "clique",
        "code",
        "keys",
        "posexplode(keys) AS (band, bucket)",
    )
    bucketed = derive_columns(
        banded,
        {"bucket": "shiftleft(bigint(dimension), 32) + bucket", **prior_band_keys},
    )
    candidates = map_tiles(
        assign_tiles(bucketed, max_slice_rows, "clique"),
        search.screen,
        _TILE_ASSIGNMENT_SCHEMA,
    ).join(index, "node")
    return map_tiles(
        derive_columns(candidates, prior_band_keys),
        search.confirm,
        "a long, b long, partners long",
    )


def _build_clique_edges(index: DataFrame) -> DataFrame:
    join_keys = ["dimension", "clique"]
    members = index.where("clique IS NOT NULL")
    # Safe to broadcast: there are fewer cliques than sampled vectors.
    cliques = F.broadcast(
        summarize(members, join_keys, {"b": "min(node)", "rows": "sum(copies)"})
    )
    return members.join(cliques, join_keys).selectExpr(
        "node AS a", "b", "rows - copies AS partners"
    )


def _batch_by_dimension(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for dimension in pc.unique(batch.column("dimension")).to_pylist():
            dimension_batch = batch.filter(
                pc.equal(batch.column("dimension"), dimension)
            )
            for start in range(0, len(dimension_batch), max_rows):
                yield dimension, dimension_batch.slice(start, max_rows)


def _normalize_vectors(batch: pa.RecordBatch) -> np.ndarray:
    vectors = (
        batch.column("embedding")
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )
    # Scale first so that squaring very large or very small values does not overflow or underflow.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
