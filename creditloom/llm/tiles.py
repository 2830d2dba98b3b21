"""Pairwise comparison of rows within a bucket, using bounded-size tasks and without materializing the pairs.

A normal bucket is a single tile. An oversized bucket is split into slices, with one tile per slice and
one per pair of slices, so that every pair of its rows is compared in exactly one tile.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.functions.names import Sql
from creditloom.operators.columns import derive_columns, summarize
from creditloom.operators.joins import broadcast_if_small, left_join_lookup

BUCKET_KEYS = ["band", "bucket"]
TILE_KEYS = [*BUCKET_KEYS, "tile"]
MAX_SLICE_ROWS = 2048

# A single-slice tile compares all of its rows pairwise. A two-slice tile compares left rows with right rows.
ALONE, LEFT, RIGHT = range(3)

_NODE_HASH = "xxhash64(node)"


def assign_tiles(
    df: DataFrame, max_slice_rows: int = MAX_SLICE_ROWS, clique: Sql = "int(NULL)"
) -> DataFrame:
    """Replicate each (``node``, ``band``, ``bucket``...) row for every tile it is in, adding ``tile`` and ``side``.

    Rows with the same non-null ``clique`` need no comparison. In an oversized bucket the largest clique gets its
    own slices, which are compared only with the other rows' slices, so its cost is linear rather than quadratic.
    """
    group_counts = summarize(
        derive_columns(df, {"group": clique}),
        [*BUCKET_KEYS, "group"],
        {"size": "count(1)"},
    )
    clique_size = "if(group IS NULL, 0, size)"
    agg_exprs = {
        "size": "sum(size)",
        "largest": f"max_by(group, {clique_size})",
        "loose_slices": f"ceil((sum(size) - max({clique_size})) / {max_slice_rows})",
        "clique_slices": f"ceil(max({clique_size}) / {max_slice_rows})",
    }
    oversized_buckets = summarize(group_counts, BUCKET_KEYS, agg_exprs).where(
        f"size > {max_slice_rows}"
    )
    joined_df = left_join_lookup(
        df, broadcast_if_small(oversized_buckets), BUCKET_KEYS
    ).fillna({"loose_slices": 1, "clique_slices": 0})
    in_largest_clique = f"{clique} = largest"
    slice_exprs = {
        "slices": "loose_slices + clique_slices",
        "own": f"if({in_largest_clique}, loose_slices + pmod({_NODE_HASH}, clique_slices), pmod({_NODE_HASH}, loose_slices))",
        "met": f"if({in_largest_clique}, loose_slices, loose_slices + clique_slices)",
    }
    exploded_df = derive_columns(
        derive_columns(joined_df, slice_exprs),
        {"other": "explode(if(met > 0, sequence(0, met - 1), NULL))"},
    )
    tile_exprs = {
        "tile": "least(own, other) * slices + greatest(own, other)",
        "side": f"tinyint(CASE WHEN own = other THEN {ALONE} WHEN own < other THEN {LEFT} ELSE {RIGHT} END)",
    }
    return derive_columns(exploded_df, tile_exprs).select(*df.columns, *tile_exprs)


def map_tiles(
    tiled_df: DataFrame,
    compare: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``compare(batch, tile_offsets)`` on batches of complete tiles, with each tile sorted by side."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*pending, batch])
            key_changed = np.any(
                [np.diff(rows.column(name).to_numpy()) != 0 for name in TILE_KEYS],
                axis=0,
            )
            tile_offsets = np.flatnonzero([True, *key_changed])
            if len(tile_offsets) > 1:
                yield compare(rows.slice(0, tile_offsets[-1]), tile_offsets)
            pending = [rows.slice(tile_offsets[-1])]
        for rows in pending:
            yield compare(rows, np.array([0, len(rows)]))

    return (
        tiled_df.repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "side", "node")
        .mapInArrow(process_partition, schema)
    )
