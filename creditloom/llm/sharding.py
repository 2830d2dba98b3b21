"""Shard documents by extendible hashing (Fagin et al., 1979), using only built-in Spark functions.

A bucket holds the documents whose id hashes share a bit prefix. Starting from the empty prefix, a
bucket splits on the next bit only if it exceeds the byte limit. A document's shard can therefore be
looked up by id, and only the shards that overflow are renamed when the corpus grows.

The directory maps every prefix of a fixed depth to its bucket. When a few large documents make some
buckets much deeper than the rest, their slots point to a deeper directory instead of doubling the
whole one. Building it shuffles only byte totals; text is shuffled once, when shards are written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.names import Sql
from creditloom.llm.rows import unnest_columns, nest_columns
from creditloom.operators.columns import derive_columns, alias_expressions, summarize
from creditloom.operators.joins import broadcast_if_small, left_join_lookup
from creditloom.operators.running import PRECEDING_TOTAL, with_running_total

MAX_SHARD_BYTES = 64 * 2**20
HASH_BITS = 62

# Each prefix has a leading sentinel bit that encodes its depth; the empty prefix is 1.
_HASH_PATH = f"shiftrightunsigned(xxhash64(doc_id), {64 - HASH_BITS}) | shiftleft(1L, {HASH_BITS})"
_SPARE_BITS = 2
_FINER_BITS = 8


def assign_shards(
    docs: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    size_expr: Sql = "octet_length(text)",
) -> DataFrame:
    """Add ``shard``, ``depth`` (prefix length in bits) and ``n_bytes`` (from ``size_expr``) to every row.

    A shard is named ``b`` followed by its prefix, e.g. ``b0110``, and holds at most ``max_bytes``.
    A null size counts as 0, and an empty table has no shards. Hashing cannot separate rows with the same
    id, including null; if they exceed the limit, they go to overflow shards ``b0110-1``, ``b0110-2``...
    A single row over the limit is not split and gets its own shard.
    """
    if max_bytes < 2:
        raise ValueError("max_bytes must be at least 2")
    sharding_exprs = {
        "path": _HASH_PATH,
        "n_bytes": f"coalesce(bigint({size_expr}), 0)",
    }
    directories = _build_directories(
        docs.selectExpr(*alias_expressions(sharding_exprs)), max_bytes
    )
    df = nest_columns(docs, {**sharding_exprs, "bucket": "NULL"})
    for depth, directory in directories.items():
        joined_df = left_join_lookup(
            derive_columns(df, {"slot": _hash_prefix(depth)}), directory, ["slot"]
        )
        df = derive_columns(joined_df, {"bucket": "coalesce(bucket, leaf)"}).drop(
            "slot", "leaf"
        )
    df = derive_columns(
        df,
        {
            "shard": "'b' || substr(bin(bucket.prefix), 2)",
            "depth": "length(bin(bucket.prefix)) - 1",
        },
    )
    if not all(
        directory.where("leaf.overflows").isEmpty()
        for directory in directories.values()
    ):
        overflow_df = _split_overflow_shards(df.where("bucket.overflows"), max_bytes)
        df = df.where("NOT bucket.overflows").unionByName(overflow_df)
    return unnest_columns(df, {name: name for name in ("shard", "depth", "n_bytes")})


def write_shards(
    docs: DataFrame, output_path: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard partition, e.g. ``shard=b0110/``, to a new ``output_path`` and read it back."""
    sharded_df = assign_shards(docs, max_bytes)
    sharded_df.repartition("shard").write.partitionBy("shard").parquet(
        output_path, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(output_path)


def _hash_prefix(depth: int) -> Sql:
    return f"shiftright(path, {HASH_BITS - depth})"


def _build_directories(pending_df: DataFrame, max_bytes: int) -> dict[int, DataFrame]:
    """Return the (slot, leaf) directories keyed by depth; a null leaf defers to the next directory."""
    total_bytes = pending_df.agg(F.sum("n_bytes")).first()[0] or 0
    previous_depth = 0
    depth = (total_bytes // max_bytes).bit_length() + _SPARE_BITS
    directories = {}
    while True:
        pending_df = derive_columns(pending_df, {"slot": _hash_prefix(depth)})
        directories[depth] = broadcast_if_small(
            _build_directory(pending_df, depth - previous_depth, max_bytes)
        )
        unresolved_slots = directories[depth].where("leaf IS NULL")
        if unresolved_slots.isEmpty():
            return directories
        pending_df = pending_df.join(unresolved_slots, "slot", "left_semi")
        previous_depth = depth
        depth = min(depth + _FINER_BITS, HASH_BITS)


def _build_directory(df: DataFrame, new_bits: int, max_bytes: int) -> DataFrame:
    """Resolve ``new_bits`` levels of splits at once, mapping each slot to its shortest prefix that does not split."""
    slot_stats = summarize(
        df,
        ["slot"],
        {"n_bytes": "sum(n_bytes)", "low": "min(path)", "high": "max(path)"},
    )
    prefix_expr = f"explode(transform(sequence(0, {new_bits}), dropped -> shiftright(slot, dropped)))"
    slot_prefixes = derive_columns(slot_stats, {"prefix": prefix_expr})
    split_conditions = {
        "overflows": f"sum(n_bytes) > {max_bytes}",
        "divisible": "min(low) < max(high)",
    }
    leaf_candidates = summarize(slot_prefixes, ["prefix"], split_conditions).where(
        "NOT (overflows AND divisible)"
    )
    leaf_expr = "min(if(overflows IS NULL, NULL, struct(prefix, overflows)))"
    return summarize(
        left_join_lookup(slot_prefixes, leaf_candidates, ["prefix"]),
        ["slot"],
        {"leaf": leaf_expr},
    )


def _split_overflow_shards(df: DataFrame, max_bytes: int) -> DataFrame:
    """Start a new shard at every ``max_bytes // 2`` bytes of the running total.

    Rows larger than that sort first and count as exactly half the limit, so each gets its own shard.
    """
    half_limit = max_bytes // 2
    order_by = [F.desc("n_bytes"), F.col("path"), F.xxhash64("_row.text")]
    totals_df = with_running_total(
        derive_columns(df, {"room": f"least(n_bytes, {half_limit})"}),
        ["shard"],
        order_by,
        "room",
    )
    return derive_columns(
        totals_df,
        {
            "shard": f"concat_ws('-', shard, nullif({PRECEDING_TOTAL} div {half_limit}, 0))"
        },
    ).select(df.columns)
