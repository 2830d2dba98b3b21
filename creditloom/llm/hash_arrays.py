"""Count tables that are aggregated by hash in Spark, stored as sorted arrays and memory-mapped for lookups.

Records are represented as the columns of a uint64 matrix. They are sharded by the leading bits of their
hash, and one task aggregates and writes each shard. Records are pre-aggregated before the shuffle, so
even a hot key contributes at most one record per batch.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import SparkFiles

from creditloom.llm.words import run_starts
from creditloom.storage import join_path, compute_cache_key

BLOCK_SCHEMA = "shard int, widths binary, planes binary"

_PENDING_RECORDS = 2**21
_KEYS_PER_BUCKET = 16


@dataclass(frozen=True)
class RecordLayout:
    """Layout of records with ``keys`` key columns followed by ``sums`` value columns.

    Records are partitioned into ``2 ** shard_bits`` shards by ``hash_keys``.
    """

    keys: int
    sums: int
    shard_bits: int
    hash_keys: Callable[[np.ndarray], np.ndarray]

    def combine(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct hashes in ascending order and one summed record per hash."""
        hashes = self.hash_keys(records[: self.keys])
        order = fast_argsort(hashes)
        group_starts = run_starts(hashes[order])
        first_indices = order[group_starts]
        keys = [column[first_indices] for column in records[: self.keys]]
        sums = [
            np.add.reduceat(column[order], group_starts)
            for column in records[self.keys :]
        ]
        return hashes[first_indices], np.stack(keys + sums)

    def deal(self, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Aggregate records and compress them into one ``BLOCK_SCHEMA`` row per shard, at a few bytes per record.

        Within a block, the first column is sorted and delta-encoded. Every column is then split into
        byte planes, which compress well because the high-order bytes are mostly zero.
        """
        hashes, records = self.combine(records)
        if not len(hashes):
            return
        shards = hashes >> 64 - self.shard_bits
        left_aligned_keys = records[0] << 64 - int(records[0].max()).bit_length()
        records = records.take(
            fast_argsort(
                shards << 64 - self.shard_bits | left_aligned_keys >> self.shard_bits
            ),
            axis=1,
        )
        shard_starts = run_starts(shards)
        base_values = records[0, shard_starts]
        records[0, 1:] = np.diff(records[0])
        records[0, shard_starts] = base_values
        byte_widths = bytes(
            max(1, (int(column.max()).bit_length() + 7) // 8) for column in records
        )
        planes = np.vstack(
            [
                _to_byte_planes(column)[:width]
                for column, width in zip(records, byte_widths)
            ]
        ).copy(order="C")
        compressor = zstandard.ZstdCompressor(level=1)
        blocks = [
            _compress(compressor, planes[:, start:end])
            for start, end in pairwise([*shard_starts, len(shards)])
        ]
        columns = [
            shards[shard_starts].astype(np.int32),
            [byte_widths] * len(blocks),
            blocks,
        ]
        yield pa.record_batch(columns, names=["shard", "widths", "planes"])

    def gather(
        self, batches: Iterable[pa.RecordBatch]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decompress the blocks of one shard and aggregate them with :meth:`combine`."""
        decompressor = zstandard.ZstdDecompressor()
        chunks = [np.empty((self.keys + self.sums, 0), np.uint64)]
        pending_count = 0
        for batch in batches:
            for byte_widths, block in zip(
                batch.column("widths").to_pylist(), batch.column("planes").to_pylist()
            ):
                chunks.append(_decompress(byte_widths, decompressor.decompress(block)))
                pending_count += chunks[-1].shape[1]
                if pending_count > max(_PENDING_RECORDS, chunks[0].shape[1]):
                    chunks = [self.combine(np.hstack(chunks))[1]]
                    pending_count = 0
        chunks = np.hstack(chunks)
        return self.combine(chunks)


class ShardedHashTable:
    """A persistent table mapping 64-bit hashes to ``width`` counts, with one file of sorted arrays per shard.

    The leading bits of a hash select a shard and a bucket of about 16 keys, and only the next 32 bits are
    stored as a fingerprint. The false positive rate is therefore about 1 in 300 million lookups, regardless
    of table size. Counts are dictionary-encoded, so keys with identical counts share one entry.
    """

    def __init__(self, folder: str, width: int, shard_bits: int) -> None:
        self._folder = folder
        self._width = width
        self._shard_bits = shard_bits
        self._mapped: dict[int, dict[str, np.ndarray]] = {}

    def write(self, shard: int, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Write a shard from its sorted hashes. The write is atomic and idempotent, so task retries are safe."""
        bucket_bits = (len(hashes) // _KEYS_PER_BUCKET).bit_length()
        buckets, fingerprints = self._split(hashes, bucket_bits)
        count_hashes = mix_columns(counts)
        order = fast_argsort(count_hashes)
        group_starts = run_starts(count_hashes[order])
        codes = np.empty(len(hashes), np.int64)
        codes[order] = np.repeat(
            np.arange(len(group_starts)), np.diff(group_starts, append=len(hashes))
        )
        arrays = {
            "bounds": _downcast(
                np.searchsorted(buckets, np.arange(2**bucket_bits + 1))
            ),
            "keys": fingerprints,
            "codes": _downcast(codes),
            "counts": _downcast(counts[:, order[group_starts]].T.ravel()),
        }
        list_arrays = [
            pa.LargeListArray.from_arrays([0, len(array)], array)
            for array in arrays.values()
        ]
        batch = pa.record_batch(list_arrays, names=list(arrays))
        filesystem, path = fs.FileSystem.from_uri(self._file(shard))
        filesystem.create_dir(path.rpartition("/")[0])
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write(batch)
        filesystem.move(temp_path, path)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return one column of counts per hash, with zeros for missing hashes. Each file is read sequentially."""
        order = fast_argsort(hashes)
        hashes = hashes[order]
        shards = hashes >> 64 - self._shard_bits
        counts = np.zeros((len(hashes), self._width), np.uint64)
        for start, end in pairwise([*run_starts(shards), len(shards)]):
            arrays = self._open(int(shards[start]))
            if len(arrays["keys"]):
                present, positions = self._search(arrays, hashes[start:end])
                counts[order[start:end][present]] = arrays["counts"].take(
                    arrays["codes"][positions[present]], axis=0
                )
        return counts.T

    def column(self, shard: int, index: int) -> np.ndarray:
        """Return the count at ``index`` for every key in a shard."""
        arrays = self._open(shard)
        return arrays["counts"][:, index][arrays["codes"]].astype(np.int64)

    def _search(
        self, arrays: dict[str, np.ndarray], hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized binary search of each hash's bucket and return a match mask and the positions."""
        bucket_offsets = arrays["bounds"]
        stored_fingerprints = arrays["keys"]
        buckets, fingerprints = self._split(
            hashes, (len(bucket_offsets) - 2).bit_length()
        )
        first = bucket_offsets[buckets].astype(np.int64)
        last = bucket_offsets[buckets + 1].astype(np.int64) - 1
        positions = np.minimum(first, last)
        for power in reversed(range(int((last - positions).max()).bit_length())):
            probes = np.minimum(positions + 2**power, last)
            positions += (probes - positions) * (
                stored_fingerprints[probes] <= fingerprints
            )
        return (first <= last) & (
            stored_fingerprints[positions] == fingerprints
        ), positions

    def _split(
        self, hashes: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        remaining_bits = hashes << self._shard_bits
        return (remaining_bits >> 64 - bucket_bits).view(np.int64), (
            remaining_bits << bucket_bits >> 32
        ).astype(np.uint32)

    def _file(self, shard: int) -> str:
        return join_path(self._folder, f"{shard:06}.arrow")

    def _open(self, shard: int) -> dict[str, np.ndarray]:
        if shard not in self._mapped:
            path = get_mmap_path(*fs.FileSystem.from_uri(self._file(shard)))
            batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
            arrays = {
                name: batch.column(name).values.to_numpy()
                for name in batch.schema.names
            }
            self._mapped[shard] = {
                **arrays,
                "counts": arrays["counts"].reshape(-1, self._width),
            }
        return self._mapped[shard]


def get_mmap_path(filesystem: fs.FileSystem, path: str) -> str:
    """Return a path that can be memory-mapped: the file itself if local, otherwise a copy in Spark's file cache."""
    if isinstance(filesystem, fs.LocalFileSystem):
        return path
    cache_path = Path(
        SparkFiles.getRootDirectory(),
        compute_cache_key(path, filesystem.get_file_info(path).mtime_ns),
    )
    if not cache_path.exists():
        temp_path = cache_path.with_suffix(f".{uuid.uuid4().hex}")
        fs.copy_files(path, str(temp_path.absolute()), source_filesystem=filesystem)
        temp_path.replace(cache_path)
    return str(cache_path)


def mix_hashes(hashes: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    """Mix one value into each hash using the SplitMix64 finalizer."""
    mixed = hashes + (values + 1) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


def mix_columns(records: np.ndarray) -> np.ndarray:
    """Hash each record's values in order."""
    hashes = 0
    for column in records:
        hashes = mix_hashes(hashes, column)
    return hashes


def fast_argsort(values: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``values``, in about half the time of ``np.argsort``.

    Sorts with the indices packed into the low bits, then fixes any ordering that depends on the overwritten bits.
    """
    index_bits = len(values).bit_length()
    approx_order = (
        np.sort(
            values >> index_bits << index_bits | np.arange(len(values), dtype=np.uint64)
        )
        & 2**index_bits - 1
    ).view(np.int64)
    return approx_order[np.argsort(values[approx_order], kind="stable")]


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _to_byte_planes(column: np.ndarray) -> np.ndarray:
    return column.view(np.uint8).reshape(-1, 8).T


def _compress(compressor: zstandard.ZstdCompressor, planes: np.ndarray) -> bytes:
    stream = compressor.compressobj(planes.size)
    compressed_planes = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*compressed_planes, stream.flush()])


def _decompress(byte_widths: bytes, block: bytes) -> np.ndarray:
    planes = np.frombuffer(block, np.uint8).reshape(sum(byte_widths), -1)
    records = np.zeros((len(byte_widths), planes.shape[1]), np.uint64)
    start = 0
    for column, width in zip(records, byte_widths):
        for target, plane in zip(
            _to_byte_planes(column), planes[start : start + width]
        ):
            target[:] = plane
        start += width
    records[0] = np.cumsum(records[0])
    return records
