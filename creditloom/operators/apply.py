"""Apply a user-defined pandas function to each group."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any, TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.functions.names import quote
from creditloom.operators.columns import require_columns, require_unique_names
from creditloom.operators.skew import (
    SLICE,
    transform_by_group_size,
    range_partition_groups,
)

Record = Mapping[str, Any]
GroupFunc = Callable[[pd.DataFrame], Record]
CombineFunc = Callable[[Record, Record], Record]
Rows = TypeVar("Rows", pd.DataFrame, list[Record])

_RECORDS_PER_BATCH = 10_000


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: GroupFunc,
    schema: StructType | str,
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """Call ``func`` once per group, with rows sorted by ``order_by``, and return the keys and the resulting record.

    Each group is passed to ``func`` in full, so it must fit in a worker's memory. If a group may be
    too large and partial results can be merged, use :func:`apply_in_chunks`.
    """

    def concat_and_apply(frames: Iterator[pd.DataFrame]) -> Record:
        first, *rest = frames
        return func(
            pd.concat([first, *rest], ignore_index=True)
            if rest
            else first.reset_index(drop=True)
        )

    record_schema = _resolve_record_schema(df, keys, schema)
    partitioned_df = df.repartition(*map(quote, keys))
    return _reduce_sorted_groups(
        partitioned_df,
        keys,
        order_by,
        record_schema,
        lambda batch: batch.to_pandas(),
        concat_and_apply,
    )


def apply_in_chunks(
    df: DataFrame,
    keys: Sequence[str],
    func: GroupFunc,
    combine: CombineFunc,
    schema: StructType | str,
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """Compute the same result as :func:`apply_per_group` in bounded memory, splitting large groups across tasks.

    ``func`` may be called on any contiguous chunk of a group. ``combine(earlier, later)`` must merge the records
    of two adjacent chunks into the record for both, so that the result does not depend on chunk boundaries.
    """
    record_schema = _resolve_record_schema(df, keys, schema)
    columns = df.columns

    def to_pandas(batch: pa.RecordBatch) -> pd.DataFrame:
        return batch.select(columns).to_pandas()

    def apply_and_combine(frames: Iterator[pd.DataFrame]) -> Record:
        return reduce(combine, (func(frame.reset_index(drop=True)) for frame in frames))

    def combine_partials(records: Iterator[list[Record]]) -> Record:
        return reduce(combine, chain.from_iterable(records))

    def apply_to_large_groups(large_df: DataFrame) -> DataFrame:
        sliced_df = range_partition_groups(large_df, keys, order_by)
        partials_df = _reduce_sorted_groups(
            sliced_df,
            [*keys, SLICE],
            order_by,
            record_schema,
            to_pandas,
            apply_and_combine,
        )
        partitioned_df = partials_df.repartition(*map(quote, keys))
        return _reduce_sorted_groups(
            partitioned_df,
            keys,
            [F.col(SLICE)],
            record_schema,
            lambda batch: batch.to_pylist(),
            combine_partials,
        )

    return transform_by_group_size(
        df,
        keys,
        lambda small_df: apply_per_group(small_df, keys, func, record_schema, order_by),
        apply_to_large_groups,
    )


def _resolve_record_schema(
    df: DataFrame, keys: Sequence[str], schema: StructType | str
) -> StructType:
    record_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    require_columns(df, keys)
    require_unique_names([*keys, *record_schema.names])
    return record_schema


def _reduce_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    record_schema: StructType,
    convert_batch: Callable[[pa.RecordBatch], Rows],
    reduce_group: Callable[[Iterator[Rows]], Record],
) -> DataFrame:
    """Sort each partition and return one record per key in it; ``reduce_group`` receives the key's rows in batches.

    ``applyInPandas`` would serialize and convert one Arrow batch per group, which costs more than most
    user functions do; here many groups share a batch.
    """
    schema = StructType(
        [*(df.schema[key] for key in keys), *record_schema]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def iter_group_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[Record, Rows]]:
        for batch in batches:
            codes = [
                pc.dictionary_encode(
                    batch.column(key), null_encoding="encode"
                ).indices.to_numpy()
                for key in keys
            ]
            starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
            rows = convert_batch(batch)
            group_keys = batch.select(list(keys)).take(starts).to_pylist()
            for key, start, end in zip(
                group_keys, starts, [*starts[1:], batch.num_rows]
            ):
                yield key, rows[start:end]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(iter_group_chunks(batches), itemgetter(0))
        records = (
            {**reduce_group(rows for _, rows in chunks), **key}
            for key, chunks in groups
        )
        while batch_records := list(islice(records, _RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_records, arrow_schema)

    return df.sortWithinPartitions(*map(quote, keys), *order_by).mapInArrow(
        process_partition, schema
    )
