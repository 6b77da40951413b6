"""Helpers for streaming partitions through Python functions in Arrow batches with bounded memory."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bucketframe.operators.skew import get_shuffle_partitions

ROWS_PER_SLICE = 512

_ASCII_SEPARATOR_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)
# Unicode ranges for Latin-1, general, CJK and full-width punctuation.
_UNICODE_SEPARATOR_PATTERN = re.compile(
    r"[\u00a0-\u00bf\u2000-\u206f\u3000-\u3003\uff01-\uff0f]"
)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    batch_rows: int = 4096,
) -> DataFrame:
    """Stream each partition through `func` as tuples, with numeric array columns converted to NumPy arrays."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for output_rows in batched(func(_iter_tuples(batches)), batch_rows):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*output_rows), arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(process_batches, schema)


def cluster_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` and sort within partitions, moving the key columns to the front.

    The partition count is set explicitly because Spark would otherwise size tasks by bytes, not compute cost.
    """
    reordered_df = df.select(*keys, *(name for name in df.columns if name not in keys))
    return reordered_df.repartition(
        get_shuffle_partitions(df.sparkSession), *keys
    ).sortWithinPartitions(*keys)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[list[tuple]], Iterable[tuple]],
    schema: str,
    batch_rows: int = 4096,
) -> DataFrame:
    """Apply `func` to each group of rows, with the key columns first in each row.

    Designed for high-cardinality keys. The caller must bound the group size.
    """
    n_keys = len(keys)

    def process_groups(partition: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(partition, key=lambda row: row[:n_keys]):
            yield from func(list(group))

    return map_partitions(cluster_by_keys(df, keys), process_groups, schema, batch_rows)


def normalize_text(data: bytes) -> bytes:
    """Lowercase UTF-8 text, replace punctuation with spaces, and pad both ends with a space."""
    text = _UNICODE_SEPARATOR_PATTERN.sub(" ", data.decode(errors="replace").lower())
    return b" " + text.encode().translate(_ASCII_SEPARATOR_TABLE) + b" "


def _release_memory() -> None:
    """Return unused Arrow memory to the OS. Workers are reused, so memory they hold is unavailable to later stages."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_SLICE):
            yield from zip(
                *map(_column_to_list, batch.slice(start, ROWS_PER_SLICE).columns)
            )


def _column_to_list(column: pa.Array) -> list:
    if pa.types.is_list(column.type) or pa.types.is_large_list(column.type):
        return [row.values.to_numpy(zero_copy_only=False) for row in column]
    return column.to_pylist()
