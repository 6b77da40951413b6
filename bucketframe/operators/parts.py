"""Split objects into byte-range rows, so tasks can process one object in parallel without loading all of it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    greatest,
    ifnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)

from bucketframe.functions.numbers import ceil_div
from bucketframe.functions.objects import body_length

DEFAULT_PART_BYTES = 16 * 2**20

# A part must fit in a single column value, and an object's part receipts must fit in a single list.
MAX_PART_BYTES = 2**30
MAX_PARTS = 2**20


@dataclass(frozen=True)
class PartLayout:
    """Consecutive parts of `part_bytes`. The part size is increased for objects that would exceed `max_parts`."""

    part_bytes: int = DEFAULT_PART_BYTES
    max_parts: int = MAX_PARTS

    def __post_init__(self) -> None:
        if not 1 <= self.part_bytes <= MAX_PART_BYTES:
            raise ValueError(
                f"a part must have from 1 to {MAX_PART_BYTES} bytes, not {self.part_bytes}"
            )

    def cut(self, objects: DataFrame) -> DataFrame:
        """Explode each object into one row per part, with a 1-based `part_no`, `first_byte` and `size_bytes`.

        The object's size is renamed to `object_bytes`. An empty object has one empty part; no other part is empty.
        """
        object_size = col("object_bytes")
        part_size = greatest(
            lit(self.part_bytes), ceil_div(object_size, self.max_parts)
        )
        part_numbers = sequence(
            lit(1), greatest(ceil_div(object_size, part_size), lit(1)).cast("int")
        )
        parts = objects.withColumnRenamed("size_bytes", "object_bytes").withColumn(
            "part_no", explode(part_numbers)
        )
        first_byte = (col("part_no") - 1) * part_size
        return parts.withColumns(
            {
                "first_byte": first_byte,
                "size_bytes": least(part_size, object_size - first_byte),
            }
        )

    def cut_bodies(self, objects: DataFrame) -> DataFrame:
        """Split objects like `cut`, and slice `body` to each part's byte range."""
        parts = self.cut(objects.withColumn("size_bytes", body_length()))
        return parts.withColumn(
            "body", expr("substring(body, int(first_byte) + 1, int(size_bytes))")
        )


@dataclass(frozen=True)
class Splitting:
    """Multipart settings: objects with a listed size above `over_bytes` are copied and compared in parts of `part_bytes`."""

    over_bytes: int = 2**30
    part_bytes: int = DEFAULT_PART_BYTES

    def __post_init__(self) -> None:
        PartLayout(self.part_bytes)
        if self.over_bytes < 0:
            raise ValueError("over_bytes must not be negative")

    def is_large(self, size_col: str = "size_bytes") -> Column:
        """Return whether an object should be split. Objects of unknown size are not split."""
        return ifnull(col(size_col) > self.over_bytes, lit(False))


def concat_part_bodies() -> Column:
    """Return an aggregate that concatenates each part's `body` in `part_no` order, ignoring duplicates."""
    # Strings can be concatenated in one step, and casting binary to string and back is lossless.
    parts = sort_array(
        collect_set(struct("part_no", col("body").cast("string").alias("bytes")))
    )
    return concat_ws("", parts["bytes"]).cast("binary")
