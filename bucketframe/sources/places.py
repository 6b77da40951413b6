"""Address Parquet rows by file and row index, so jobs can shuffle row locations instead of object bodies."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    least,
    shiftright,
    xxhash64,
)

from bucketframe.sources.scratch import new_folder_path, save

# `written` is the file's modification time, so overwriting a file invalidates its row locations.
ROW_LOCATION_TYPE = "struct<batch: long, file: string, row: long, written: long>"

# Parquet limits row groups by encoded size, but readers hold them in memory decoded. Compressible bodies
# could pack gigabytes into one row group, so store bodies uncompressed and check sizes frequently.
BODY_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary#body": "false",
    "parquet.column.statistics.enabled#body": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}

MAX_FILES_NAMED = 20_000

# Each bitmask row is three longs (file ID, word index and mask) and covers 64 consecutive rows.
MAX_MASKS_BROADCAST = 2_000_000


def row_location(batch_expr: str = "0") -> Column:
    """Return the location of the row being scanned. `batch_expr` is a SQL expression that orders the table's writes."""
    fields = f"bigint({batch_expr}) AS batch, _metadata.file_path AS file, _metadata.row_index AS row"
    return expr(
        f"struct({fields}, unix_micros(_metadata.file_modification_time) AS written)"
    )


def with_row_locations(rows: DataFrame, folder: str) -> DataFrame:
    """Add each row's location as `version`. If any location is missing or not unique, write to `folder` first."""
    try:
        located = rows.withColumn("version", row_location())
    except AnalysisException:
        located = None
    if (
        located is not None
        and located.groupBy("version")
        .count()
        .where("count > 1 OR version.file IS NULL")
        .isEmpty()
    ):
        return located
    saved_df = save(
        rows,
        new_folder_path(rows.sparkSession, "input", folder),
        options=BODY_WRITE_OPTIONS,
    )
    return saved_df.withColumn("version", row_location())


class FetchResult(NamedTuple):
    """`found` holds the matched rows; `absent` holds entries with no location or whose file no longer exists."""

    found: DataFrame
    absent: DataFrame


def fetch_rows_by_location(rows: DataFrame, entries: DataFrame) -> FetchResult:
    """Fetch the rows whose `version` matches that of an entry.

    The scan is pruned to the files that contain requested rows, which are selected by a semi join against
    bitmasks. The masks are broadcast if there are few enough, to avoid shuffling bodies. Beyond
    `MAX_FILES_NAMED` or `MAX_MASKS_BROADCAST`, Spark chooses the join strategy and the result is the same.
    """
    file = col("version.file")
    row = col("version.row")
    file_id = xxhash64(file, "version.written")
    word = shiftright(row, 6)
    bit = expr("shiftleft(1L, int(version.row % 64))")

    targets = entries.where(file.isNotNull())
    masks = targets.groupBy(file_id.alias("mask_file"), word.alias("mask_word")).agg(
        bit_or(bit).alias("mask")
    )
    n_masks = dict(
        targets.groupBy(file)
        .agg(least(count("*"), F.max(word) - F.min(word) + 1))
        .take(MAX_FILES_NAMED)
    )
    if len(n_masks) < MAX_FILES_NAMED:
        rows = rows.where(file.isin(list(n_masks)))
        masks = (
            broadcast(masks) if sum(n_masks.values()) <= MAX_MASKS_BROADCAST else masks
        )

    join_cond = (
        (file_id == col("mask_file"))
        & (word == col("mask_word"))
        & (col("mask").bitwiseAND(bit) != 0)
    )
    existing_files = rows.select(file_id.alias("file_found")).distinct()
    missing_entries = entries.join(
        existing_files, file_id == col("file_found"), "left_anti"
    )
    return FetchResult(rows.join(masks, join_cond, "left_semi"), missing_entries)
