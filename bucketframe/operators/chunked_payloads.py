"""Generate and verify test payloads as multipart rows, so memory per task is bounded by the part size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    crc32,
    greatest,
    ifnull,
    least,
    lit,
    substr,
    when,
)

from bucketframe.functions.crc import combine_crcs
from bucketframe.functions.objects import body_length
from bucketframe.functions.payloads import (
    CHECKSUM_BYTES,
    encode_checksum,
    generate_byte_ramp,
)
from bucketframe.operators.parts import PartLayout, concat_part_bodies
from bucketframe.operators.skew import get_shuffle_partitions


def compute_payload_checksums(objects: DataFrame, layout: PartLayout) -> DataFrame:
    """Compute the test payload's trailing `crc` for each distinct `size_bytes` large enough to hold a checksum."""
    sizes = (
        objects.select("size_bytes")
        .where(col("size_bytes") >= CHECKSUM_BYTES)
        .distinct()
    )
    parts = layout.cut(sizes).repartition(
        get_shuffle_partitions(objects.sparkSession), "object_bytes", "part_no"
    )
    crc = combine_crcs(
        crc32(generate_byte_ramp(_n_data_bytes(), col("first_byte"))),
        _data_bytes_after(),
    )
    return (
        parts.groupBy("object_bytes")
        .agg(crc.alias("crc"))
        .withColumnRenamed("object_bytes", "size_bytes")
    )


def generate_parts(parts: DataFrame) -> DataFrame:
    """Add a `body` column with each part's byte range of the test payload that ends with `crc`."""
    n_data = _n_data_bytes()
    crc_offset = greatest(col("first_byte") - _data_end_offset(), lit(0)).cast("int")
    trailer = substr(
        encode_checksum(col("crc")),
        crc_offset + 1,
        (col("size_bytes") - n_data).cast("int"),
    )
    return parts.withColumn(
        "body", concat(generate_byte_ramp(n_data, col("first_byte")), trailer)
    )


def verify_parts(parts: DataFrame) -> DataFrame:
    """Verify each object's checksum from parts with `body` and `error_text` columns.

    Returns `stored_crc`, `actual_crc`, `valid` and `error_text` per object. The checksum may span several
    parts. An object that is too short to hold a checksum or is missing a part has null checksums and is invalid.
    """
    n_data = _n_data_bytes().cast("int")
    part_checksums = parts.select(
        *("object_key", "object_bytes", "error_text"),
        body_length().alias("n_read"),
        crc32(substr("body", lit(1), n_data)).alias("crc"),
        _data_bytes_after().alias("bytes_after"),
        # Null out part_no for data-only parts so that partial aggregation merges them before the shuffle.
        when(n_data < col("size_bytes"), col("part_no")).alias("part_no"),
        substr("body", n_data + 1).alias("body"),
    )
    objects = part_checksums.groupBy("object_key", "object_bytes").agg(
        (F.sum("n_read") == col("object_bytes")).alias("whole"),
        concat_part_bodies().alias("checksum"),
        combine_crcs(col("crc"), col("bytes_after")).alias("crc"),
        F.min("error_text").alias("error_text"),
    )
    verifiable = col("whole") & (col("object_bytes") >= CHECKSUM_BYTES)
    stored = when(verifiable, conv(F.hex("checksum"), 16, 10).cast("long"))
    actual = when(verifiable, col("crc"))
    valid = ifnull(stored == actual, lit(False)).alias("valid")
    return objects.select(
        "object_key",
        stored.alias("stored_crc"),
        actual.alias("actual_crc"),
        valid,
        "error_text",
    )


def _data_end_offset() -> Column:
    """Return the byte offset at which an object's data ends and its checksum begins."""
    return col("object_bytes") - CHECKSUM_BYTES


def _n_data_bytes() -> Column:
    return greatest(least("size_bytes", _data_end_offset() - col("first_byte")), lit(0))


def _data_bytes_after() -> Column:
    return greatest(_data_end_offset() - col("first_byte") - col("size_bytes"), lit(0))
