"""Generate and validate test object payloads.

Byte i of a body is i mod 256, except the last four bytes, which hold the big-endian CRC-32 of all
preceding bytes. A body can therefore be validated on its own, without knowing its source.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    crc32,
    length,
    lit,
    lpad,
    pandas_udf,
    rpad,
    substr,
    substring,
    unhex,
    when,
)

CHECKSUM_BYTES = 4


def generate_byte_ramp(size: Column, offset: Column | None = None) -> Column:
    """Generate `size` bytes of the repeating sequence 0 to 255, optionally starting at `offset`."""
    pattern = lit(bytes(range(256)))
    if offset is not None:
        pattern = substr(
            concat(pattern, pattern), (offset % 256).cast("int") + 1, lit(256)
        )
    return rpad(lit(b""), size.cast("int"), pattern)


def encode_checksum(crc: Column) -> Column:
    """Encode a CRC as the four-byte big-endian trailer of a body."""
    return unhex(lpad(F.hex(crc), 2 * CHECKSUM_BYTES, "0"))


def payload(size: Column) -> Column:
    """Generate a test payload of the given size, which must be at least four bytes."""
    data = generate_byte_ramp(size - CHECKSUM_BYTES)
    return concat(data, encode_checksum(crc32(data)))


def stored_checksum(body: Column | str) -> Column:
    """Return the last four bytes of a body as an unsigned integer, or null if the body is too short."""
    trailer = substring(body, -CHECKSUM_BYTES, CHECKSUM_BYTES)
    return when(
        length(body) >= CHECKSUM_BYTES, conv(F.hex(trailer), 16, 10).cast("long")
    )


def compute_checksum(body: Column | str) -> Column:
    """Return the CRC-32 of all but the last four bytes of a body, or null if the body is too short."""
    data_length = length(body) - CHECKSUM_BYTES
    return when(data_length >= 0, crc32(substring(body, 1, data_length)))


def has_valid_checksum(body: Column | str) -> Column:
    """Check whether a body's stored checksum matches its computed checksum."""
    return coalesce(stored_checksum(body) == compute_checksum(body), lit(False))


def byte_differences(left: Column | str, right: Column | str) -> Column:
    """Return the first offset (`first_offset`) and count (`n_bytes`) of differing bytes in two equal-length bodies.

    Both fields are null if the right body is null or the bodies are identical. Uses NumPy because
    a native Spark expression would need one interpreted call per byte.
    """

    def diff_bytes(
        left_body: bytes, right_body: bytes | None
    ) -> tuple[int | None, int | None]:
        if right_body is None or left_body == right_body:
            return None, None
        diff_mask = np.frombuffer(left_body, np.uint8) != np.frombuffer(
            right_body, np.uint8
        )
        return int(diff_mask.argmax()), int(np.count_nonzero(diff_mask))

    def compare(left_batch: pd.Series, right_batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(diff_bytes, left_batch, right_batch),
            columns=["first_offset", "n_bytes"],
            dtype="Int64",
        )

    return pandas_udf(compare, "first_offset long, n_bytes long")(left, right)
