"""CRC-32 of a body from the CRC-32s of its chunks, by built-in expressions alone.

A CRC is the remainder of a polynomial over GF(2). Putting n more bytes after a chunk multiplies the chunk's
share by x to the power 8n, and the shares of all chunks add up by exclusive or, in any order. Chunks can
therefore be summed where they are read, with a partial aggregate before the shuffle.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    expr,
    get,
    getbit,
    length,
    lit,
    sequence,
    shiftright,
    when,
)

# The polynomial of gzip's CRC-32, and x to the power 8. Bit 31 stands for x to the power 0.
_POLYNOMIAL = 0xEDB88320
_ONE_BYTE_SHIFT_FACTOR = 1 << 23


def crc_contribution(crc: Column, bytes_after: Column) -> Column:
    """What a chunk with a given CRC adds to that of a body in which so many bytes follow it."""

    def with_bit(share: Column, bit: Column) -> Column:
        return when(
            _get_bit(bytes_after, bit) == 1, _gf2_multiply(share, get(factors, bit))
        ).otherwise(share)

    factors = expr(
        f"array({', '.join(f'{factor}L' for factor in _compute_shift_factors())})"
    )
    return aggregate(sequence(lit(0), length(F.bin(bytes_after)) - 1), crc, with_bit)


def combine_crcs(crc: Column, bytes_after: Column) -> Column:
    """The aggregate that gives a body's CRC from its chunks, each of which must be there once."""
    return bit_xor(crc_contribution(crc, bytes_after))


def _gf2_multiply(one: Column, other: Column) -> Column:
    def horner_step(total: Column, bit: Column) -> Column:
        times_x = shiftright(total, 1).bitwiseXOR(total.bitwiseAND(1) * _POLYNOMIAL)
        return times_x.bitwiseXOR(_get_bit(one, bit) * other)

    return aggregate(sequence(lit(0), lit(31)), lit(0).cast("long"), horner_step)


def _get_bit(number: Column, place: Column) -> Column:
    return getbit(number.cast("long"), place)


def _compute_shift_factors() -> list[int]:
    """The factors for 1, 2, 4 and so on more bytes. Each is the square of the one before."""

    def square(factor: int, _: int) -> int:
        total = 0
        for bit in range(32):
            total = (
                total >> 1 ^ (total & 1) * _POLYNOMIAL ^ (factor >> bit & 1) * factor
            )
        return total

    return list(accumulate(range(62), square, initial=_ONE_BYTE_SHIFT_FACTOR))
