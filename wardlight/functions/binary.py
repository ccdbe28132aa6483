"""Encode and decode the 8-byte big-endian numbers used in key-value exports."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    greatest,
    lit,
    lpad,
    octet_length,
    reflect,
    shiftrightunsigned,
    timestamp_millis,
    unhex,
    when,
)

# Bit layout of an IEEE 754 double.
_FRACTION_BITS = 52
_EXPONENT_MASK = 0x7FF
_EXPONENT_BIAS = 1023

# Inclusive epoch millisecond bounds of the years 1 to 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def decode_big_endian_long(column: Column | str) -> Column:
    """Decode 8 big-endian bytes as a signed integer. Return null for any other length."""
    return when(octet_length(column) == 8, conv(F.hex(column), 16, -10).cast("long"))


def encode_big_endian_long(value: Column) -> Column:
    """Encode a signed integer as 8 big-endian bytes."""
    return unhex(lpad(F.hex(value), 16, "0"))


def double_to_bits(value: Column) -> Column:
    """Return the bit pattern of a double, canonicalizing NaNs and preserving nulls."""
    bits = reflect(lit("java.lang.Double"), lit("doubleToLongBits"), value)
    return when(value.isNotNull(), bits.cast("long"))


def bits_to_double(bits: Column) -> Column:
    """Convert a bit pattern to the exact double it represents. Return null for NaN."""
    exponent = shiftrightunsigned(bits, _FRACTION_BITS).bitwiseAND(_EXPONENT_MASK)
    fraction = bits.bitwiseAND(2**_FRACTION_BITS - 1)
    significand = fraction + when(exponent > 0, 2**_FRACTION_BITS).otherwise(0)
    scale = F.pow(
        lit(2.0), greatest(exponent, lit(1)) - _EXPONENT_BIAS - _FRACTION_BITS
    )
    magnitude = when(exponent < _EXPONENT_MASK, significand * scale).when(
        fraction == 0, math.inf
    )
    return when(bits < 0, -1.0).otherwise(1.0) * magnitude


def millis_to_timestamp(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp. Return null outside the years 1 to 9999."""
    return when(millis.between(*_EPOCH_MILLIS_RANGE), timestamp_millis(millis))
