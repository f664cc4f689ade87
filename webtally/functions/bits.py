"""Bitsets of small integers, such as days of the month, stored in a bigint so `bit_or` can aggregate them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGHEST_BIT = 63


def bit_mask(position: Column) -> Column:
    """Return a mask with only bit `position` set, or 0 if `position` is null or outside 0 to HIGHEST_BIT."""
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))
    return F.when(position.between(0, HIGHEST_BIT), mask).otherwise(0)


def has_bit(bits: Column, position: Column | int) -> Column:
    return F.bit_get(bits, F.lit(position)) == 1
