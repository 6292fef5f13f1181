"""Bitmaps of reading timestamps, used to pre-aggregate exact distinct counts before the shuffle.

A *track* is a set of 48 timestamps, five minutes apart, within one four-hour block of a UTC day.
Each timestamp maps to one bit of exactly one track, which is keyed by its first timestamp. Grouping
by device and track with ``bit_or`` therefore preserves the exact set of timestamps, while a device
that reports every five minutes shuffles 6 rows a day instead of 288. Unaligned timestamps map to
separate tracks, so a high-volume device is spread over many groups instead of causing skew.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.numbers import integer_divide, total
from fleetlake.functions.times import MICROS_PER_MINUTE

SLOT_MICROS = 5 * MICROS_PER_MINUTE
SLOTS_PER_TRACK = 48


def slot_index(instant: str) -> Column:
    """Return the zero-based slot index of ``instant`` within its track."""
    return integer_divide(
        F.pmod(F.unix_micros(instant), SLOT_MICROS * SLOTS_PER_TRACK), SLOT_MICROS
    )


def track_of(instant: str) -> Column:
    """Return the first timestamp of the track containing ``instant``, on the same UTC day."""
    return F.timestamp_micros(
        F.unix_micros(instant) - slot_index(instant) * SLOT_MICROS
    )


def slot_bit(instant: str) -> Column:
    """Return the bitmask for ``instant`` within its track."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), slot_index(instant).cast("int")
    )


def count_slots(bitmap: Column | str, where: Column | None = None) -> Column:
    """Count timestamps by summing the set bits in the bitmaps of distinct tracks."""
    return total(F.bit_count(bitmap), where)
