"""Surrogate keys of the star schema.

Each key is derived deterministically from its row, so the fact table and the dimensions
match without a lookup, and keys are stable across rebuilds. The two join keys are
encodings rather than hashes, because 64-bit hashes do collide on large tables.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airstrata.columns import TIME_COLUMN
from airstrata.functions import clock
from airstrata.functions.base import ColumnOrName

_STEPS_PER_DEGREE = 10**7
_MAX_DEGREES = 180
_NULL_STEP = _MAX_DEGREES * _STEPS_PER_DEGREE + 1
_STEPS_PER_AXIS = 2 * _NULL_STEP + 1
_FIRST_HASHED_KEY = _STEPS_PER_AXIS**2 // 2 + 1
_HASHED_KEYS = 2**63 - _FIRST_HASHED_KEY


def date_id(time_col: ColumnOrName = TIME_COLUMN) -> Column:
    """Return a key that is unique per timestamp and sorts chronologically."""
    return clock.epoch_microseconds(time_col)


def location_id() -> Column:
    """Return the key of a row's coordinate pair, treating null as a distinct value.

    Pairs within 180 degrees on both axes, including swapped pairs, are encoded as a grid
    index and can't collide. Out-of-range pairs are hashed into the remaining key space.
    """

    def quantize(axis: str) -> Column:
        return F.coalesce(
            (F.col(axis) * _STEPS_PER_DEGREE).cast("long"), F.lit(_NULL_STEP)
        )

    grid_key = quantize("latitude") * _STEPS_PER_AXIS + quantize("longitude")
    hashed_key = _FIRST_HASHED_KEY + F.pmod(
        null_safe_hash("latitude", "longitude"), F.lit(_HASHED_KEYS)
    )
    is_out_of_range = F.greatest(F.abs("latitude"), F.abs("longitude")) > _MAX_DEGREES
    return F.when(is_out_of_range, hashed_key).otherwise(grid_key)


def aqi_id() -> Column:
    """Hash ``date_id`` and ``location_id``, which together don't fit in 64 bits.

    The hash can collide, so join on the two keys instead.
    """
    return F.xxhash64("date_id", "location_id")


def null_safe_hash(*cols: ColumnOrName) -> Column:
    """Return a 64-bit hash that, unlike Spark's, distinguishes (null, 5) from (5, null)."""
    return F.xxhash64(*(part for col in cols for part in (F.isnull(col), col)))
