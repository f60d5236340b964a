"""Compute the air quality index (AQI) and prominent pollutant from the seven averages.

The averages are already index values, so the AQI is their maximum. It is only
published if at least one kind of particulate matter and two gases were measured. An
average of 0 or null means that the pollutant wasn't measured.

The same rules are exposed to analysts as SQL functions (see ``sql_functions``), so each
is defined once, as a SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airstrata.columns import AVERAGES, GASES, LABELS, PARTICULATES
from airstrata.functions.base import ColumnOrName, as_column, integer_divide

REQUIRED_GASES = 2
REQUIRED_SUB_INDICES = 1 + REQUIRED_GASES

_LEVELS = ", ".join(f"coalesce({average}, 0)" for average in AVERAGES)
_LABELS = ", ".join(f"'{label}'" for label in LABELS)
_MAX_AVERAGE = f"greatest({_LEVELS})"
_PROMINENT_POSITION = f"int(array_position(array({_LEVELS}), {_MAX_AVERAGE}))"
_HAS_PARTICULATES = " OR ".join(f"coalesce({pm.average}, 0) > 0" for pm in PARTICULATES)
_GAS_COUNT = " + ".join(f"if({gas.average} != 0, 1, 0)" for gas in GASES)

PROMINENT_POLLUTANT_SQL = f"elt({_PROMINENT_POSITION}, {_LABELS})"
SUB_INDEX_COUNT_SQL = (
    f"bigint({_HAS_PARTICULATES}) + least({_GAS_COUNT}, {REQUIRED_GASES})"
)
AQI_SQL = f"if({SUB_INDEX_COUNT_SQL} = {REQUIRED_SUB_INDICES}, {_MAX_AVERAGE}, 0)"


def max_average() -> Column:
    return F.expr(_MAX_AVERAGE)


def has_particulates() -> Column:
    return F.expr(_HAS_PARTICULATES)


def sub_index_count() -> Column:
    """Count the required sub-indices present. A negative gas average counts as present."""
    return F.expr(SUB_INDEX_COUNT_SQL)


def is_scored() -> Column:
    return sub_index_count() == REQUIRED_SUB_INDICES


def aqi() -> Column:
    """Return the highest average if all required sub-indices are present, otherwise 0."""
    return F.expr(AQI_SQL)


def prominent_position() -> Column:
    """Return the 1-based index of the first entry in ``POLLUTANTS`` with the highest average."""
    return F.expr(_PROMINENT_POSITION)


def prominent_pollutant() -> Column:
    """Return the label of the pollutant at ``prominent_position``, even if the AQI is 0."""
    return F.expr(PROMINENT_POLLUTANT_SQL)


def score_columns() -> list[Column]:
    return [prominent_pollutant().alias("prominent_pollutant"), aqi().alias("aqi")]


def rounded_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Round ``total / count`` half away from zero, using integer arithmetic to keep ties exact."""
    total, count = as_column(total), as_column(count)
    return integer_divide(2 * total, count) - integer_divide(total, count)
