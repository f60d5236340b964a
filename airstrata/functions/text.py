"""Parse numbers, coordinates and names from the feed's string fields.

A pollutant value is either numeric (such as 57, 12.5 or -3), missing or malformed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airstrata.columns import CODES
from airstrata.functions.base import ColumnOrName, as_column

# The feed's sentinel for a missing value.
MISSING_MARKER = "NA"

NUMERAL_PATTERN = r"\A-?[0-9]{1,9}(?:[.][0-9]+)?\z"
COORDINATE_TYPE = "DECIMAL(12,7)"


def is_numeral(col: ColumnOrName) -> Column:
    return F.rlike(col, F.lit(NUMERAL_PATTERN))


def is_missing(col: ColumnOrName) -> Column:
    return F.isnull(col) | (as_column(col) == MISSING_MARKER)


def is_malformed_number(col: ColumnOrName) -> Column:
    """Check whether a string is neither numeric nor missing. Never returns null."""
    return ~(is_missing(col) | is_numeral(col))


def number(col: ColumnOrName) -> Column:
    """Cast a numeric string to double, returning null for any other input."""
    return F.when(is_numeral(col), as_column(col).cast("double"))


def to_integer(col_name: str, *, strict: bool = False) -> Column:
    """Parse a numeric string and round half away from zero. Missing values become 0.

    Malformed values become null, or fail the job if ``strict`` is set.
    """
    return F.expr(to_integer_sql(col_name, strict=strict))


def to_integer_sql(col_name: str, *, strict: bool = False) -> str:
    """Build the SQL expression shared by ``to_integer`` and the analysts' SQL functions."""
    on_malformed = (
        f"""raise_error('not a number: "' || {col_name} || '"')""" if strict else "NULL"
    )
    return f"""CASE
        WHEN {col_name} IS NULL OR {col_name} = '{MISSING_MARKER}' THEN 0L
        WHEN {col_name} RLIKE r'{NUMERAL_PATTERN}' THEN bigint(CAST({col_name} AS DECIMAL(10,0)))
        ELSE {on_malformed}
    END"""


def parse_whole_number(col: ColumnOrName) -> Column:
    """Parse an integer string, returning null for decimals and any other input."""
    col = as_column(col)
    return F.when(col.rlike(r"\A-?[0-9]+\z"), col.try_cast("long"))


def parse_coordinate(col: ColumnOrName) -> Column:
    """Parse degrees, rounded to seven decimals. Return null if non-numeric or on overflow."""
    return as_column(col).try_cast(COORDINATE_TYPE)


def is_invalid_coordinate(col: ColumnOrName) -> Column:
    return F.isnotnull(col) & F.isnull(parse_coordinate(col))


def is_known_code(code: ColumnOrName) -> Column:
    """Check for an exact match with one of the seven pollutant codes. Never returns null."""
    return F.isnotnull(code) & as_column(code).isin(*CODES)


def normalize_state_name(name: ColumnOrName) -> Column:
    """Replace the underscores in the feed's state names with spaces."""
    return F.replace(name, F.lit("_"), F.lit(" "))
