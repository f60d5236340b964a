"""Small helpers for composing column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def sum_of(values: Iterable[ColumnOrName]) -> Column:
    return reduce(operator.add, map(as_column, values))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def stack_rows(rows: Iterable[Iterable[ColumnOrName]], *column_names: str) -> Column:
    """Expand each input row into the given rows, with output columns ``column_names``."""
    values = [value for row in rows for value in row]
    return F.stack(F.lit(len(values) // len(column_names)), *values).alias(
        *column_names
    )
