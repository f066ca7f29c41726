"""Column helpers for missing, non-finite and unlabelled values."""

import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier. Safe for names with dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Return a column unchanged, or resolve a name to the top-level column with that name."""
    return col(quoted(value)) if isinstance(value, str) else value


def double_sql(number: float) -> str:
    """Format a finite number as an SQL literal that round-trips to the same double."""
    return f"{float(number)!r}D"


def number_array(numbers: Iterable[float]) -> Column:
    """Return an array literal of finite numbers, built in a single call regardless of length."""
    return expr(f"CAST(array({', '.join(map(double_sql, numbers))}) AS array<double>)")


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers. Written as a range check to allow Parquet predicate pushdown."""
    return column(value).between(-sys.float_info.max, sys.float_info.max)


def finite_or_default(value: ColumnOrName, default: float | None = None) -> Column:
    """Return the value if it is finite, or `default` if it is null, NaN or infinite."""
    value = column(value)
    return when(is_finite(value), value).otherwise(default)


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def is_labelled(label: ColumnOrName = "is_fraud") -> Column:
    """Return true where a payment is labelled as fraud (1) or legitimate (0)."""
    return column(label).isin(0, 1)
