"""Features that compare a payment amount with the user's average spend."""

from pyspark.sql import Column
from pyspark.sql.functions import log1p, try_divide

from riskloom.functions.values import ColumnOrName, column, indicator

# Added to the mean to avoid division by zero when a user's mean is 0.
MEAN_EPSILON = 1e-6
SPIKE_FACTOR = 5


def log_amount(amount: ColumnOrName) -> Column:
    """Return ln(1 + amount), or null for refunds of 1 or more, where it is undefined."""
    return log1p(amount)


def amount_ratio(amount: ColumnOrName, mean: ColumnOrName) -> Column:
    """Return the ratio of the amount to the mean, or null if the divisor is 0."""
    return try_divide(amount, column(mean) + MEAN_EPSILON)


def amount_ratio_log1p(ratio: ColumnOrName) -> Column:
    """Return ln(1 + ratio), or null where it is undefined."""
    return log1p(ratio)


def is_amount_spike(ratio: ColumnOrName, factor: float = SPIKE_FACTOR) -> Column:
    """Return 1 if the ratio is strictly greater than the factor, else 0."""
    return indicator(column(ratio) > factor)
