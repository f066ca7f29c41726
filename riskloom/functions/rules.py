"""Behavioural rules that assign risk points to values outside their normal ranges."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from riskloom.functions.values import ColumnOrName, column


@dataclass(frozen=True)
class Rule:
    """Assigns one point for each of the nested `ranges` that a value falls outside of.

    Ranges are inclusive and ordered from narrowest to widest; a lower bound of None means unbounded.
    Calling a rule returns its points as a column. Null values score 0.
    """

    name: str
    reads: str
    ranges: tuple[tuple[float | None, float], ...]
    weight: float = 1

    def __call__(self, value: ColumnOrName | None = None) -> Column:
        value = column(self.reads if value is None else value)
        points = lit(0)
        for range_points, (low, high) in enumerate(self.ranges, start=1):
            out_of_range = value > high if low is None else ~value.between(low, high)
            points = when(out_of_range, range_points).otherwise(points)
        return points


# Normal ranges for the six signals.
typing_points = Rule("typing_points", "typing_speed", ((2, 4), (1, 6)))
nav_points = Rule("nav_points", "nav_speed", ((0.3, 0.6), (0.1, 1)))
geo_points = Rule("geo_points", "geo_distance_km", ((None, 50), (None, 1000)))
amount_points = Rule("amount_points", "amount_over_user_avg", ((None, 1), (None, 2)))
velocity_1h_points = Rule("velocity_1h_points", "velocity_1h", ((None, 2), (None, 5)))
velocity_24h_points = Rule("velocity_24h_points", "velocity_24h", ((None, 20),))

DEFAULT_RULES = (
    typing_points,
    nav_points,
    geo_points,
    amount_points,
    velocity_1h_points,
    velocity_24h_points,
)
POINT_COLUMNS = tuple(rule.name for rule in DEFAULT_RULES)
