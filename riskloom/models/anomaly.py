"""Unsupervised anomaly detection.

Each signal is scored by its empirical tail probability, as in ECOD (Li et al., TKDE 2022). A value with tail
probability 2^-b has a surprisal of b bits, and a payment's anomaly score is the sum over its signals. Quantiles
are robust to outliers, so fraud in the training data barely shifts the baseline. Beyond the last quantile, the
surprisal keeps growing with the logarithm of the distance, so extreme values do not tie.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, greatest, lit, log2, size

from riskloom.functions.values import finite_or_default, number_array
from riskloom.operators.reshape import create_literal_df, unpivot_numeric
from riskloom.operators.sketches import approx_quantiles
from riskloom.sources.sinks import write_table

# Maps each signal to whether it is two-sided (True) or scored on the upper tail only (False).
SIGNALS = {
    "typing_speed": True,
    "nav_speed": True,
    "geo_distance_km": False,
    "amount": True,
    "amount_over_user_avg": False,
    "velocity_1h": False,
}

_BITS_PER_STEP = 0.5
_TAIL_SHARES = [2 ** -(step * _BITS_PER_STEP) for step in range(1, 25)]
_SCHEMA = "signal string, low_limits array<double>, high_limits array<double>"


@dataclass(frozen=True)
class AnomalyBaseline:
    """Lower and upper quantile limits for each signal, in order of decreasing tail probability."""

    limits: Mapping[str, tuple[Sequence[float], Sequence[float]]]

    @classmethod
    def fit(cls, signals: DataFrame) -> Self:
        """Estimate the limits from all rows in a single pass, ignoring missing values."""
        half_tails = [p / 2 for p in _TAIL_SHARES]
        probabilities = [
            *half_tails,
            *(1 - p for p in half_tails),
            *(1 - p for p in _TAIL_SHARES),
        ]
        by_signal = unpivot_numeric(signals, list(SIGNALS)).groupBy("column_name")
        quantiles = dict(
            by_signal.agg(approx_quantiles("value", probabilities)).collect()
        )
        steps = len(_TAIL_SHARES)
        limits = {}
        for signal, two_sided in SIGNALS.items():
            cutoffs = quantiles.get(signal, [])
            limits[signal] = (
                (cutoffs[:steps], cutoffs[steps : 2 * steps])
                if two_sided
                else ([], cutoffs[2 * steps :])
            )
        return cls(limits)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the limits written by `save`."""
        return cls(
            {
                signal: (low, high)
                for signal, low, high in spark.read.schema(_SCHEMA)
                .parquet(path)
                .collect()
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the limits as a table with one row per signal."""
        rows = [
            {"signal": name, "low_limits": low, "high_limits": high}
            for name, (low, high) in self.limits.items()
        ]
        write_table(create_literal_df(spark, rows, _SCHEMA), path)

    def score(self, signals: DataFrame) -> DataFrame:
        """Add `<signal>_bits` for each signal, their sum `anomaly_score`, and the top contributor `main_signal`.

        Missing values contribute 0 bits, so a sensor outage does not inflate scores.
        """
        with_bits = signals.withColumns(
            {f"{signal}_bits": self._surprise(signal) for signal in self.limits}
        )
        bits_columns = [f"{signal}_bits" for signal in self.limits]
        when_clauses = " ".join(
            f"WHEN {signal}_bits THEN '{signal}'" for signal in self.limits
        )
        return with_bits.selectExpr(
            "*",
            f"{' + '.join(bits_columns)} AS anomaly_score",
            f"CASE greatest({', '.join(bits_columns)}) WHEN 0 THEN NULL {when_clauses} END AS main_signal",
        )

    def _surprise(self, signal: str) -> Column:
        low, high = map(number_array, self.limits[signal])
        value = finite_or_default(signal)
        exceeded = concat(
            F.filter(low, lambda limit: value < limit),
            F.filter(high, lambda limit: value > limit),
        )
        bits = size(exceeded) * _BITS_PER_STEP
        for limits, direction in zip(self.limits[signal], (-1, 1)):
            if limits:
                scale = abs(limits[-1] - limits[0]) or abs(limits[-1]) or 1.0
                excess = greatest((value - limits[-1]) * direction, lit(0.0))
                bits += log2(excess + scale) - log2(lit(scale))
        return bits
