"""DuckDB reference SQL for the `features` queries, using sliding window frames instead of running totals."""

from riskloom.functions.rules import POINT_COLUMNS
from riskloom.queries.intake_sql import (
    RUN_TIME_SQL,
    clean_payments_sql,
    finite_or_zero_sql,
)
from riskloom.schema import NUMERIC_INPUTS, TEXT_INPUTS

POINT_COLUMNS_SQL = ", ".join(POINT_COLUMNS)
MODEL_INPUTS_SQL = ", ".join(
    [
        *(f"{finite_or_zero_sql(column)} AS {column}" for column in NUMERIC_INPUTS),
        *TEXT_INPUTS,
    ]
)

_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * _HOUR_MICROS


def _exclusive_window_sql(window_micros: int, partition_key: str = "user_id") -> str:
    return f"(PARTITION BY {partition_key} ORDER BY epoch_us(event_time) RANGE BETWEEN {window_micros - 1} PRECEDING AND 1 PRECEDING)"


def _velocity_sql(window_micros: int, partition_key: str = "user_id") -> str:
    tie_count = f"count(*) OVER (PARTITION BY {partition_key}, event_time)"
    return f"if({partition_key} IS NULL, 0, count(*) OVER {_exclusive_window_sql(window_micros, partition_key)} + ({tie_count} + 1) // 2)"


def _rolling_30d_sum_sql(value: str) -> str:
    return f"(coalesce(fsum({value}) OVER earlier, 0) + fsum({value}) OVER tied)"


# Integer millionths sum exactly, so mathematically equal means compare equal. Typical amounts have no remainder.
_AMOUNT_MILLIONTHS = "if(abs(amount) < 1e9, round_even(amount * 1e6, 0), 0)"
_AMOUNT_REMAINDER = f"amount - {_AMOUNT_MILLIONTHS} / 1e6"
_MEAN_AMOUNT = f"{_rolling_30d_sum_sql(_AMOUNT_MILLIONTHS)} / {_rolling_30d_sum_sql('1e6')} + {_rolling_30d_sum_sql(_AMOUNT_REMAINDER)} / {_rolling_30d_sum_sql('1')}"


def add_features_sql(source: str, ties: str = "seq") -> str:
    """Build SQL that adds all features, rule points and the rule score to the cleaned payments in `source`."""
    return f"""
        WITH history AS (
            SELECT *, hour(event_time)::INT AS hour, (isodow(event_time) - 1)::INT AS dayofweek,
                   (isodow(event_time) > 5)::INT AS is_weekend,
                   if(user_id IS NULL, NULL, row_number() OVER (PARTITION BY user_id ORDER BY event_time, {ties}))
                       AS tx_count_1d,
                   if(user_id IS NULL, 0, {_MEAN_AMOUNT}) AS avg_amount_30d,
                   if(user_id IS NULL, 0, count(DISTINCT device_id) OVER closed_month) AS unique_devices_30d,
                   {_velocity_sql(_HOUR_MICROS)} AS velocity_1h, {_velocity_sql(_DAY_MICROS)} AS velocity_24h
            FROM ({source})
            WINDOW earlier AS {_exclusive_window_sql(30 * _DAY_MICROS)},
                   tied AS (PARTITION BY user_id, event_time ORDER BY {ties} ROWS UNBOUNDED PRECEDING),
                   closed_month AS (PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE {30 * _DAY_MICROS} PRECEDING)
        ), ratios AS (
            SELECT *, tx_count_1d AS tx_count_7d, amount / nullif(avg_amount_30d + 1e-6, 0) AS amount_over_user_avg
            FROM history
        ), points AS (
            SELECT *, if(amount_over_user_avg > -1, ln(1 + amount_over_user_avg), NULL) AS amount_over_user_avg_log1p,
                   if(amount_over_user_avg > 5, 1, 0) AS is_amount_5x_user_avg,
                   if(amount > -1, ln(1 + amount), NULL) AS log_amount,
                   (typing_speed NOT BETWEEN 2 AND 4)::INT + (typing_speed NOT BETWEEN 1 AND 6)::INT AS typing_points,
                   (nav_speed NOT BETWEEN 0.3 AND 0.6)::INT + (nav_speed NOT BETWEEN 0.1 AND 1)::INT AS nav_points,
                   (geo_distance_km > 50)::INT + (geo_distance_km > 1000)::INT AS geo_points,
                   coalesce((amount_over_user_avg > 1)::INT + (amount_over_user_avg > 2)::INT, 0) AS amount_points,
                   (velocity_1h > 2)::INT + (velocity_1h > 5)::INT AS velocity_1h_points,
                   (velocity_24h > 20)::INT AS velocity_24h_points
            FROM ratios
        )
        SELECT *, {" + ".join(POINT_COLUMNS)} AS fraud_risk_score_weighted FROM points"""


CLEANED_PAYMENTS = clean_payments_sql("FROM payments")
PAYMENTS_WITH_FEATURES = add_features_sql(CLEANED_PAYMENTS)

CALENDAR_FEATURES = (
    f"SELECT seq, hour, dayofweek, is_weekend FROM ({PAYMENTS_WITH_FEATURES})"
)

RUNNING_COUNTS = (
    f"SELECT seq, user_id, tx_count_1d, tx_count_7d FROM ({PAYMENTS_WITH_FEATURES})"
)

AMOUNT_ANOMALY = f"""
    SELECT seq, amount, avg_amount_30d, amount_over_user_avg, amount_over_user_avg_log1p, is_amount_5x_user_avg,
           log_amount
    FROM ({PAYMENTS_WITH_FEATURES})"""

ROLLING_DEVICE_COUNTS = (
    f"SELECT seq, user_id, unique_devices_30d FROM ({PAYMENTS_WITH_FEATURES})"
)

VELOCITY_COUNTS = (
    f"SELECT seq, user_id, velocity_1h, velocity_24h FROM ({PAYMENTS_WITH_FEATURES})"
)

LONG_VELOCITY_COUNTS = f"""
    SELECT seq, user_id, {_velocity_sql(7 * _DAY_MICROS)} AS velocity_7d, {_velocity_sql(30 * _DAY_MICROS)} AS velocity_30d
    FROM ({CLEANED_PAYMENTS})"""

DEVICE_VELOCITY = f"""
    SELECT seq, device_id, {_velocity_sql(_HOUR_MICROS, "device_id")} AS device_velocity_1h,
           if(device_id IS NULL, 0, count(DISTINCT user_id) OVER closed_day) AS device_users_24h
    FROM ({CLEANED_PAYMENTS})
    WINDOW closed_day AS (PARTITION BY device_id ORDER BY epoch_us(event_time) RANGE {_DAY_MICROS} PRECEDING)"""

RULE_SCORES = f"SELECT seq, {POINT_COLUMNS_SQL}, fraud_risk_score_weighted FROM ({PAYMENTS_WITH_FEATURES})"

TOP_RULE_RISKS = f"""
    SELECT row_number() OVER (ORDER BY fraud_risk_score_weighted DESC, seq)::INT AS risk_rank,
           seq, transaction_id, user_id, {POINT_COLUMNS_SQL}, fraud_risk_score_weighted
    FROM ({PAYMENTS_WITH_FEATURES})
    QUALIFY risk_rank <= 20"""

MODEL_FEATURES = f"SELECT seq, {MODEL_INPUTS_SQL} FROM ({PAYMENTS_WITH_FEATURES})"

_PAYMENTS_WITH_FILLED_TIMES = f"SELECT * REPLACE (coalesce(event_time, {RUN_TIME_SQL}) AS event_time) FROM payments"


def _baseline_deviation_sql(prefix: str) -> str:
    value = (
        f"if(user_id IS NOT NULL AND isfinite({prefix}_speed), {prefix}_speed, NULL)"
    )
    return f"""
        count({value}) OVER earlier AS {prefix}_count, avg({value}) OVER earlier AS {prefix}_mean,
        if(min({value}) OVER earlier < max({value}) OVER earlier,
           ({value} - {prefix}_mean) / stddev_samp({value}) OVER earlier, NULL) AS {prefix}_z"""


USER_HABIT_DEVIATION = f"""
    SELECT seq, {_baseline_deviation_sql("typing")}, {_baseline_deviation_sql("nav")} FROM ({_PAYMENTS_WITH_FILLED_TIMES})
    WINDOW earlier AS (
        PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

KNOWN_FRAUD_HISTORY = f"""
    WITH timed AS ({_PAYMENTS_WITH_FILLED_TIMES}), verdicts AS (
        SELECT transaction_id, decided_at, is_fraud AS verdict,
               lead(decided_at) OVER (PARTITION BY transaction_id ORDER BY decided_at, update_id) AS replaced_at
        FROM label_updates WHERE decided_at IS NOT NULL AND is_fraud IN (0, 1)
    ), frauds AS (
        SELECT user_id, device_id, greatest(event_time, decided_at) AS since, coalesce(replaced_at, 'infinity') AS till
        FROM timed JOIN verdicts USING (transaction_id) WHERE verdict = 1
    )
    SELECT seq,
           (SELECT count(*) FROM frauds WHERE user_id = p.user_id AND since < p.event_time AND p.event_time <= till)
               AS user_known_frauds,
           (SELECT count(*) FROM frauds WHERE device_id = p.device_id AND since < p.event_time AND p.event_time <= till)
               AS device_known_frauds
    FROM timed AS p"""
