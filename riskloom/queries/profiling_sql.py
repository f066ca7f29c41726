"""DuckDB SQL equivalents of the `profiling` queries. The SQL builders take the name of the table to profile."""

from collections.abc import Mapping, Sequence

from riskloom.functions.rules import POINT_COLUMNS
from riskloom.plans.profiling import ACTIVITY_COUNT_COLUMNS, SECTION_KEYS
from riskloom.queries.evaluation_sql import (
    AMOUNT_SUM,
    LABEL_BREAKDOWN,
    unpivot_segments_sql,
    ranking_metrics_sql,
)
from riskloom.queries.features_sql import (
    CLEANED_PAYMENTS,
    PAYMENTS_WITH_FEATURES,
    MODEL_INPUTS_SQL,
)
from riskloom.queries.intake_sql import RUN_TIME_SQL, finite_or_zero_sql
from riskloom.queries.scoring_sql import SCORE_AND_ALERT_JOB, quality
from riskloom.schema import (
    DERIVED_COLUMNS,
    ENTITY_IDS,
    MEASURES,
    NUMERIC_INPUTS,
    RECORD_COLUMNS,
    RULE_SCORE,
)

_CALENDAR_COLUMNS = ("hour", "dayofweek", "is_weekend")
_FEATURE_COLUMNS = (
    *MEASURES,
    "is_fraud",
    *[name for name in DERIVED_COLUMNS if name not in ("model_score", "selected_flag")],
)
_QUARTILES = "quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3"


def fill_amount_sql(source: str) -> str:
    return (
        f"SELECT * REPLACE ({finite_or_zero_sql('amount')} AS amount) FROM ({source})"
    )


def _union_per_column_sql(template: str, names: Sequence[str]) -> str:
    return " UNION ALL ".join(f"({template.replace('<name>', name)})" for name in names)


def _finite_values_sql(table: str) -> str:
    return f"(SELECT is_fraud, <name>::DOUBLE AS x FROM {table} WHERE isfinite(<name>))"


def _column_profile_sql(table: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, '{data_type}' AS data_type,
                   count({name}) {f"FILTER (NOT isnan({name}))" if data_type == "double" else ""} AS present,
                   count(*) - present AS missing
            FROM {table}""" for name, data_type in RECORD_COLUMNS.items()
    )


def _describe_sql(table: str) -> str:
    template = f"""
        SELECT '<name>' AS column_name, count(*) AS value_count, favg(x) AS mean_value, stddev_samp(x) AS std_dev,
               min(x) AS min_value, {_QUARTILES}, max(x) AS max_value
        FROM {_finite_values_sql(table)}"""
    return _union_per_column_sql(template, (*ENTITY_IDS, *MEASURES, "is_fraud"))


def _class_balance_sql(table: str) -> str:
    return f"""
        SELECT is_fraud, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
        FROM {table} WHERE is_fraud IS NOT NULL GROUP BY is_fraud"""


def _hourly_volume_sql(table: str) -> str:
    return f"""
        SELECT hour(event_time)::INT AS hour, count(*) AS row_count
        FROM {table} WHERE event_time IS NOT NULL GROUP BY 1"""


def _histogram_sql(values_sql: str, num_bins: int) -> str:
    return f"""
        WITH ranged AS (
            SELECT x, least_x - if(least_x = greatest_x, 0.5, 0) AS lo,
                   greatest_x + if(least_x = greatest_x, 0.5, 0) AS hi
            FROM (SELECT x, min(x) OVER () AS least_x, max(x) OVER () AS greatest_x FROM {values_sql})
        ), counts AS (
            SELECT least({num_bins - 1}, floor({num_bins} * (x - lo) / (hi - lo)))::INT AS bin_no, count(*) AS n FROM ranged
            GROUP BY 1
        )
        SELECT bin_no, lo + bin_no * (hi - lo) / {num_bins} AS lower_edge,
               lo + (bin_no + 1) * (hi - lo) / {num_bins} AS upper_edge,
               coalesce(n, 0) AS row_count
        FROM (SELECT lo, hi, unnest(range({num_bins}))::INT AS bin_no FROM (SELECT DISTINCT lo, hi FROM ranged))
        LEFT JOIN counts USING (bin_no)"""


def _log_histogram_sql(table: str) -> str:
    log_amounts_sql = f"(SELECT log10(amount) AS x FROM {table} WHERE isfinite(amount) AND amount > 0)"
    return f"""
        SELECT * REPLACE (10 ** lower_edge AS lower_edge, 10 ** upper_edge AS upper_edge)
        FROM ({_histogram_sql(log_amounts_sql, 50)})"""


def _velocity_histograms_sql(table: str) -> str:
    return _union_per_column_sql(
        f"SELECT '<name>' AS feature, * FROM ({_histogram_sql(_finite_values_sql(table), 30)})",
        ACTIVITY_COUNT_COLUMNS,
    )


def _box_stats_sql(table: str, names: Sequence[str] = MEASURES) -> str:
    template = f"""
        WITH labelled AS (FROM {_finite_values_sql(table)} WHERE is_fraud IN (0, 1))
        SELECT '<name>' AS column_name, is_fraud, count(*) AS value_count, q1, median, q3,
               least(q1, min(x) FILTER (inside)) AS whisker_low, greatest(q3, max(x) FILTER (inside)) AS whisker_high,
               count(*) FILTER (NOT inside) AS outliers
        FROM (
            SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
            FROM labelled JOIN (SELECT is_fraud, {_QUARTILES} FROM labelled GROUP BY is_fraud) USING (is_fraud)
        )
        GROUP BY is_fraud, q1, median, q3"""
    return _union_per_column_sql(template, names)


def _ratio_box_stats_sql(table: str) -> str:
    return f"SELECT * EXCLUDE (column_name) FROM ({_box_stats_sql(table, ['amount_over_user_avg'])})"


def _correlations_sql(table: str, names: Sequence[str]) -> str:
    values_array = f"[{', '.join(f'{name}::DOUBLE' for name in names)}]"
    return f"""
        WITH pairs AS (
            SELECT column_a, unnest({list(names)}) AS column_b, a, unnest(numbers) AS b
            FROM (SELECT unnest({list(names)}) AS column_a, unnest({values_array}) AS a, {values_array} AS numbers FROM {table})
        ), found AS (
            SELECT column_a, column_b, count(*) AS n,
                   if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS correlation
            FROM pairs WHERE isfinite(a) AND isfinite(b) GROUP BY column_a, column_b
        )
        SELECT column_a, column_b, coalesce(n, 0) AS pair_count, correlation
        FROM (SELECT column_a, unnest({list(names)}) AS column_b FROM (SELECT unnest({list(names)}) AS column_a))
        LEFT JOIN found USING (column_a, column_b)"""


def _input_correlations_sql(table: str) -> str:
    calendar_exprs = """
        hour(event_time) AS hour, isodow(event_time) - 1 AS dayofweek, if(isodow(event_time) > 5, 1, 0) AS is_weekend"""
    return _correlations_sql(
        f"(SELECT *, {calendar_exprs} FROM {table})",
        (*MEASURES, "is_fraud", *_CALENDAR_COLUMNS),
    )


def _stack_sections_sql(sections: Mapping[str, str]) -> str:
    def unpivot_section_sql(name: str, sql: str) -> str:
        key_columns = ", ".join(SECTION_KEYS[name])
        item_expr, stat_columns = (
            (f"concat_ws('|', {key_columns})", f"* EXCLUDE ({key_columns})")
            if key_columns
            else ("'all'", "*")
        )
        return f"""
            SELECT '{name}' AS section, item, statistic, stat_value
            FROM (SELECT {item_expr} AS item, COLUMNS({stat_columns})::DOUBLE FROM ({sql}))
            UNPIVOT INCLUDE NULLS (stat_value FOR statistic IN (COLUMNS(* EXCLUDE (item))))"""

    return " UNION ALL ".join(
        unpivot_section_sql(name, sql) for name, sql in sections.items()
    )


def _chart_sections_sql(table: str) -> dict[str, str]:
    return {
        "class_balance": _class_balance_sql(table),
        "hourly_volume": _hourly_volume_sql(table),
        "amount_log_histogram": _log_histogram_sql(table),
        "box_stats_by_label": _box_stats_sql(table),
    }


def input_profile_sql(source: str) -> str:
    """Build the query for all profile statistics of the typed payments in `source`."""
    sections = {
        "summary": f"SELECT total_records, fraud_rate FROM (SELECT {quality(['amount'])} FROM profiled)",
        "column_profile": f"SELECT * EXCLUDE (data_type) FROM ({_column_profile_sql('profiled')})",
        "describe_numeric": _describe_sql("profiled"),
        **_chart_sections_sql("profiled"),
        "correlation_matrix": _input_correlations_sql("profiled"),
    }
    return f"WITH profiled AS MATERIALIZED ({fill_amount_sql(source)}) {_stack_sections_sql(sections)}"


_PROFILING_INPUT = f"({fill_amount_sql('FROM payments')})"
_FEATURES_CTE = f"WITH features AS MATERIALIZED ({PAYMENTS_WITH_FEATURES})"

TABLE_SHAPE = """
    SELECT count(*) AS total_records, (SELECT count(*) FROM (DESCRIBE payments))::INT AS total_columns FROM payments"""

FIRST_PAYMENTS = "SELECT * FROM payments ORDER BY seq LIMIT 5"

NUMERIC_PAYMENTS = f"SELECT {', '.join(MEASURES)}, is_fraud FROM {_PROFILING_INPUT}"

DATA_QUALITY_SUMMARY = (
    f"SELECT {quality(list(RECORD_COLUMNS))} FROM ({CLEANED_PAYMENTS})"
)

COLUMN_PROFILE = _column_profile_sql("payments")

MISSING_BY_COLUMN = (
    f"SELECT column_name, missing FROM ({COLUMN_PROFILE}) WHERE missing > 0"
)

DAILY_QUALITY_MONITOR = """
    SELECT event_time::DATE AS event_date, count(*) AS row_count,
           row_count - count(user_id) AS missing_user_id, row_count - count(device_id) AS missing_device_id,
           row_count - count(*) FILTER (isfinite(amount)) AS missing_amount,
           row_count - count(country) AS missing_country,
           row_count - count(*) FILTER (isfinite(typing_speed)) AS missing_typing_speed,
           row_count - count(*) FILTER (isfinite(nav_speed)) AS missing_nav_speed,
           row_count - count(*) FILTER (isfinite(geo_distance_km)) AS missing_geo_distance_km,
           row_count - count(is_fraud) AS missing_is_fraud,
           count(transaction_id) FILTER (seq > first_seq) AS repeated_ids
    FROM (SELECT *, min(seq) OVER (PARTITION BY transaction_id) AS first_seq FROM payments)
    GROUP BY event_date"""

DESCRIBE_NUMERIC = _describe_sql(_PROFILING_INPUT)

FEATURE_RANGES = _FEATURES_CTE + _union_per_column_sql(
    f"""SELECT '<name>' AS column_name, min(x) AS min_value, max(x) AS max_value, favg(x) AS mean_value
        FROM {_finite_values_sql("features")}""",
    (*MEASURES, RULE_SCORE),
)

CLASS_BALANCE = _class_balance_sql("payments")

HOURLY_VOLUME = _hourly_volume_sql("payments")

FRAUD_BY_WEEKDAY_HOUR = f"""
    SELECT (isodow(event_time) - 1)::INT AS dayofweek, hour(event_time)::INT AS hour,
           (isodow(event_time) > 5)::INT AS is_weekend,
           count(*) AS row_count, {LABEL_BREAKDOWN}
    FROM payments WHERE event_time IS NOT NULL GROUP BY 1, 2, 3"""

FRAUD_RATE_BY_SEGMENT = f"""
    SELECT dimension, segment, count(*) AS row_count, {AMOUNT_SUM} AS amount_sum, {LABEL_BREAKDOWN}
    FROM ({unpivot_segments_sql("FROM payments")}) GROUP BY dimension, segment"""

AMOUNT_LOG_HISTOGRAM = _log_histogram_sql("payments")

VELOCITY_HISTOGRAMS = _FEATURES_CTE + _velocity_histograms_sql("features")

BOX_STATS_BY_LABEL = _box_stats_sql(_PROFILING_INPUT)

AMOUNT_RATIO_BOX_STATS = _ratio_box_stats_sql(f"({PAYMENTS_WITH_FEATURES})")

CORRELATION_MATRIX = _input_correlations_sql(_PROFILING_INPUT)

FEATURE_CORRELATIONS = _correlations_sql(
    f"({PAYMENTS_WITH_FEATURES})", _FEATURE_COLUMNS
)

_INPUTS_CTE = f"WITH inputs AS MATERIALIZED (SELECT seq, is_fraud, {MODEL_INPUTS_SQL} FROM ({PAYMENTS_WITH_FEATURES}))"
FEATURE_SEPARATION = _INPUTS_CTE + _union_per_column_sql(
    f"""SELECT '<name>' AS feature, favg(<name>) FILTER (is_fraud = 1) AS fraud_mean,
               favg(<name>) FILTER (is_fraud = 0) AS other_mean,
               (SELECT roc_auc FROM ({ranking_metrics_sql("SELECT seq, is_fraud, <name> AS model_score FROM inputs")})) AS roc_auc
        FROM inputs""",
    NUMERIC_INPUTS,
)

_PERIODS_CTE = f"""
    WITH inputs AS MATERIALIZED (
        SELECT event_time >= {RUN_TIME_SQL} - INTERVAL 30 DAY AS recent, {MODEL_INPUTS_SQL} FROM ({PAYMENTS_WITH_FEATURES})
    )"""
FEATURE_DRIFT = _PERIODS_CTE + _union_per_column_sql(
    """SELECT '<name>' AS feature, favg(<name>) FILTER (NOT recent) AS earlier_mean,
              favg(<name>) FILTER (recent) AS recent_mean, max(abs(p - q)) AS ks_distance
       FROM (
           SELECT *, count_if(recent) OVER (ORDER BY <name>) / nullif(count_if(recent) OVER (), 0) AS p,
                  count_if(NOT recent) OVER (ORDER BY <name>) / nullif(count_if(NOT recent) OVER (), 0) AS q
           FROM inputs
       )""",
    NUMERIC_INPUTS,
)

_RULE_LEVELS = _union_per_column_sql(
    f"""SELECT '<name>' AS rule_name, <name> AS points, count(*) AS row_count, {LABEL_BREAKDOWN}
        FROM features GROUP BY points""",
    (*POINT_COLUMNS, RULE_SCORE),
)
RULE_HIT_RATES = f"""
    {_FEATURES_CTE}
    SELECT *, sum(frauds) OVER from_top / nullif(sum(labelled) OVER from_top, 0) AS alert_precision,
           sum(frauds) OVER from_top / nullif(sum(frauds) OVER (PARTITION BY rule_name), 0) AS alert_recall
    FROM ({_RULE_LEVELS})
    WINDOW from_top AS (PARTITION BY rule_name ORDER BY points DESC)"""

PAYMENTS_PROFILE = input_profile_sql("FROM payments")

PROFILE_ALERTS_JOB = (
    f"WITH alerts AS MATERIALIZED ({SCORE_AND_ALERT_JOB})"
    + _stack_sections_sql(
        {
            **_chart_sections_sql("alerts"),
            "velocity_histograms": _velocity_histograms_sql("alerts"),
            "amount_ratio_box_stats": _ratio_box_stats_sql("alerts"),
            "feature_correlations": _correlations_sql(
                "alerts", (*_FEATURE_COLUMNS, "model_score", "selected_flag")
            ),
        }
    )
)
