"""DuckDB reference SQL for the `intake` queries."""

from riskloom.functions.parsing import MISSING_MARKERS
from riskloom.queries.tables import RUN_TIME
from riskloom.schema import ENTITY_IDS, MEASURES, RECORD_COLUMNS

RUN_TIME_SQL = f"TIMESTAMP '{RUN_TIME}'"

_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
_HOUR_MINUTE_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"


def finite_or_zero_sql(column: str) -> str:
    return f"if(isfinite({column}), {column}, 0)"


def null_if_missing_sql(column: str) -> str:
    return f"if({column} IN ({_MISSING_MARKERS_SQL}), NULL, {column})"


def clean_payments_sql(source: str) -> str:
    measure_exprs = ", ".join(
        f"{finite_or_zero_sql(column)} AS {column}" for column in MEASURES
    )
    return f"""
        SELECT * REPLACE (coalesce(transaction_id, 'nan') AS transaction_id,
                          coalesce(event_time, {RUN_TIME_SQL}) AS event_time, {measure_exprs})
        FROM ({source})"""


def _parse_double_sql(column: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"try_cast(trim({column}, ' ') AS DOUBLE)"
    return f"if(regexp_full_match({column}, '{pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


def _parse_integer_sql(column: str) -> str:
    return (
        rf"try_cast(regexp_extract({column}, '^ *([+-]?[0-9]+)(\.0)? *$', 1) AS BIGINT)"
    )


def _parse_timestamp_sql(column: str) -> str:
    pattern = rf" *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]{_HOUR_MINUTE_PATTERN}:[0-5][0-9](\.[0-9]{{1,6}})?(Z|[+-]{_HOUR_MINUTE_PATTERN})?)? *"
    trimmed = f"trim({column}, ' ')"
    offset = f"regexp_extract({trimmed}, '[+-]{_HOUR_MINUTE_PATTERN}$')"
    offset_minutes = (
        f"try_cast({offset}[2:3] AS INT) * 60 + try_cast({offset}[5:6] AS INT)"
    )
    offset_interval = (
        f"to_minutes(if({offset}[1] = '-', -1, 1) * coalesce({offset_minutes}, 0))"
    )
    local_timestamp = f"try_cast(regexp_replace({trimmed}, '(Z|[+-]{_HOUR_MINUTE_PATTERN})$', '') AS TIMESTAMP)"
    return f"if(regexp_full_match({column}, '{pattern}') AND {trimmed}[1:4] != '0000', {local_timestamp} - {offset_interval}, NULL)"


_CAST_EXPRESSIONS = {
    "event_time": _parse_timestamp_sql("event_time"),
    **{column: _parse_integer_sql(column) for column in ENTITY_IDS},
    **{column: _parse_double_sql(column) for column in MEASURES},
    "is_fraud": f"if({_parse_integer_sql('is_fraud')} IN (0, 1), {_parse_integer_sql('is_fraud')}, NULL)::INT",
}


def typed(source: str) -> str:
    column_exprs = ", ".join(
        f"{_CAST_EXPRESSIONS.get(column) or null_if_missing_sql(column)} AS {column}"
        for column in RECORD_COLUMNS
    )
    return f"SELECT * REPLACE ({column_exprs}) FROM ({source})"


CLEAN_TEXT_PAYMENTS = clean_payments_sql(typed("FROM payments_text"))

COERCION_AUDIT = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) - count({null_if_missing_sql(column)}) AS missing,
               count({null_if_missing_sql(column)}) - count({cast_expr}) AS unreadable, count({cast_expr}) AS readable
        FROM payments_text"""
    for column, cast_expr in _CAST_EXPRESSIONS.items()
)

DEDUPE_TRANSACTIONS = """
    SELECT *, if(transaction_id IS NULL, 0, count(*) OVER (PARTITION BY transaction_id) - 1) AS repeats
    FROM payments
    QUALIFY transaction_id IS NULL
         OR row_number() OVER (PARTITION BY transaction_id ORDER BY event_time NULLS LAST, seq) = 1"""

DUPLICATE_USER_TIMES = f"""
    SELECT *, count(*) OVER (PARTITION BY user_id, event_time) AS group_size
    FROM (SELECT seq, transaction_id, user_id, coalesce(event_time, {RUN_TIME_SQL}) AS event_time FROM payments)
    WHERE user_id IS NOT NULL
    QUALIFY group_size > 1"""

COLLAPSED_LOGIN_SIGNALS = """
    SELECT user_id, event_time, count(*) AS signal_rows, trunc(avg(failed_logins))::BIGINT AS failed_logins
    FROM login_signals
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL"""

ATTACH_LOGIN_SIGNALS = """
    SELECT p.seq, p.user_id, p.event_time, count(s.user_id) AS signal_rows,
           coalesce(trunc(avg(s.failed_logins)), 0)::BIGINT AS failed_logins
    FROM payments p LEFT JOIN login_signals s ON p.user_id = s.user_id AND p.event_time = s.event_time
    GROUP BY ALL"""

TIME_ORDERED_EXPORT = f"""
    SELECT seq, row_number() OVER (ORDER BY event_time, seq) AS row_no, event_time, transaction_id, user_id
    FROM (SELECT * REPLACE (coalesce(event_time, {RUN_TIME_SQL}) AS event_time) FROM payments)"""
