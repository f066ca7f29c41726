"""DuckDB reference SQL for the `entities` queries. The two graph queries are tested against a simple graph search instead."""

from riskloom.queries.intake_sql import RUN_TIME_SQL, finite_or_zero_sql

_LOOKBACK_START_SQL = f"{RUN_TIME_SQL} - INTERVAL 30 DAY"

USER_FEATURE_SNAPSHOT = f"""
    SELECT user_id, count(*) AS tx_count, max(event_time) AS last_event_time,
           count(*) FILTER (event_time > {RUN_TIME_SQL} - INTERVAL 24 HOUR) AS tx_count_24h,
           count(*) FILTER (event_time > {_LOOKBACK_START_SQL}) AS tx_count_30d,
           coalesce(favg({finite_or_zero_sql("amount")}) FILTER (event_time > {_LOOKBACK_START_SQL}), 0) AS avg_amount_30d,
           count(DISTINCT device_id) FILTER (event_time >= {_LOOKBACK_START_SQL}) AS unique_devices_30d
    FROM payments
    WHERE user_id IS NOT NULL AND event_time <= {RUN_TIME_SQL}
    GROUP BY user_id"""

DEVICE_HISTORY = """
    SELECT user_id, device_id,
           row_number() OVER (PARTITION BY user_id ORDER BY min(event_time) NULLS LAST, device_id) AS device_no,
           min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS row_count,
           count(*) FILTER (is_fraud = 1) AS frauds, count(*) OVER (PARTITION BY device_id) AS device_users
    FROM payments
    WHERE user_id IS NOT NULL AND device_id IS NOT NULL
    GROUP BY user_id, device_id"""
