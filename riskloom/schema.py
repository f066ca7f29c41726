"""Column names, types and defaults shared across jobs."""

ALERT_THRESHOLD = 0.85

# Columns required in every payment input, with their data types.
REQUIRED_COLUMNS = {
    "transaction_id": "string",
    "event_time": "timestamp_ntz",
    "user_id": "bigint",
    "device_id": "bigint",
    "amount": "double",
    "merchant_category": "string",
    "channel": "string",
    "payment_method": "string",
    "country": "string",
    "typing_speed": "double",
    "nav_speed": "double",
    "geo_distance_km": "double",
    "is_fraud": "int",
}

# A record is a payment in the export schema. Stored payments also have `seq`, a unique arrival sequence number.
RECORD_COLUMNS = {**REQUIRED_COLUMNS, "fraud_type": "string"}
PAYMENT_COLUMNS = {"seq": "bigint", **RECORD_COLUMNS}

SCORE_LOG_COLUMNS = {
    "seq": "bigint",
    "scored_at": "timestamp_ntz",
    "model_score": "double",
    "challenger_score": "double",
    "is_fraud": "int",
}

VERDICT_COLUMNS = {
    "update_id": "bigint",
    "transaction_id": "string",
    "decided_at": "timestamp_ntz",
    "is_fraud": "int",
    "fraud_type": "string",
}

ENTITY_IDS = ("user_id", "device_id")
MEASURES = ("amount", "typing_speed", "nav_speed", "geo_distance_km")
RULE_SCORE = "fraud_risk_score_weighted"

# Columns added by scoring, in export order.
DERIVED_COLUMNS = {
    "hour": "int",
    "dayofweek": "int",
    "is_weekend": "int",
    "tx_count_1d": "bigint",
    "tx_count_7d": "bigint",
    "avg_amount_30d": "double",
    "amount_over_user_avg": "double",
    "amount_over_user_avg_log1p": "double",
    "is_amount_5x_user_avg": "int",
    "unique_devices_30d": "bigint",
    "velocity_1h": "bigint",
    "velocity_24h": "bigint",
    RULE_SCORE: "int",
    "log_amount": "double",
    "model_score": "double",
    "selected_flag": "int",
}

# Input features of the fraud model.
NUMERIC_INPUTS = (
    "log_amount",
    "hour",
    "dayofweek",
    "is_weekend",
    "typing_speed",
    "nav_speed",
    "tx_count_1d",
    "tx_count_7d",
    "avg_amount_30d",
    "amount_over_user_avg_log1p",
    "is_amount_5x_user_avg",
    RULE_SCORE,
    "unique_devices_30d",
)
TEXT_INPUTS = ("channel", "payment_method", "country", "merchant_category")
MODEL_INPUTS = NUMERIC_INPUTS + TEXT_INPUTS


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
