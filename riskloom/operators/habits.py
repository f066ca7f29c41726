"""Features based on user history: speed z-scores, point-in-time fraud counts and median imputation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    lag,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from riskloom.functions.values import (
    finite_or_default,
    indicator,
    is_finite,
    is_labelled,
)
from riskloom.operators.joins import lookup_join
from riskloom.operators.ordering import add_cumulative_sums
from riskloom.operators.reshape import unpivot_numeric, stack
from riskloom.operators.windows import add_history_features, prior_sum
from riskloom.sources.workspace import stage

SENSOR_COLUMNS = ("typing_speed", "nav_speed", "geo_distance_km")

_SPEED_COLUMNS = {"typing": "typing_speed", "nav": "nav_speed"}


def compute_speed_zscores(payments: DataFrame) -> DataFrame:
    """Compute the user's prior count and mean, and the z-score, for both speeds of each timestamped payment.

    Only finite values with strictly earlier timestamps are used. The z-score is null unless they vary. Values are
    shifted by the user's first value for numerical stability, so a constant history has exactly zero variance.
    """
    first_value_aggs = [
        F.min(when(is_finite(speed_col), struct("event_time", speed_col)))[
            speed_col
        ].alias(f"{prefix}_first")
        for prefix, speed_col in _SPEED_COLUMNS.items()
    ]
    speeds = payments.select("seq", "user_id", "event_time", *_SPEED_COLUMNS.values())
    with_first_values = lookup_join(
        speeds,
        stage(
            speeds.filter("user_id IS NOT NULL")
            .groupBy("user_id")
            .agg(*first_value_aggs)
        ),
        ["user_id"],
    )
    terms, output_cols = {}, []
    for prefix, speed_col in _SPEED_COLUMNS.items():
        offset = finite_or_default(speed_col) - col(f"{prefix}_first")
        terms |= {
            f"{prefix}_count": indicator(offset.isNotNull()),
            f"{prefix}_sum": offset,
            f"{prefix}_squares": offset**2,
        }
        count, total, sum_squares = (
            col(f"{prefix}_{term}") for term in ("count", "sum", "squares")
        )
        mean_offset = try_divide(total, count)
        stddev = sqrt(try_divide(sum_squares - total * mean_offset, count - 1))
        output_cols += [
            count,
            (col(f"{prefix}_first") + mean_offset).alias(f"{prefix}_mean"),
            try_divide(offset - mean_offset, stddev).alias(f"{prefix}_z"),
        ]
    with_prior_sums = add_history_features(
        stage(with_first_values.withColumns(terms)),
        {term: prior_sum(term) for term in terms},
    )
    return with_prior_sums.select("seq", *output_cols)


def count_known_fraud(payments: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Count the user's and the device's payments known to be fraud just before each timestamped payment.

    A verdict that changes a transaction's label emits a +1 or -1 event for each of that transaction's payments,
    effective at the later of the payment and verdict times. The counts are cumulative sums of these events, which
    prevents label leakage from later verdicts.
    """
    valid_verdicts = verdicts.dropna(subset=["transaction_id", "decided_at"]).filter(
        is_labelled()
    )
    labels = valid_verdicts.groupBy("transaction_id", "decided_at").agg(
        F.max(struct("update_id", "is_fraud"))["is_fraud"].alias("label")
    )
    previous_label = lag("label", default=0).over(
        Window.partitionBy("transaction_id").orderBy("decided_at")
    )
    label_changes = labels.select(
        "transaction_id", "decided_at", (col("label") - previous_label).alias("change")
    )
    payment_events = payments.select(
        "seq", "transaction_id", "event_time", "user_id", "device_id"
    )
    label_events = lookup_join(
        payment_events,
        stage(label_changes.filter("change != 0")),
        ["transaction_id"],
        "inner",
    ).selectExpr(
        "greatest(event_time, decided_at) AS event_time",
        "user_id",
        "device_id",
        "change",
    )
    entity_events = stack(payment_events, label_events).selectExpr(
        "seq",
        "event_time",
        "change",
        "posexplode(array(user_id, device_id)) AS (kind, entity)",
    )
    with_counts = add_history_features(
        stage(entity_events), {"known": prior_sum("change")}, keys=["kind", "entity"]
    )
    return (
        with_counts.filter("change IS NULL")
        .groupBy("seq")
        .agg(
            expr("sum(if(kind = 0, known, 0)) AS user_known_frauds"),
            expr("sum(if(kind = 1, known, 0)) AS device_known_frauds"),
        )
    )


def impute_user_medians(
    payments: DataFrame, columns: Sequence[str] = SENSOR_COLUMNS
) -> DataFrame:
    """Add `<column>_filled` for each column, and `imputed`, the row's number of null or non-finite values.

    These are imputed with the exact lower median of the user's finite values, falling back to the global median, then 0.
    """
    # The null `user_id` group collects all values, giving the global median.
    values = unpivot_numeric(payments, columns, ["user_id"]).withColumn(
        "user_id", explode(array_distinct(array("user_id", lit(None))))
    )
    by = ["user_id", "column_name"]
    cumulative_counts = add_cumulative_sums(
        stage(values.groupBy(*by, "value").agg(F.count("*").alias("n"))),
        ["value"],
        ["n"],
        by,
    )
    median_aggs = [
        F.min(when(col("column_name") == name, col("value"))).alias(f"{name}_filled")
        for name in columns
    ]
    medians = stage(
        cumulative_counts.filter("2 * n_so_far >= n_in_all")
        .groupBy("user_id")
        .agg(*median_aggs)
    )
    global_medians = medians.filter("user_id IS NULL").first()
    filled_cols = {
        filled_name: coalesce(
            finite_or_default(name),
            col(filled_name),
            lit(global_medians and global_medians[filled_name]),
            lit(0.0),
        )
        for name, filled_name in zip(columns, medians.columns[1:])
    }
    imputed_count = sum(indicator(finite_or_default(name).isNull()) for name in columns)
    return lookup_join(payments, medians, ["user_id"]).withColumns(
        {**filled_cols, "imputed": imputed_count}
    )
