"""Point-in-time trailing window aggregates, as of each payment's arrival.

A payment's windows include only itself and payments that arrived before it, and arrival order can differ from
event-time order. Each user's arrivals are therefore split into sorted runs, with a new run wherever event time
decreases. Within a run, a regular trailing window is correct. The first run simply extends the stored history,
so in-order arrivals cost one row each.

The runs preceding a later run are decomposed into aligned blocks, one per set bit of its index, as in a Fenwick
tree. A payment queries each of those blocks and sums the partial results, so r runs cost log r rows per payment.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from riskloom.functions.times import DAY, HOUR, date_of
from riskloom.operators.joins import lookup_join
from riskloom.operators.ordering import add_cumulative_sums
from riskloom.operators.reshape import stack
from riskloom.operators.windows import (
    LOOKBACK,
    add_history_features,
    window_value_count,
    window_sum,
)
from riskloom.sources.workspace import pin, stage

WINDOW_INPUT_COLUMNS = ("seq", "user_id", "event_time", "amount")

# Reserved levels at which arrivals query the payments of earlier batches and their own run, respectively.
_HISTORY_LEVEL, _OWN_RUN_LEVEL = -1, -2
_WINDOW_AGGREGATES = {
    "in_1h": window_value_count("offered", HOUR),
    "in_24h": window_value_count("offered", DAY),
    "in_30d": window_value_count("offered", LOOKBACK),
    "sum_30d": window_sum("offered", LOOKBACK),
}


def compute_arrival_windows(arrivals: DataFrame, history: DataFrame) -> DataFrame:
    """Compute `seen_1h`, `seen_24h` and `seen_avg_amount_30d` per cleaned arrival; all are 0 if `user_id` is null.

    A payment's windows draw on all of its user's `history`, plus the arrivals with a `seq` up to its own.
    `history` must also have an `event_date` column.
    """
    input_df = pin(arrivals.select(*WINDOW_INPUT_COLUMNS))
    known_user_df = input_df.filter("user_id IS NOT NULL")
    entries_df = stage(
        stack(
            build_arrival_entries(known_user_df),
            _build_history_entries(history, known_user_df),
        )
    )
    windowed_df = add_history_features(
        entries_df,
        _WINDOW_AGGREGATES,
        keys=["user_id", "level", "block"],
        ties=["is_looking", "seq"],
    )
    totals_df = (
        windowed_df.filter("is_looking")
        .groupBy(*WINDOW_INPUT_COLUMNS)
        .agg(
            expr("sum(in_1h) AS seen_1h"),
            expr("sum(in_24h) AS seen_24h"),
            expr("sum(sum_30d) / sum(in_30d) AS seen_avg_amount_30d"),
        )
    )
    return stack(totals_df, input_df.filter("user_id IS NULL")).fillna(
        0, ["seen_1h", "seen_24h", "seen_avg_amount_30d"]
    )


def build_arrival_entries(arrivals: DataFrame) -> DataFrame:
    """Explode arrivals into one window entry per level.

    At levels 0 and above, the runs in the first half of a block contribute their amounts (`offered`) and the
    runs in the second half query them (`is_looking`).
    """
    numbered_df = stage(add_cumulative_sums(arrivals, ["seq"], by=["user_id"]))
    lagged_df = numbered_df.selectExpr(
        "user_id", "place + 1 AS place", "event_time AS previous_time"
    )
    run_flags_df = numbered_df.join(lagged_df, ["user_id", "place"], "left").selectExpr(
        *WINDOW_INPUT_COLUMNS, "if(event_time < previous_time, 1, 0) AS run"
    )
    runs_df = add_cumulative_sums(stage(run_flags_df), ["seq"], ["run"], by=["user_id"])
    levels_sql = f"sequence({_OWN_RUN_LEVEL}, if(run_in_all > 1, length(bin(run_in_all - 1)), 0) - 1)"
    exploded_df = runs_df.selectExpr(
        "*",
        f"explode(if(run_so_far = 0, array({_HISTORY_LEVEL}), {levels_sql})) AS level",
    )
    return exploded_df.selectExpr(
        *WINDOW_INPUT_COLUMNS,
        "level",
        f"CASE level WHEN {_HISTORY_LEVEL} THEN 0 WHEN {_OWN_RUN_LEVEL} THEN run_so_far"
        " ELSE shiftright(run_so_far - 1, level + 1) END AS block",
        "if(level < 0, true, getbit(run_so_far - 1, level) = 1) AS is_looking",
        f"if(run_so_far = 0 OR level = {_OWN_RUN_LEVEL} OR NOT is_looking, amount, NULL) AS offered",
    )


def _build_history_entries(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Build window entries for the historical payments within the lookback range of their user's arrivals."""
    start = F.min("event_time") - lit(LOOKBACK)
    end = F.max("event_time")
    bounds_df = pin(
        arrivals.groupBy("user_id").agg(
            start.alias("reach_from"), end.alias("reach_to")
        )
    )
    # A single lower bound across all users lets the scan prune older files.
    recent_df = history.filter(
        col("event_date") >= bounds_df.agg(date_of(F.min("reach_from"))).scalar()
    )
    in_range_df = lookup_join(recent_df, bounds_df, ["user_id"], "inner").filter(
        "event_time BETWEEN reach_from AND reach_to"
    )
    return in_range_df.selectExpr(
        *WINDOW_INPUT_COLUMNS,
        f"{_HISTORY_LEVEL} AS level",
        "0L AS block",
        "false AS is_looking",
        "amount AS offered",
    )
