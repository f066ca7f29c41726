"""DuckDB reference SQL for the `evaluation` queries."""

from riskloom.queries.intake_sql import finite_or_zero_sql
from riskloom.schema import TEXT_INPUTS

LOGGED_SCORES = "SELECT DISTINCT * FROM score_log WHERE isfinite(model_score)"
LABELLED_SCORES = f"{LOGGED_SCORES} AND is_fraud IN (0, 1)"

AMOUNT_SUM = f"fsum({finite_or_zero_sql('amount')})"
LABEL_BREAKDOWN = """
    count(*) FILTER (is_fraud IN (0, 1)) AS labelled, count(*) FILTER (is_fraud = 1) AS frauds,
    avg(is_fraud) FILTER (is_fraud IN (0, 1)) AS fraud_rate"""
CONFUSION_COUNTS = """
    count(*) FILTER (model_score < 0.85 AND is_fraud = 0) AS tn,
    count(*) FILTER (model_score >= 0.85 AND is_fraud = 0) AS fp,
    count(*) FILTER (model_score < 0.85 AND is_fraud = 1) AS fn,
    count(*) FILTER (model_score >= 0.85 AND is_fraud = 1) AS tp"""
PRECISION_RECALL = "tp / nullif(tp + fp, 0) AS alert_precision, tp / nullif(tp + fn, 0) AS alert_recall"


def ranking_metrics_sql(source: str, group_by: str = "") -> str:
    """Build SQL for per-group counts, confusion matrix, AUCs and top-1% metrics of the labelled scores in `source`.

    ROC AUC is derived from the rank sum of the fraud rows; PR AUC is their mean trapezoidal precision.
    """
    partition_clause = f"PARTITION BY {group_by}" if group_by else ""
    return f"""
        SELECT {group_by and group_by + ","} count(*) AS row_count, count(*) FILTER (is_fraud = 1) AS frauds, {CONFUSION_COUNTS},
               tp + fp AS alerts, {PRECISION_RECALL},
               (sum(mid_rank * is_fraud) - frauds * (frauds + 1) / 2) / nullif(frauds * (row_count - frauds), 0)
                   AS roc_auc,
               if(frauds < row_count, avg((precision_here + precision_above) / 2) FILTER (is_fraud = 1), NULL)
                   AS pr_auc,
               avg(is_fraud) FILTER (in_top) AS precision_at_1pct, min(model_score) FILTER (in_top) AS top_k_threshold
        FROM (
            SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
                   avg(is_fraud) OVER falling AS precision_here,
                   coalesce(avg(is_fraud) OVER (falling RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), 1) AS precision_above,
                   row_number() OVER ranked <= greatest(1, count(*) OVER ({partition_clause}) // 100) AS in_top
            FROM ({source})
            WHERE is_fraud IN (0, 1)
            WINDOW rising AS ({partition_clause} ORDER BY model_score),
                   falling AS ({partition_clause} ORDER BY model_score DESC),
                   ranked AS ({partition_clause} ORDER BY model_score DESC, seq)
        ) {group_by and "GROUP BY " + group_by}"""


def unpivot_segments_sql(source: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{column}' AS dimension, {column} AS segment, * FROM ({source})"
        for column in TEXT_INPUTS
    )


_SCORED_PAYMENTS = f"SELECT p.*, s.model_score FROM payments p LEFT JOIN ({LOGGED_SCORES}) s USING (seq)"
_RANKED_SCORES = f"""
    SELECT *, row_number() OVER (ORDER BY model_score DESC, seq) AS place, count(*) OVER () AS n FROM ({LABELLED_SCORES})"""
_CURVE_POINTS = f"""
    SELECT DISTINCT dense_rank() OVER falling AS point_no, model_score AS threshold,
           count(*) FILTER (is_fraud = 1) OVER falling AS tp, count(*) FILTER (is_fraud = 0) OVER falling AS fp,
           nullif(count(*) FILTER (is_fraud = 1) OVER (), 0) AS frauds,
           nullif(count(*) FILTER (is_fraud = 0) OVER (), 0) AS others
    FROM ({LABELLED_SCORES})
    WINDOW falling AS (ORDER BY model_score DESC)"""

EXPORT_LOGGED_ALERTS = (
    f"SELECT *, 1 AS selected_flag FROM ({_SCORED_PAYMENTS}) WHERE model_score >= 0.85"
)

ALERT_CASES = f"""
    WITH gaps AS (
        SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 1 HOUR
            AS opens
        FROM ({EXPORT_LOGGED_ALERTS})
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    )
    SELECT user_id, min(event_time) AS case_start, max(event_time) AS case_end, count(*) AS alerts,
           max(model_score) AS top_score, {AMOUNT_SUM} AS amount_sum
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS case_no FROM gaps)
    GROUP BY user_id, case_no"""

RISK_TIERS = f"""
    SELECT CASE WHEN model_score IS NULL THEN 'unscored' WHEN model_score >= 0.85 THEN 'high'
                WHEN model_score >= 0.5 THEN 'medium' ELSE 'low' END AS tier,
           count(*) AS row_count, {AMOUNT_SUM} AS amount_sum, {LABEL_BREAKDOWN}
    FROM ({_SCORED_PAYMENTS})
    GROUP BY tier"""

TOP_PERCENT = f"""
    SELECT seq, row_number() OVER (ORDER BY model_score DESC, seq) AS score_rank, model_score, is_fraud
    FROM ({LOGGED_SCORES})
    QUALIFY score_rank <= greatest(1, count(*) OVER () // 100)"""

DAILY_REVIEW_QUEUE = f"""
    SELECT score_date, queue_rank, seq, model_score, transaction_id, user_id, amount, merchant_category
    FROM (
        SELECT scored_at::DATE AS score_date, seq, model_score,
               row_number() OVER (PARTITION BY scored_at::DATE ORDER BY model_score DESC, seq) AS queue_rank
        FROM ({LOGGED_SCORES})
        QUALIFY queue_rank <= greatest(1, count(*) OVER (PARTITION BY scored_at::DATE) // 100)
    ) LEFT JOIN payments USING (seq)"""

PRECISION_AT_K = f"""
    SELECT per_mille, k, count(*) FILTER (is_fraud = 1 AND place <= k) AS frauds, frauds / k AS precision_at_k,
           frauds / nullif(count(*) FILTER (is_fraud = 1), 0) AS recall_at_k,
           min(model_score) FILTER (place <= k) AS top_k_threshold
    FROM (SELECT *, greatest(1, n * per_mille // 1000) AS k
          FROM (SELECT *, unnest([1, 5, 10, 50, 100]) AS per_mille FROM ({_RANKED_SCORES})))
    GROUP BY per_mille, k"""

PR_CURVE = f"""
    SELECT point_no, threshold, tp, fp, tp / (tp + fp) AS alert_precision, tp / frauds AS alert_recall,
           fp / others AS false_positive_rate
    FROM ({_CURVE_POINTS})
    UNION ALL SELECT 0, NULL, 0, 0, 1, 0, 0"""

RANKING_AREAS = f"SELECT row_count, frauds, roc_auc, pr_auc FROM ({ranking_metrics_sql(LOGGED_SCORES)})"

CONFUSION_AT_THRESHOLD = f"""
    SELECT count(*) FILTER (model_score >= 0.85) AS alerts, {CONFUSION_COUNTS}, {PRECISION_RECALL} FROM ({LOGGED_SCORES})"""

_THRESHOLD_SWEEP_COUNTS = f"""
    WITH labelled AS ({LABELLED_SCORES})
    SELECT threshold_pct::INT AS threshold_pct,
           (SELECT count(*) FROM labelled WHERE model_score < threshold_pct / 100 AND is_fraud = 0) AS tn,
           (SELECT count(*) FROM labelled WHERE model_score >= threshold_pct / 100 AND is_fraud = 0) AS fp,
           (SELECT count(*) FROM labelled WHERE model_score < threshold_pct / 100 AND is_fraud = 1) AS fn,
           (SELECT count(*) FROM labelled WHERE model_score >= threshold_pct / 100 AND is_fraud = 1) AS tp
    FROM range(101) AS steps(threshold_pct)"""
THRESHOLD_SWEEP = f"SELECT *, {PRECISION_RECALL} FROM ({_THRESHOLD_SWEEP_COUNTS})"

THRESHOLD_FOR_PRECISION = f"""
    SELECT target_pct, threshold, tp + fp AS alerts, tp, tp / (tp + fp) AS alert_precision, tp / frauds AS alert_recall
    FROM (SELECT unnest([50, 80, 90, 95]) AS target_pct) LEFT JOIN ({_CURVE_POINTS}) ON 100 * tp >= target_pct * (tp + fp)
    QUALIFY row_number() OVER (PARTITION BY target_pct ORDER BY threshold) = 1"""

THRESHOLD_FOR_SAVINGS = f"""
    WITH points AS (
        SELECT DISTINCT model_score AS threshold, count(*) OVER falling AS alerts,
               count(*) FILTER (s.is_fraud = 1) OVER falling AS tp,
               sum(greatest({finite_or_zero_sql("amount")} * s.is_fraud, 0)::DECIMAL(30, 2)) OVER falling AS caught
        FROM ({LABELLED_SCORES}) s JOIN payments USING (seq)
        WINDOW falling AS (ORDER BY model_score DESC)
    )
    SELECT alert_cost, (caught - alert_cost * alerts)::DOUBLE AS net_savings, threshold, alerts, tp,
           caught::DOUBLE AS caught_amount
    FROM (SELECT unnest([1, 5, 20, 100]) AS alert_cost) LEFT JOIN points ON caught > alert_cost * alerts
    QUALIFY row_number() OVER (PARTITION BY alert_cost ORDER BY net_savings DESC, threshold DESC) = 1"""

SCORE_DECILES = f"""
    SELECT *, sum(frauds) OVER (ORDER BY decile) / nullif(sum(frauds) OVER (), 0) AS captured
    FROM (
        SELECT (10 * (place - 1) // n + 1)::INT AS decile, count(*) AS row_count,
               count(*) FILTER (is_fraud = 1) AS frauds,
               min(model_score) AS min_score, avg(model_score) AS mean_score, avg(is_fraud) AS fraud_rate
        FROM ({_RANKED_SCORES})
        GROUP BY decile
    )"""

METRICS_BY_SEGMENT = f"""
    WITH matched AS (SELECT s.*, {", ".join(TEXT_INPUTS)} FROM ({LOGGED_SCORES}) s JOIN payments USING (seq))
    SELECT dimension, segment, row_count, frauds, alerts, alert_precision, alert_recall, roc_auc
    FROM ({ranking_metrics_sql(unpivot_segments_sql("FROM matched"), "dimension, segment")})"""

DAILY_MODEL_METRICS = f"""
    WITH dated AS (SELECT *, scored_at::DATE AS score_date FROM ({LOGGED_SCORES}))
    SELECT score_date, row_count, frauds, alerts, roc_auc, pr_auc, precision_at_1pct, top_k_threshold
    FROM ({ranking_metrics_sql("FROM dated", "score_date")})"""

CHAMPION_CHALLENGER = f"""
    WITH paired AS ({LABELLED_SCORES} AND isfinite(challenger_score)), sides AS (
        SELECT 'champion' AS scorer, seq, is_fraud, model_score, challenger_score AS rival FROM paired
        UNION ALL SELECT 'challenger', seq, is_fraud, challenger_score, model_score FROM paired
    ), alone AS (
        SELECT scorer, count(*) AS sole_alerts, count(*) FILTER (is_fraud = 1) AS sole_caught
        FROM sides WHERE model_score >= 0.85 AND rival < 0.85 GROUP BY scorer
    )
    SELECT scorer, coalesce(row_count, 0) AS row_count, coalesce(alerts, 0) AS alerts, coalesce(tp, 0) AS caught,
           coalesce(sole_alerts, 0) AS sole_alerts, coalesce(sole_caught, 0) AS sole_caught, roc_auc, pr_auc
    FROM (SELECT unnest(['champion', 'challenger']) AS scorer)
    LEFT JOIN ({ranking_metrics_sql("FROM sides", "scorer")}) USING (scorer) LEFT JOIN alone USING (scorer)"""

SCORE_DRIFT = f"""
    WITH binned AS (
        SELECT date_trunc('week', scored_at)::DATE AS week_start, model_score >= 0.85 AS flagged,
               date_trunc('month', scored_at) = min(date_trunc('month', scored_at)) OVER () AS in_baseline,
               {" + ".join(f"(model_score >= 0.{bin_edge})::INT" for bin_edge in range(1, 10))} AS own_bin
        FROM ({LOGGED_SCORES})
    ), tried AS (SELECT *, unnest(range(10)) AS bin FROM binned), weekly AS (
        SELECT week_start, bin, count(*) AS row_count, avg(flagged::INT) AS alert_rate,
               (count(*) FILTER (own_bin = bin) + 0.5) / (count(*) + 5) AS p
        FROM tried GROUP BY week_start, bin
    ), baseline AS (
        SELECT bin, (count(*) FILTER (own_bin = bin) + 0.5) / (count(*) + 5) AS q FROM tried WHERE in_baseline
        GROUP BY bin
    )
    SELECT week_start, max(row_count) AS row_count, max(alert_rate) AS alert_rate, sum((p - q) * ln(p / q)) AS psi
    FROM weekly JOIN baseline USING (bin)
    GROUP BY week_start"""

RECALL_BY_FRAUD_TYPE = f"""
    SELECT fraud_type, count(*) AS frauds, count(model_score) AS scored,
           count(*) FILTER (model_score >= 0.85) AS caught,
           caught / nullif(scored, 0) AS alert_recall,
           coalesce({AMOUNT_SUM} FILTER (model_score >= 0.85), 0) AS caught_amount,
           coalesce({AMOUNT_SUM} FILTER (model_score IS NULL OR model_score < 0.85), 0) AS missed_amount
    FROM ({_SCORED_PAYMENTS})
    WHERE is_fraud = 1
    GROUP BY fraud_type"""
