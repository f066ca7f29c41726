"""DuckDB SQL equivalents of the `scoring` queries. A recursive CTE traverses the stored trees node by node."""

from riskloom.operators.habits import SENSOR_COLUMNS
from riskloom.queries.evaluation_sql import ranking_metrics_sql
from riskloom.queries.features_sql import PAYMENTS_WITH_FEATURES, add_features_sql
from riskloom.queries.intake_sql import clean_payments_sql, finite_or_zero_sql, typed
from riskloom.queries.scoring import SCORED_TABLE_VIEW
from riskloom.schema import (
    DERIVED_COLUMNS,
    MODEL_INPUTS,
    NUMERIC_INPUTS,
    PAYMENT_COLUMNS,
    TEXT_INPUTS,
)

_NUMBER_CASES = " ".join(
    f"WHEN '{name}' THEN {finite_or_zero_sql(name)} < n.threshold"
    for name in NUMERIC_INPUTS
)
_TEXT_CASES = " ".join(
    f"WHEN '{name}' THEN {name} = n.category" for name in TEXT_INPUTS
)
_ALL_COLUMNS = [*PAYMENT_COLUMNS, *DERIVED_COLUMNS]


def _tree_traversal_ctes(source: str) -> str:
    """Build the CTEs for each row's decision path in each tree (`steps`), its `leaves`, and the `scored` rows."""
    return f"""
        WITH RECURSIVE inputs AS MATERIALIZED (SELECT *, row_number() OVER () AS row_key FROM ({source})),
        tree_nodes AS MATERIALIZED (
            SELECT tree_id, unnest(range(len(nodes))) AS node, unnest(nodes, recursive := true) FROM model_trees
        ), steps AS (
            SELECT row_key, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS node, NULL::INT AS parent
            FROM inputs
            UNION ALL
            SELECT row_key, tree_id,
                   if(CASE n.feature {_NUMBER_CASES} {_TEXT_CASES} END, n.yes_child, n.no_child), node::INT
            FROM steps JOIN tree_nodes n USING (tree_id, node) JOIN inputs USING (row_key)
            WHERE n.feature IS NOT NULL
        ), leaves AS (
            SELECT row_key, tree_id, leaf_value FROM steps JOIN tree_nodes USING (tree_id, node) WHERE feature IS NULL
        ), scored AS (
            SELECT inputs.*, 1 / (1 + exp(-coalesce(margin, 0))) AS model_score,
                   (model_score >= 0.85)::INT AS selected_flag
            FROM inputs
            LEFT JOIN (SELECT row_key, fsum(leaf_value) AS margin FROM leaves GROUP BY row_key) USING (row_key)
        )"""


def scored(source: str) -> str:
    return f"{_tree_traversal_ctes(source)} SELECT * EXCLUDE (row_key) FROM scored"


SCORED_PAYMENTS = (
    f"SELECT {', '.join(_ALL_COLUMNS)} FROM ({scored(PAYMENTS_WITH_FEATURES)})"
)

SCORED_TABLE = f"""
    SELECT {", ".join(SCORED_TABLE_VIEW)} FROM (SELECT *, event_time::DATE AS event_date FROM ({SCORED_PAYMENTS}))"""

STORED_MODEL_SCORES = f"SELECT seq, model_score, selected_flag FROM ({SCORED_PAYMENTS})"

SCORE_AND_ALERT_JOB = f"SELECT * FROM ({SCORED_PAYMENTS}) WHERE selected_flag = 1"

TOP_ALERTS = f"""
    SELECT row_number() OVER (ORDER BY model_score DESC, seq)::INT AS alert_rank,
           seq, transaction_id, user_id, amount, merchant_category, model_score, fraud_risk_score_weighted
    FROM ({SCORE_AND_ALERT_JOB})
    QUALIFY alert_rank <= 5"""

ALERT_SUMMARY = f"""
    SELECT count(*) AS alerts, avg(is_fraud) FILTER (is_fraud IN (0, 1)) AS alert_fraud_rate
    FROM ({SCORE_AND_ALERT_JOB})"""

BACKFILL_SCORES_JOB = (
    f"{SCORED_TABLE} WHERE event_date BETWEEN DATE '2023-12-01' AND DATE '2023-12-31'"
)


def quality(columns: list[str]) -> str:
    """Build the data quality aggregate expressions for cleaned payments with the given columns."""
    return f"""
        count(*) AS total_records, {" + ".join(f"count(*) - count({name})" for name in columns)} AS missing_values,
        {" + ".join(f"(count({name}) < count(*))::BIGINT" for name in columns)} AS missing_columns,
        count(*) - count(DISTINCT transaction_id) AS duplicate_transactions,
        count(DISTINCT user_id) AS unique_users, count(DISTINCT device_id) AS unique_devices,
        avg(is_fraud) FILTER (is_fraud IN (0, 1)) AS fraud_rate"""


SCORING_RUN_REPORT = f"""
    WITH run AS MATERIALIZED ({SCORED_PAYMENTS})
    SELECT q.* EXCLUDE (alerts), pr_auc, roc_auc, precision_at_1pct, top_k_threshold, tn, fp, fn, tp, q.alerts,
           alert_precision AS alert_fraud_rate
    FROM (SELECT {quality(_ALL_COLUMNS)}, count(*) FILTER (selected_flag = 1) AS alerts FROM run) q
    POSITIONAL JOIN ({ranking_metrics_sql("FROM run")}) m"""

ALERT_EXPLANATIONS = f"""
    {_tree_traversal_ctes(PAYMENTS_WITH_FEATURES)},
    means AS (
        SELECT tree_id, node, avg(leaf_value) AS mean FROM steps JOIN leaves USING (row_key, tree_id) GROUP BY ALL
    ), credits AS (
        SELECT s.row_key, n.feature, fsum(child.mean - own.mean) AS contribution
        FROM steps s
        JOIN means child ON (child.tree_id, child.node) = (s.tree_id, s.node)
        JOIN means own ON (own.tree_id, own.node) = (s.tree_id, s.parent)
        JOIN tree_nodes n ON n.tree_id = s.tree_id AND n.node = s.parent
        GROUP BY ALL
    )
    SELECT seq, feature, coalesce(contribution, 0) AS contribution,
           (SELECT fsum(mean) FROM means WHERE node = 0) AS base_margin
    FROM (SELECT seq, row_key, unnest({list(MODEL_INPUTS)}) AS feature FROM scored WHERE selected_flag = 1)
    LEFT JOIN credits USING (row_key, feature)"""

_DAY_FIRST_TIMES = r"""
    SELECT seq, if(regexp_full_match(event_time, ' *\d\d/\d\d/\d{4}( ([01]\d|2[0-3])(:[0-5]\d){1,2})? *'),
                   try_strptime(trim(event_time), ['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S']), NULL)
               AS declared
    FROM payments_text"""

_WITH_DECLARED_TIMES = f"""
    SELECT * REPLACE (coalesce(event_time, declared) AS event_time),
           CASE WHEN event_time NOTNULL THEN 'standard' WHEN declared NOTNULL THEN 'declared'
                ELSE 'filled' END AS origin
    FROM ({typed("FROM payments_text")}) JOIN ({_DAY_FIRST_TIMES}) USING (seq)"""

SCORE_WITH_TIME_FORMATS_JOB = f"""
    SELECT seq, event_time, origin AS time_source, tx_count_1d, velocity_1h, velocity_24h, fraud_risk_score_weighted,
           model_score, selected_flag
    FROM ({scored(add_features_sql(clean_payments_sql(_WITH_DECLARED_TIMES)))})"""


def _impute_sql(name: str) -> str:
    finite_value = f"if(isfinite({name}), {name}, NULL)"
    user_median = f"if(user_id IS NULL, NULL, quantile_disc({finite_value}, 0.5) OVER (PARTITION BY user_id))"
    return f"coalesce({finite_value}, {user_median}, quantile_disc({finite_value}, 0.5) OVER (), 0) AS {name}"


_IMPUTED_PAYMENTS = f"""
    SELECT * REPLACE ({", ".join(map(_impute_sql, SENSOR_COLUMNS))}),
           {" + ".join(f"if(isfinite(payments.{name}), 0, 1)" for name in SENSOR_COLUMNS)} AS imputed
    FROM payments"""

IMPUTE_AND_RESCORE_JOB = f"""
    SELECT seq, {", ".join(SENSOR_COLUMNS)}, imputed, fraud_risk_score_weighted, filled.model_score,
           plain.model_score AS zero_fill_score,
           ['withdrawn', 'none', 'raised'][2 + filled.selected_flag - plain.selected_flag] AS alert_change
    FROM ({scored(add_features_sql(clean_payments_sql(_IMPUTED_PAYMENTS)))}) AS filled JOIN ({STORED_MODEL_SCORES}) AS plain USING (seq)"""
