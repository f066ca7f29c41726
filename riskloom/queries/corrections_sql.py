"""DuckDB reference SQL for the `corrections` queries."""

from riskloom.queries.evaluation_sql import LOGGED_SCORES, ranking_metrics_sql
from riskloom.queries.features_sql import add_features_sql
from riskloom.queries.intake_sql import clean_payments_sql
from riskloom.queries.scoring_sql import scored

LATEST_LABEL_UPDATES = """
    SELECT * FROM label_updates
    WHERE transaction_id IS NOT NULL AND is_fraud IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY decided_at DESC NULLS LAST, update_id DESC) = 1"""

MERGE_PAYMENT_UPDATES = """
    WITH winners AS (
        SELECT * FROM (SELECT DISTINCT * FROM payment_updates)
        QUALIFY transaction_id IS NULL OR seq = max(seq) OVER (PARTITION BY transaction_id)
    )
    SELECT *, 'kept' AS origin FROM payments ANTI JOIN winners USING (transaction_id)
    UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN payments USING (transaction_id)
    UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN payments USING (transaction_id)"""

MERGE_LABEL_UPDATES = f"""
    SELECT p.seq, p.transaction_id, p.is_fraud AS previous_label, coalesce(v.is_fraud, p.is_fraud) AS is_fraud,
           if(v.update_id IS NULL, p.fraud_type, v.fraud_type) AS fraud_type, v.update_id, v.decided_at
    FROM payments p LEFT JOIN ({LATEST_LABEL_UPDATES}) v USING (transaction_id)"""


def _max_scores_sql(source: str) -> str:
    features_query = add_features_sql(
        clean_payments_sql(f"SELECT *, transaction_id AS raw_id FROM ({source})"),
        ties="origin != 'kept', seq",
    )
    return f"SELECT raw_id, max(model_score) AS score FROM ({scored(features_query)}) WHERE raw_id IS NOT NULL GROUP BY raw_id"


RESCORE_AFTER_UPDATES = f"""
    SELECT raw_id AS transaction_id, if(n.score >= 0.85, 'raised', 'withdrawn') AS alert_change,
           o.score AS old_score, n.score AS new_score
    FROM ({_max_scores_sql("SELECT *, 'kept' AS origin FROM payments")}) o
    FULL JOIN ({_max_scores_sql(MERGE_PAYMENT_UPDATES)}) n USING (raw_id)
    WHERE coalesce(o.score >= 0.85, false) != coalesce(n.score >= 0.85, false)"""

_CURRENT_LABELS = f"""
    SELECT s.seq, s.model_score, if(m.update_id IS NULL, s.is_fraud, m.is_fraud) AS is_fraud
    FROM ({LOGGED_SCORES}) s LEFT JOIN ({MERGE_LABEL_UPDATES}) m USING (seq)"""

METRICS_AFTER_LABEL_UPDATES = " UNION ALL ".join(
    f"SELECT '{label_set}' AS label_set, tn, fp, fn, tp, alert_precision, alert_recall, roc_auc FROM ({ranking_metrics_sql(source)})"
    for label_set, source in {
        "logged": LOGGED_SCORES,
        "current": _CURRENT_LABELS,
    }.items()
)
