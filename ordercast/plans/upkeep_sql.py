"""DuckDB SQL equivalents of ``plans.upkeep``, each a full recompute from the source tables."""

from ordercast.plans import exports_sql


def unpivot_features_sql(features_sql: str) -> str:
    """Build SQL that unpivots a feature table to one row per user and feature, including nulls."""
    return f"""(
    FROM (SELECT COLUMNS(*)::BIGINT FROM ({features_sql}))
    UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS(* EXCLUDE user_id)))
    )"""


FEATURE_STORE_REUSE = """
SELECT feature, start_date, end_date, user_id, coalesce(sum(amount), 0)::BIGINT AS feature_value,
       reused
FROM (
    SELECT 'browse_sum' AS feature, user_id, a_date AS fact_date, a_num AS amount
    FROM user_actions WHERE a_type = 1
    UNION ALL SELECT 'order_quantity', user_id, o_date, o_sku_num FROM user_orders
    UNION ALL SELECT 'comment_count', user_id, comment_create_tm::DATE, 1 FROM user_comments
) JOIN (
    VALUES (DATE '2017-02-01', DATE '2017-03-01', true),
           (DATE '2017-02-01', DATE '2017-04-01', false),
           (DATE '2017-03-01', DATE '2017-04-01', false)
) AS requests(start_date, end_date, reused) ON fact_date >= start_date AND fact_date < end_date
WHERE user_id IS NOT NULL GROUP BY ALL
"""

DAILY_ACTION_ROLLUP_UPSERT = """
SELECT user_id, a_date, a_type, sum(a_num)::BIGINT AS a_num_sum, count(*) AS n_rows,
       max(loaded_at) AS last_loaded_at
FROM user_actions GROUP BY ALL
"""

FEATURE_TABLE_ROLL_FORWARD = f"""
SELECT user_id, feature, o.amount AS old_value, n.amount AS new_value
FROM {unpivot_features_sql(exports_sql.TRAINING_FEATURES)} o
JOIN {unpivot_features_sql(exports_sql.SCORING_FEATURE_EXPORT)} n USING (user_id, feature)
WHERE o.amount IS DISTINCT FROM n.amount
"""

LATE_ORDER_LABEL_CORRECTIONS = """
SELECT user_id, min(o_date) FILTER (loaded_at < '2017-05-03') AS published_date,
       min(o_date) AS earliest_date, (earliest_date IS NOT NULL)::INT AS bought,
       CASE WHEN published_date IS NULL AND earliest_date IS NOT NULL THEN 'new_buyer'
            WHEN earliest_date < published_date THEN 'earlier_date'
            ELSE 'none' END AS correction
FROM (SELECT DISTINCT user_id FROM user_profiles)
LEFT JOIN (FROM user_orders WHERE o_date BETWEEN '2017-04-01' AND '2017-05-01') USING (user_id)
GROUP BY user_id
"""
