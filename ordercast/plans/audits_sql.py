"""DuckDB reference queries for ``plans.audits``, with exact versions of its approximate jobs."""

_VALID_DATE_CONDITION = "::DATE BETWEEN '2016-05-01' AND loaded_at::DATE"
_VALIDATION_RULES = {
    "user_profiles": {
        "user_id": ">= 0",
        "age": "BETWEEN 1 AND 120",
        "sex": "BETWEEN 0 AND 2",
        "user_lv_cd": "BETWEEN 1 AND 5",
    },
    "user_orders": {
        "user_id": ">= 0",
        "sku_id": ">= 0",
        "o_id": ">= 0",
        "o_date": _VALID_DATE_CONDITION,
        "o_area": ">= 0",
        "o_sku_num": ">= 1",
    },
    "user_actions": {
        "user_id": ">= 0",
        "sku_id": ">= 0",
        "a_date": _VALID_DATE_CONDITION,
        "a_num": ">= 1",
        "a_type": "BETWEEN 1 AND 2",
    },
    "user_comments": {
        "user_id": ">= 0",
        "comment_create_tm": _VALID_DATE_CONDITION,
        "o_id": ">= 0",
        "score_level": "BETWEEN -1 AND 3",
    },
}

SOURCE_QUALITY_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count(DISTINCT ({", ".join(columns)})) AS n_repeats,
           count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct,
           count(*) FILTER (NOT ({column} {is_valid})) AS n_invalid
    FROM {table}
    """
    for table, columns in _VALIDATION_RULES.items()
    for column, is_valid in columns.items()
)

ORPHAN_REFERENCE_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{link}' AS link, count(*) AS n_rows, count(*) - count(c.{column}) AS n_null,
           count(c.{column}) FILTER (p.{column} IS NULL) AS n_orphan_rows,
           count(DISTINCT c.{column}) FILTER (p.{column} IS NULL) AS n_orphan_keys
    FROM {child} c LEFT JOIN (SELECT DISTINCT {column} FROM {parent}) p ON c.{column} = p.{column}
    """
    for link, child, column, parent in (
        ("action_user", "user_actions", "user_id", "user_profiles"),
        ("order_user", "user_orders", "user_id", "user_profiles"),
        ("comment_user", "user_comments", "user_id", "user_profiles"),
        ("action_sku", "user_actions", "sku_id", "sku_catalog"),
        ("order_sku", "user_orders", "sku_id", "sku_catalog"),
        ("comment_order", "user_comments", "o_id", "user_orders"),
    )
)

EXACT_ACTIVE_USERS_BY_WINDOW = """
SELECT cutoff_date, window_days, count(DISTINCT user_id) AS n_users
FROM (
    SELECT cutoff::DATE AS cutoff_date, unnest([1, 3, 7, 15, 30, 60, 90]) AS window_days
    FROM generate_series(DATE '2016-07-01', DATE '2017-05-01', INTERVAL 1 DAY) AS days(cutoff)
) LEFT JOIN (SELECT DISTINCT user_id, a_date FROM user_actions WHERE a_type IN (1, 2))
  ON a_date BETWEEN cutoff_date - window_days AND cutoff_date
GROUP BY ALL
"""

HEAVY_USERS = """
SELECT user_id, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS row_share
FROM user_actions WHERE user_id IS NOT NULL GROUP BY user_id QUALIFY row_share >= 0.0015
"""
