"""DuckDB SQL equivalents of the ``plans.monthly`` jobs."""

from collections.abc import Iterable

from ordercast.plans import features_sql

AGE_BUCKET = """
CASE WHEN age IS NULL THEN -1 WHEN age = 1 THEN 0
     ELSE least(6, greatest(1, floor((age::BIGINT + 4) / 10))) END::INT
"""


def _in_month_sql(column: str) -> str:
    return f"{column} >= '2017-02-01' AND {column} < '2017-03-01'"


def _encoded_columns_sql(prefix: str, codes: Iterable[int], template: str) -> str:
    return ", ".join(
        f"{template.format(code)} AS {prefix}_{str(code).replace('-', 'minus')}"
        for code in codes
    )


_PROFILE_FLAGS = ", ".join(
    [
        _encoded_columns_sql("age", range(-1, 7), f"if({AGE_BUCKET} = {{}}, 1, 0)"),
        _encoded_columns_sql("sex", range(3), "if(sex = {}, 1, 0)"),
        _encoded_columns_sql("user_lv_cd", range(1, 6), "if(user_lv_cd = {}, 1, 0)"),
    ]
)
_LEVEL_FLAGS = _encoded_columns_sql(
    "score_level", range(-1, 4), "if(score_level = {}, 1, 0)"
)
_FILLED_ACTIONS = _encoded_columns_sql("action", range(1, 5), "coalesce(action_{}, 0)")

USER_PROFILE_ONE_HOT = f"SELECT user_id, {_PROFILE_FLAGS} FROM user_profiles"

ACTION_TYPE_TOTALS = f"""
SELECT user_id,
       coalesce(sum(a_num) FILTER (a_type = 1), 0)::BIGINT AS action_1,
       coalesce(sum(a_num) FILTER (a_type = 2), 0)::BIGINT AS action_2,
       count(*) FILTER (a_type = 3) AS action_3, count(*) FILTER (a_type = 4) AS action_4
FROM user_actions WHERE user_id IS NOT NULL AND {_in_month_sql("a_date")} GROUP BY user_id
"""

COMMENT_ONE_HOT_ROWS = f"""
SELECT user_id, comment_create_tm, {_LEVEL_FLAGS}
FROM user_comments WHERE {_in_month_sql("comment_create_tm")}
"""

ORDER_FIRST_DAY_ROLLUP = f"""
SELECT user_id, o_date, sum(o_sku_num)::BIGINT AS o_sku_num
FROM (
    SELECT DISTINCT ON (user_id, o_sku_num) * FROM user_orders
    WHERE user_id IS NOT NULL AND o_sku_num IS NOT NULL AND {_in_month_sql("o_date")} ORDER BY o_date
) GROUP BY user_id, o_date
"""

MODAL_AREA_ALL_HISTORY = f"""
SELECT user_id, o_area, max_count FROM ({features_sql.order_features("user_id IS NOT NULL")})
"""

MERGED_FEATURE_TABLE = f"""
SELECT user_id, {_PROFILE_FLAGS}, {_FILLED_ACTIONS}, coalesce(o_area, 0) AS o_area,
       comment_create_tm, {_LEVEL_FLAGS}, o_date, coalesce(o_sku_num, 0) AS o_sku_num
FROM user_profiles
LEFT JOIN ({ACTION_TYPE_TOTALS}) USING (user_id)
LEFT JOIN ({MODAL_AREA_ALL_HISTORY}) USING (user_id)
LEFT JOIN (FROM user_comments WHERE {_in_month_sql("comment_create_tm")}) USING (user_id)
LEFT JOIN ({ORDER_FIRST_DAY_ROLLUP}) USING (user_id)
"""

MERGED_FEATURES_PER_USER = f"""
SELECT user_id, {_PROFILE_FLAGS}, {_FILLED_ACTIONS}, coalesce(o_area, 0) AS o_area,
       count(comment_create_tm) AS n_comments,
       {_encoded_columns_sql("score_level", range(-1, 4), "count(*) FILTER (score_level = {})")},
       first_o_date, coalesce(quantity, 0) AS o_sku_num
FROM (SELECT DISTINCT * FROM user_profiles)
LEFT JOIN ({ACTION_TYPE_TOTALS}) USING (user_id)
LEFT JOIN ({MODAL_AREA_ALL_HISTORY}) USING (user_id)
LEFT JOIN (FROM user_comments WHERE {_in_month_sql("comment_create_tm")}) USING (user_id)
LEFT JOIN (
    SELECT user_id, min(o_date) AS first_o_date, sum(DISTINCT o_sku_num)::BIGINT AS quantity
    FROM user_orders WHERE o_sku_num IS NOT NULL AND {_in_month_sql("o_date")} GROUP BY user_id
) USING (user_id)
GROUP BY ALL
"""

PURCHASE_LABEL_ROWS = f"""
SELECT user_id, o_date, (o_date - DATE '2017-02-01')::INT AS days,
       if(o_date IS NULL, NULL, 1) AS label
FROM user_profiles LEFT JOIN ({ORDER_FIRST_DAY_ROLLUP}) USING (user_id)
"""

ONE_HOT_VOCABULARY = f"""
SELECT prefix, code, prefix || '_' || code AS column_name,
       (row_number() OVER (PARTITION BY prefix ORDER BY code) - 1)::INT AS column_no,
       count(*) AS n_rows
FROM (
    SELECT 'age' AS prefix, {AGE_BUCKET} AS code FROM user_profiles
    UNION ALL SELECT 'sex', sex FROM user_profiles
    UNION ALL SELECT 'user_lv_cd', user_lv_cd FROM user_profiles
    UNION ALL SELECT 'action', a_type FROM user_actions
    UNION ALL SELECT 'score_level', score_level FROM user_comments
) WHERE code IS NOT NULL GROUP BY prefix, code
"""

MERGED_TABLE_FROM_VOCABULARY = f"""
WITH vocabulary AS ({ONE_HOT_VOCABULARY}),
codes AS (
    SELECT list(code ORDER BY code) FILTER (prefix = 'age') AS ages,
           list(code ORDER BY code) FILTER (prefix = 'sex') AS sexes,
           list(code ORDER BY code) FILTER (prefix = 'user_lv_cd') AS levels,
           list(code ORDER BY code) FILTER (prefix = 'action') AS types,
           list(code ORDER BY code) FILTER (prefix = 'score_level') AS ratings
    FROM vocabulary
),
acted AS (
    SELECT user_id, map(list(a_type), list(total)) AS totals
    FROM (
        SELECT user_id, a_type, sum(if(a_type IN (1, 2), a_num, 1))::BIGINT AS total
        FROM user_actions WHERE a_type IS NOT NULL AND {_in_month_sql("a_date")} GROUP BY ALL
    ) GROUP BY user_id
)
SELECT user_id, coalesce(o_area, 0) AS o_area, comment_create_tm, o_date,
       coalesce(o_sku_num, 0) AS o_sku_num,
       list_concat([if(bucket = c, 1, 0) FOR c IN ages], [if(sex = c, 1, 0) FOR c IN sexes],
                   [if(user_lv_cd = c, 1, 0) FOR c IN levels],
                   [coalesce(totals[c], 0) FOR c IN types],
                   [if(score_level = c, 1, 0) FOR c IN ratings])::BIGINT[] AS encoded
FROM (SELECT *, {AGE_BUCKET} AS bucket FROM user_profiles, codes)
LEFT JOIN acted USING (user_id)
LEFT JOIN ({MODAL_AREA_ALL_HISTORY}) USING (user_id)
LEFT JOIN (FROM user_comments WHERE {_in_month_sql("comment_create_tm")}) USING (user_id)
LEFT JOIN ({ORDER_FIRST_DAY_ROLLUP}) USING (user_id)
"""

_ACTION_AMOUNT_TEMPLATE = f"""(
    SELECT coalesce(sum(a_num), 0)::BIGINT FROM user_actions
    WHERE sku_id = p.sku_id AND a_type = {{}} AND {_in_month_sql("a_date")})"""
_RATING_COUNT_TEMPLATE = (
    "(SELECT count(*) FROM rated WHERE sku_id = p.sku_id AND score_level = {})"
)

PRODUCT_FEATURE_TABLE = f"""
WITH sold AS (FROM user_orders WHERE {_in_month_sql("o_date")}),
repeats AS (SELECT sku_id, user_id FROM sold GROUP BY ALL HAVING count(DISTINCT o_date) > 1),
rated AS (
    FROM user_comments JOIN (SELECT DISTINCT o_id, sku_id FROM user_orders) USING (o_id)
    WHERE {_in_month_sql("comment_create_tm")}
)
SELECT sku_id, cate, price, {_encoded_columns_sql("action", (1, 2), _ACTION_AMOUNT_TEMPLATE)},
       (SELECT coalesce(sum(o_sku_num), 0)::BIGINT FROM sold WHERE sku_id = p.sku_id) AS o_sku_sum,
       (SELECT count(DISTINCT user_id) FROM sold WHERE sku_id = p.sku_id) AS n_buyers,
       (SELECT count(user_id) FROM repeats WHERE sku_id = p.sku_id) AS n_repeat_buyers,
       {_encoded_columns_sql("score_level", (1, 2, 3), _RATING_COUNT_TEMPLATE)}
FROM sku_catalog p
"""
