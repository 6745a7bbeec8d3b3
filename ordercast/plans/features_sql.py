"""DuckDB SQL reference queries for ``plans.features``, using plain joins instead of one pass."""

WINDOW_LENGTHS = (1, 3, 7, 15, 30, 60, 90)


def trailing_sums_sql(start: str, end: str) -> str:
    """Build SQL for the 16 trailing action sums of each user active in a window."""
    window_starts = {0: f"DATE '{start}'"} | {
        n: f"DATE '{end}' - {n}" for n in WINDOW_LENGTHS
    }
    sum_exprs = {
        f"action_{t}_{n}": f"sum(a_num) FILTER (a_type = {t} AND a_date >= {window_start})::BIGINT"
        for t in (1, 2)
        for n, window_start in window_starts.items()
    }
    return f"""
    SELECT user_id, {", ".join(f"{sum_exprs[name]} AS {name}" for name in sorted(sum_exprs))}
    FROM user_actions WHERE a_date BETWEEN '{start}' AND '{end}' GROUP BY user_id
    """


def order_features(condition: str) -> str:
    """Build SQL for each user's total quantity and most frequent area over the matching orders."""
    return f"""
    SELECT user_id, sum(sum(o_sku_num)) OVER (PARTITION BY user_id)::BIGINT AS o_sku_sum,
           o_area, count(o_area) AS max_count
    FROM user_orders WHERE {condition} GROUP BY user_id, o_area
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(o_area) DESC, o_area) = 1
    """


def comment_counts(start: str, end: str, comments_table: str = "user_comments") -> str:
    """Build SQL that counts comments at levels 1 to 3 for each user with a rating in a window."""
    counts = [
        f"nullif(count(*) FILTER (score_level = {k}), 0) AS score_level_{k}"
        for k in "123"
    ]
    return f"""
    SELECT user_id, {", ".join(counts)} FROM {comments_table}
    WHERE score_level > 0 AND comment_create_tm::DATE BETWEEN '{start}' AND '{end}'
    GROUP BY user_id
    """


def labels(start: str, end: str) -> str:
    """Build SQL for per-user labels, grouping buyers without a profile into one null-user row."""
    return f"""
    SELECT p.user_id, min(o_date) AS earliest_date, (min(o_date) IS NOT NULL)::INT AS bought
    FROM (SELECT DISTINCT user_id FROM user_profiles) p
    FULL JOIN (SELECT * FROM user_orders WHERE o_date BETWEEN '{start}' AND '{end}') o
      ON p.user_id = o.user_id
    GROUP BY p.user_id
    """


WINDOW_ACTION_SUMS = """
SELECT user_id, sum(a_num) FILTER (a_type = 1)::BIGINT AS action_1,
       sum(a_num) FILTER (a_type = 2)::BIGINT AS action_2
FROM user_actions WHERE a_date BETWEEN '2016-07-01' AND '2017-04-01'
GROUP BY user_id HAVING action_1 IS NOT NULL OR action_2 IS NOT NULL
"""

ALL_ACTOR_WINDOW_SUMS = trailing_sums_sql("2016-07-01", "2017-04-01")

WINDOW_ORDER_FEATURES = order_features("o_date BETWEEN '2016-07-01' AND '2017-04-01'")

WINDOW_COMMENT_COUNTS = comment_counts("2016-07-01", "2017-04-01")

FIRST_PURCHASE_LABELS = labels("2017-04-01", "2017-05-01")

_WINDOWS = f"""(
    SELECT n::INT AS window_days,
           if(n = 0, DATE '2016-07-01', DATE '2017-04-01' - n::INT) AS window_start
    FROM unnest({[0, *WINDOW_LENGTHS]}) AS lengths(n)
)"""

TRAILING_WINDOW_LONG_FORM = f"""
SELECT user_id, window_days, a_type, window_start, count(*) AS n_rows,
       sum(a_num)::BIGINT AS a_num_sum, count(DISTINCT a_date) AS active_days
FROM user_actions JOIN {_WINDOWS} ON a_date BETWEEN window_start AND DATE '2017-04-01'
GROUP BY ALL
"""

ORDER_COMMENT_TRAILING_WINDOWS = f"""
SELECT user_id, window_days, count(DISTINCT o_id) AS n_orders, sum(o_sku_num)::BIGINT AS o_sku_sum,
       nullif(count(*) FILTER (score_level = 1), 0) AS score_level_1,
       nullif(count(*) FILTER (score_level = 2), 0) AS score_level_2,
       nullif(count(*) FILTER (score_level = 3), 0) AS score_level_3
FROM (
    SELECT user_id, o_date AS fact_date, o_id, o_sku_num FROM user_orders
    UNION ALL BY NAME
    SELECT user_id, comment_create_tm::DATE AS fact_date, score_level FROM user_comments
    WHERE score_level IN (1, 2, 3)
) JOIN {_WINDOWS} ON fact_date BETWEEN window_start AND DATE '2017-04-01'
WHERE user_id IS NOT NULL GROUP BY ALL
"""


def _trailing_sum_columns_sql(date_col: str, window_lengths: tuple[int, ...]) -> str:
    return ", ".join(
        f"sum(amount) FILTER (a_type = {t} AND a.a_date >= {date_col} - {n})::BIGINT AS action_{t}_{n}"
        for t in (1, 2)
        for n in window_lengths
    )


_DAILY_AMOUNTS = """(
    SELECT user_id, a_date, a_type, sum(a_num) AS amount FROM user_actions GROUP BY ALL
)"""

DAILY_TRAILING_ACTION_SUMS = f"""
SELECT d.user_id, d.a_date, {_trailing_sum_columns_sql("d.a_date", WINDOW_LENGTHS)}
FROM (SELECT DISTINCT user_id, a_date FROM user_actions) d
JOIN {_DAILY_AMOUNTS} a ON a.user_id = d.user_id AND a.a_date <= d.a_date
GROUP BY d.user_id, d.a_date
"""

ORDER_DAY_POINT_IN_TIME_FEATURES = f"""
SELECT d.user_id, o_date, {_trailing_sum_columns_sql("o_date", (7, 30, 90))}, max(a_date) AS last_action_date,
       lag(o_date) OVER (PARTITION BY d.user_id ORDER BY o_date) AS previous_order_date
FROM (
    SELECT DISTINCT user_id, o_date FROM user_orders
    WHERE user_id IS NOT NULL AND o_date IS NOT NULL
) d
LEFT JOIN {_DAILY_AMOUNTS} a ON a.user_id = d.user_id AND a_date < o_date
GROUP BY d.user_id, o_date
"""


def recency_and_gaps_sql(start: str, end: str) -> str:
    """Build SQL for order and action recency and order date gaps for each user with a profile."""
    return f"""
    WITH gaps AS (
        SELECT *, o_date - lag(o_date) OVER (PARTITION BY user_id ORDER BY o_date) AS gap
        FROM (SELECT DISTINCT user_id, o_date FROM user_orders)
        WHERE o_date BETWEEN '{start}' AND '{end}'
    ), acted AS (
        SELECT user_id, max(a_date) AS a_date FROM user_actions
        WHERE a_date BETWEEN '{start}' AND '{end}' GROUP BY user_id
    )
    SELECT user_id, count(o_date) AS n_order_days,
           (DATE '{end}' - max(o_date))::INT AS days_since_order,
           (DATE '{end}' - max(a_date))::INT AS days_since_action,
           arg_max(gap, o_date)::INT AS last_gap, avg(gap) AS mean_gap,
           median(gap)::DOUBLE AS median_gap
    FROM (SELECT DISTINCT user_id FROM user_profiles)
    LEFT JOIN gaps USING (user_id) LEFT JOIN acted USING (user_id)
    GROUP BY user_id
    """


RECENCY_AND_REPURCHASE_GAPS = recency_and_gaps_sql("2016-07-01", "2017-04-01")

USER_CATEGORY_FEATURES = """
WITH facts AS (
    SELECT *, fact_date <= '2017-04-01' AS is_feature
    FROM (
        SELECT user_id, sku_id, a_date AS fact_date, a_type, a_num FROM user_actions
        UNION ALL BY NAME
        SELECT user_id, sku_id, o_date AS fact_date, o_date, o_sku_num FROM user_orders
    ) LEFT JOIN sku_catalog USING (sku_id)
    WHERE user_id IS NOT NULL AND fact_date BETWEEN '2016-07-01' AND '2017-05-01'
)
SELECT user_id, cate,
       sum(a_num) FILTER (is_feature AND a_type = 1)::BIGINT AS action_1,
       sum(a_num) FILTER (is_feature AND a_type = 2)::BIGINT AS action_2,
       sum(o_sku_num) FILTER (is_feature)::BIGINT AS o_sku_sum,
       avg(price) FILTER (is_feature AND o_date IS NOT NULL AND NOT isnan(price)) AS mean_price,
       min(o_date) FILTER (o_date >= '2017-04-01') AS earliest_date,
       (earliest_date IS NOT NULL)::INT AS bought
FROM facts GROUP BY user_id, cate HAVING bool_or(is_feature)
"""
