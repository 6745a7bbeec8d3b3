"""DuckDB SQL reference queries for ``plans.baselines``."""

from ordercast.plans import features_sql

_MAY_USERS = f"""
SELECT *,
       DATE '2017-05-01'
           + least(greatest(coalesce(floor(median_gap) - days_since_order - 1, 15), 0), 30)::INT
           - earliest_date AS error_days
FROM ({features_sql.recency_and_gaps_sql("2016-08-01", "2017-04-30")})
JOIN ({features_sql.labels("2017-05-01", "2017-06-01")}) USING (user_id)
"""

BASELINE_LIST_SCORES = " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule, count(error_days) AS n_hits,
           sum(bought / (1 + ln(i))) / sum(1 / (1 + ln(i))) AS user_score,
           avg(10 / (10 + pow(error_days, 2))) AS date_score,
           0.4 * user_score + 0.6 * date_score AS score
    FROM (SELECT *, row_number() OVER (ORDER BY {order_by}, user_id) AS i FROM ({_MAY_USERS}))
    WHERE i <= 50000
    """
    for rule, order_by in (
        ("most_order_days", "n_order_days DESC"),
        ("latest_order", "days_since_order NULLS LAST"),
        ("latest_action", "days_since_action NULLS LAST"),
    )
)


def _date_score_by_day_sql(
    history_start: str, history_end: str, cutoff: str, label_end: str
) -> str:
    """Build SQL for each candidate day's mean date score over a month's buyers, by recency."""
    recency_cases = " ".join(
        f"WHEN days_since_order < {n} THEN {n}" for n in features_sql.WINDOW_LENGTHS
    )
    return f"""
    SELECT CASE {recency_cases} WHEN days_since_order >= 90 THEN 0 END AS recency_window,
           guess::INT AS guess, count(*) AS buyers,
           avg(10 / (10 + pow(earliest_date - DATE '{cutoff}' - guess, 2))) AS credit
    FROM (
        SELECT *, unnest(range(31)) AS guess FROM ({features_sql.recency_and_gaps_sql(history_start, history_end)})
        JOIN ({features_sql.labels(cutoff, label_end)}) USING (user_id) WHERE bought = 1
    ) GROUP BY ALL
    """


BEST_FORECAST_DAYS = f"""
SELECT april.recency_window, april.guess AS best_day,
       april.buyers AS train_buyers, april.credit AS train_credit,
       coalesce(may.buyers, 0) AS next_buyers, may.credit AS next_credit
FROM ({_date_score_by_day_sql("2016-07-01", "2017-03-31", "2017-04-01", "2017-05-01")}) april
LEFT JOIN ({_date_score_by_day_sql("2016-08-01", "2017-04-30", "2017-05-01", "2017-06-01")}) may
  ON april.recency_window IS NOT DISTINCT FROM may.recency_window AND april.guess = may.guess
QUALIFY row_number() OVER (
    PARTITION BY april.recency_window ORDER BY round(april.credit, 9) DESC, april.guess
) = 1
"""
