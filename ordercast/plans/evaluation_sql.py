"""DuckDB SQL reference queries for ``plans.evaluation``."""

_BUYERS_CTE = """
buyers AS (
    SELECT user_id, min(o_date) AS true_date FROM user_orders
    WHERE user_id IS NOT NULL AND o_date >= '2017-02-01' AND o_date < '2017-03-01' GROUP BY user_id
)"""

_ENTRIES_CTE = f"""{_BUYERS_CTE},
entries AS (
    SELECT *, row_number() OVER (PARTITION BY submission_id ORDER BY list_pos) AS i,
           count(*) OVER (PARTITION BY submission_id) AS n, 1 / (1 + ln(i)) AS weight,
           10 / (10 + pow(pred_date - true_date, 2)) AS credit,
           true_date IS NOT NULL
               AND list_pos = min(list_pos) OVER (PARTITION BY submission_id, user_id) AS hit
    FROM submissions LEFT JOIN buyers USING (user_id)
)"""

_LABELLED_PREDICTIONS_CTE = f"""{_BUYERS_CTE},
judged AS (
    SELECT DISTINCT model_name, user_id, prob, (true_date IS NOT NULL)::INT AS y
    FROM outside_scores LEFT JOIN buyers USING (user_id)
    WHERE prob BETWEEN 0 AND 1 AND NOT isnan(prob)
)"""

SCORES_TO_SUBMISSION = """
SELECT model_name,
       row_number() OVER (
           PARTITION BY model_name
           ORDER BY days, if(isnan(prob), NULL, prob) DESC NULLS LAST, user_id
       ) AS list_pos,
       user_id, DATE '2017-02-01' + days AS pred_date
FROM (
    SELECT DISTINCT *,
           CASE WHEN day_estimate IS NULL OR isnan(day_estimate) OR abs(day_estimate) > 1e6 THEN 30
                ELSE trunc(abs(day_estimate))::INT END AS days
    FROM outside_scores
) QUALIFY list_pos <= 50000
"""

BLENDED_OUTSIDE_SCORES = """
SELECT user_id, count(odds) AS n_models, geomean(odds) / (1 + geomean(odds)) AS prob,
       avg(abs(day_estimate))
           FILTER (abs(day_estimate) <= 1e6 AND NOT isnan(day_estimate)) AS day_estimate
FROM (
    SELECT DISTINCT *,
           CASE WHEN prob BETWEEN 0 AND 1 AND NOT isnan(prob)
                THEN greatest(prob, 1e-6) / greatest(1 - prob, 1e-6) END AS odds
    FROM outside_scores
) GROUP BY user_id
"""

SUBMISSION_VALIDATION = """
SELECT submission_id, count(*) AS n_entries, count(*) - count(user_id) AS n_null_users,
       count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM user_profiles)) AS n_unlisted,
       count(user_id) - count(DISTINCT user_id) AS n_repeats,
       count(*) - count(*) FILTER (pred_date BETWEEN '2017-02-01' AND '2017-02-28') AS n_bad_dates,
       count(*) <= 50000 AND count(DISTINCT user_id) FILTER (
           user_id IN (SELECT user_id FROM user_profiles)
           AND pred_date BETWEEN '2017-02-01' AND '2017-02-28'
       ) = count(*) AS accepted
FROM submissions GROUP BY submission_id
"""

SUBMISSION_SCORE = f"""
WITH {_ENTRIES_CTE},
truth AS (
    SELECT user_id AS true_user, row_number() OVER (ORDER BY true_date, user_id) AS i FROM buyers
)
SELECT submission_id, count(*) AS n_entries, count(credit) AS n_scored,
       sum(if(user_id = true_user, weight, 0)) / sum(weight) AS user_score,
       avg(credit) AS date_score, 0.4 * user_score + 0.6 * date_score AS score
FROM entries LEFT JOIN truth USING (i) GROUP BY submission_id
"""

MEMBERSHIP_SCORES = f"""
WITH {_ENTRIES_CTE}
SELECT *, 0.4 * user_score + 0.6 * date_score AS score FROM (
    SELECT submission_id, count(*) FILTER (hit) AS n_hits,
           sum(if(hit, weight, 0)) / sum(weight) AS user_score,
           coalesce(sum(credit) FILTER (hit) / (SELECT count(*) FROM buyers), 0) AS date_score
    FROM entries GROUP BY submission_id
)
"""

SUBMISSION_LEADERBOARD = f"""
SELECT submission_id,
       row_number() OVER (ORDER BY round(score, 9) DESC, submission_id)::INT AS place,
       n_hits, user_score, date_score, score
FROM ({MEMBERSHIP_SCORES})
"""

SUBMISSION_SCORE_ERRORS = f"""
WITH {_ENTRIES_CTE},
scores AS (
    FROM ({MEMBERSHIP_SCORES})
    JOIN (SELECT submission_id, sum(weight) AS total FROM entries GROUP BY ALL)
        USING (submission_id)
), moves AS (
    SELECT submission_id, score, user_id,
           0.4 * (if(hit, weight, 0) - user_score * weight) / total
               + if(hit, 0.6 * coalesce(credit, 0) / (SELECT count(*) FROM buyers), 0) AS move
    FROM scores JOIN entries USING (submission_id)
    UNION ALL
    SELECT submission_id, score, unnest((SELECT list(user_id) FROM buyers)),
           -0.6 * date_score / (SELECT count(*) FROM buyers)
    FROM scores
)
SELECT submission_id, max(score) AS score,
       sqrt(sum(if(user_id IS NULL, 0, move * move))) AS standard_error
FROM (SELECT submission_id, user_id, max(score) AS score, sum(move) AS move FROM moves GROUP BY ALL)
GROUP BY submission_id
"""

DATE_ERROR_DISTRIBUTION = f"""
WITH {_ENTRIES_CTE}
SELECT submission_id, error_days, count(*) AS n_entries, max(so_far) AS cumulative_share,
       sum(credit) / max(n_scored) AS score_part
FROM (
    SELECT *, (pred_date - true_date)::INT AS error_days,
           count(*) OVER (PARTITION BY submission_id) AS n_scored,
           cume_dist() OVER (PARTITION BY submission_id ORDER BY pred_date - true_date) AS so_far
    FROM entries WHERE credit IS NOT NULL
) GROUP BY submission_id, error_days
"""

LIST_LENGTH_SCORE_CURVE = f"""
WITH {_ENTRIES_CTE}
SELECT submission_id, tenth::INT AS tenth, count(*) AS n_kept, count(*) FILTER (hit) AS n_hits,
       n_hits / n_kept AS hit_rate, n_hits / nullif((SELECT count(*) FROM buyers), 0) AS recall,
       sum(if(hit, weight, 0)) / sum(weight) AS user_score
FROM entries JOIN generate_series(1, 10) AS tenths(tenth) ON i <= ceil(n * tenth / 10)
GROUP BY submission_id, tenth
"""

THRESHOLD_CONFUSION_COUNTS = f"""
WITH {_LABELLED_PREDICTIONS_CTE}
SELECT model_name, threshold_pct,
       count(*) FILTER (is_called AND y = 1) AS true_pos,
       count(*) FILTER (is_called AND y = 0) AS false_pos,
       count(*) FILTER (NOT is_called AND y = 1) AS false_neg,
       count(*) FILTER (NOT is_called AND y = 0) AS true_neg,
       2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0) AS f1
FROM (
    SELECT *, prob >= threshold_pct::DOUBLE / 100 AS is_called
    FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM judged)
) GROUP BY model_name, threshold_pct
"""

MODEL_RANKING_QUALITY = f"""
WITH {_LABELLED_PREDICTIONS_CTE}
SELECT model_name, count(*) AS n_users, sum(y)::BIGINT AS n_buyers,
       (sum(y * mid_rank) - n_buyers * (n_buyers + 1) / 2)
           / nullif(n_buyers * (n_users - n_buyers), 0) AS roc_area,
       avg(-ln(greatest(if(y = 1, prob, 1 - prob), 1e-6))) AS log_loss,
       avg(pow(prob - y, 2)) AS squared_error
FROM (
    SELECT *, (rank() OVER by_prob + count(*) OVER by_prob) / 2 AS mid_rank
    FROM judged WINDOW by_prob AS (PARTITION BY model_name ORDER BY prob)
) GROUP BY model_name
"""

SCORE_DECILE_LIFT = f"""
WITH {_LABELLED_PREDICTIONS_CTE}
SELECT model_name, decile, count(*) AS n_users, sum(y)::BIGINT AS n_buyers, avg(prob) AS mean_prob,
       avg(y) AS purchase_rate, avg(y) / nullif(max(all_buyers / n), 0) AS lift,
       max(buyers_so_far) / nullif(max(all_buyers), 0) AS captured
FROM (
    SELECT *, count(*) OVER whole AS n, sum(y) OVER whole AS all_buyers,
           sum(y) OVER ranked AS buyers_so_far,
           (1 + 10 * (row_number() OVER ranked - 1) // n)::INT AS decile
    FROM judged
    WINDOW whole AS (PARTITION BY model_name),
           ranked AS (PARTITION BY model_name ORDER BY prob DESC, user_id)
) GROUP BY model_name, decile
"""
