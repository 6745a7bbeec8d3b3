"""DuckDB SQL equivalents of the ``plans.profiling`` jobs."""

from ordercast.plans import exports_sql, features_sql
from ordercast.plans.monthly_sql import AGE_BUCKET
from ordercast.plans.upkeep_sql import unpivot_features_sql

PURCHASE_RATE_BY_SEGMENT = f"""
WITH users AS (
    SELECT *, {AGE_BUCKET} AS age_bucket FROM (SELECT DISTINCT * FROM user_profiles)
    JOIN ({features_sql.FIRST_PURCHASE_LABELS}) USING (user_id)
)
SELECT CASE WHEN grouping(age_bucket) = 0 THEN 'age_bucket' WHEN grouping(sex) = 0 THEN 'sex'
            WHEN grouping(user_lv_cd) = 0 THEN 'user_lv_cd' ELSE 'all' END AS dimension,
       coalesce(age_bucket, sex, user_lv_cd) AS segment, count(*) AS n_users,
       count(earliest_date) AS n_buyers, avg(bought) AS purchase_rate,
       avg(earliest_date - DATE '2017-04-01') AS mean_first_day
FROM users GROUP BY GROUPING SETS ((age_bucket), (sex), (user_lv_cd), ())
"""

FEATURE_LABEL_STATISTICS = f"""
SELECT feature, count(amount) AS n_present, count(*) - count(amount) AS n_missing,
       min(amount) AS min_value, max(amount) AS max_value, avg(amount) AS mean_value,
       stddev_pop(amount) AS std_value,
       nullif(corr(coalesce(amount, 0), bought), 'NaN'::DOUBLE) AS corr_bought
FROM {unpivot_features_sql(exports_sql.TRAINING_FEATURES)}
JOIN ({features_sql.FIRST_PURCHASE_LABELS}) USING (user_id)
GROUP BY feature
"""

FEATURE_DRIFT_REPORT = f"""
WITH bins AS (
    SELECT feature,
           CASE WHEN feature = 'o_area' THEN amount WHEN amount <= 0 THEN -1
                ELSE floor(log2(amount)) END AS bin,
           count(*) FILTER (is_training) AS n_train, count(*) FILTER (NOT is_training) AS n_scoring
    FROM (
        SELECT *, true AS is_training FROM {unpivot_features_sql(exports_sql.TRAINING_FEATURES)}
        UNION ALL SELECT *, false FROM {unpivot_features_sql(exports_sql.SCORING_FEATURE_EXPORT)}
    ) GROUP BY ALL
), shares AS (
    SELECT *, (n_train + 0.5) / sum(n_train + 0.5) OVER (PARTITION BY feature) AS t,
           (n_scoring + 0.5) / sum(n_scoring + 0.5) OVER (PARTITION BY feature) AS s
    FROM bins
)
SELECT feature, count(*)::INT AS n_bins,
       sum(if(bin IS NULL, n_train, 0))::BIGINT AS train_missing,
       sum(if(bin IS NULL, n_scoring, 0))::BIGINT AS scoring_missing,
       sum((s - t) * ln(s / t)) AS stability_index
FROM shares GROUP BY feature
"""

_ON_TIME_FACTS_CTE = "WITH " + ", ".join(
    f"{table} AS (FROM main.{table} WHERE loaded_at < '2017-04-03')"
    for table in ("user_orders", "user_actions", "user_comments")
)

LATE_DELIVERY_FEATURE_GAPS = f"""
SELECT feature, count(*) FILTER (changed) AS n_changed,
       count(*) FILTER (changed AND known IS NULL) AS n_appeared,
       avg(coalesce(complete, 0) - coalesce(known, 0))
           FILTER (changed AND feature <> 'o_area') AS mean_change
FROM (
    SELECT feature, k.amount AS known, c.amount AS complete,
           known IS DISTINCT FROM complete AS changed
    FROM {unpivot_features_sql(_ON_TIME_FACTS_CTE + exports_sql.TRAINING_FEATURES)} k
    JOIN {unpivot_features_sql(exports_sql.TRAINING_FEATURES)} c USING (user_id, feature)
) GROUP BY feature
"""
