"""DuckDB batch queries that compute the final ``streaming.features`` tables from all rows."""

from ordercast.plans import features_sql

STREAM_ACTION_WINDOW_SUMS = f"""
SELECT * FROM (SELECT DISTINCT user_id FROM user_profiles)
LEFT JOIN ({features_sql.trailing_sums_sql("2016-08-01", "2017-05-01")}) USING (user_id)
"""

STREAM_FIRST_PURCHASE_LABELS = features_sql.labels("2017-04-01", "2017-05-01")

STREAM_ORDER_FEATURES = features_sql.order_features(
    "o_date BETWEEN '2016-08-01' AND '2017-05-01'"
)

STREAM_COMMENT_LEVEL_COUNTS = features_sql.comment_counts(
    "2016-08-01",
    "2017-05-01",
    "(SELECT DISTINCT * EXCLUDE loaded_at FROM user_comments)",
)
