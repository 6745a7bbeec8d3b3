"""DuckDB SQL reference queries for ``plans.exports``."""

from ordercast.plans import features_sql
from ordercast.sources.schemas import FEATURES

_FEATURE_COLUMNS = ", ".join(FEATURES)
_INPUT_COLUMNS = (
    "score_level_1, score_level_2, score_level_3, o_sku_sum, "
    "action_1_0 AS action_1, action_2_0 AS action_2, o_area, max_count"
)


def feature_table_sql(start: str, end: str) -> str:
    """Build SQL for the 22 features of each user with a profile."""
    return f"""
    SELECT user_id, {_FEATURE_COLUMNS} FROM (SELECT DISTINCT user_id FROM user_profiles)
    LEFT JOIN ({features_sql.trailing_sums_sql(start, end)}) USING (user_id)
    LEFT JOIN ({features_sql.comment_counts(start, end)}) USING (user_id)
    LEFT JOIN ({features_sql.order_features(f"o_date BETWEEN '{start}' AND '{end}'")})
        USING (user_id)
    """


def labelled_features_sql(start: str, cutoff: str, end: str) -> str:
    """Build SQL for the label and features of each user with a profile."""
    return f"""
    SELECT * FROM ({features_sql.labels(cutoff, end)})
    JOIN ({feature_table_sql(start, cutoff)}) USING (user_id)
    """


TRAINING_FEATURES = feature_table_sql("2016-07-01", "2017-04-01")

TRAINING_ROWS = labelled_features_sql("2016-07-01", "2017-04-01", "2017-05-01")

SCORING_FEATURE_EXPORT = feature_table_sql("2016-08-01", "2017-05-01")

FEATURE_LABEL_EXPORT = f"""
SELECT * FROM ({features_sql.FIRST_PURCHASE_LABELS}) LEFT JOIN ({TRAINING_FEATURES}) USING (user_id)
"""

CLASSIFIER_TRAINING_SET = f"""
SELECT user_id, {_INPUT_COLUMNS}, bought,
       coalesce(earliest_date - DATE '2017-04-01', 30)::INT AS target_day
FROM ({TRAINING_ROWS})
"""

LEAK_FREE_TRAINING_SET = f"""
WITH
before_cutoff AS (SELECT user_id, {_INPUT_COLUMNS} FROM ({feature_table_sql("2016-07-01", "2017-03-31")})),
with_cutoff AS (SELECT user_id, {_INPUT_COLUMNS} FROM ({TRAINING_FEATURES}))
SELECT b.*, bought,
       user_id IN (SELECT user_id FROM (FROM before_cutoff EXCEPT FROM with_cutoff)) AS leaked
FROM before_cutoff b JOIN ({features_sql.FIRST_PURCHASE_LABELS}) USING (user_id)
"""

ROLLING_TRAINING_SNAPSHOTS = " UNION ALL ".join(
    f"SELECT DATE '{cutoff}' AS cutoff_date, * FROM ({labelled_features_sql(start, cutoff, end)})"
    for start, cutoff, end in (
        ("2016-05-01", "2017-02-01", "2017-03-01"),
        ("2016-06-01", "2017-03-01", "2017-04-01"),
        ("2016-07-01", "2017-04-01", "2017-05-01"),
        ("2016-08-01", "2017-05-01", "2017-06-01"),
    )
)
