"""DuckDB batch queries that compute the final ``streaming.feeds`` tables from all rows."""

from ordercast.plans.ingest_sql import parse_in_schema_order_sql

STREAM_COMMENT_CSV_INGEST = parse_in_schema_order_sql(
    "comment",
    user_id="BIGINT",
    comment_create_tm="TIMESTAMP",
    o_id="BIGINT",
    score_level="INT",
)

STREAM_DAILY_ACTIVITY = """
SELECT a_date, a_type, count(*) FILTER (NOT late) AS n_rows,
       count(DISTINCT user_id) FILTER (NOT late) AS n_users,
       sum(a_num) FILTER (NOT late)::BIGINT AS a_num_sum, count(*) FILTER (late) AS n_late
FROM (SELECT *, loaded_at::DATE - a_date > 7 AS late FROM user_actions WHERE a_date IS NOT NULL)
GROUP BY a_date, a_type
"""
