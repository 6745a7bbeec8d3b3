"""DuckDB batch query for the final submission scores of ``streaming.scores``, over all orders."""

from ordercast.plans.evaluation_sql import MEMBERSHIP_SCORES

STREAM_LIVE_SUBMISSION_SCORE = MEMBERSHIP_SCORES
