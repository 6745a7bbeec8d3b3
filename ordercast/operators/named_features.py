"""Features that can be requested from the feature store by name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from ordercast.functions.windows import DateWindow
from ordercast.sources.schemas import BROWSE


@dataclass(frozen=True)
class SummedFeature:
    """A feature defined as a filtered sum over a fact table.

    ``amount`` is the SQL expression to sum, and ``counted`` is the SQL predicate that selects rows.
    """

    table: str
    dated_by: str
    amount: str
    counted: str = "true"

    def per_user(self, facts: DataFrame, window: DateWindow) -> DataFrame:
        """Sum matching rows in the window into ``feature_value`` per user, treating nulls as 0."""
        return (
            facts.filter(window.contains(self.dated_by) & col("user_id").isNotNull())
            .filter(self.counted)
            .groupBy("user_id")
            .agg(zeroifnull(F.sum(expr(self.amount))).alias("feature_value"))
        )


NAMED_FEATURES = {
    "browse_sum": SummedFeature(
        "user_actions", "a_date", "a_num", counted=f"a_type = {BROWSE}"
    ),
    "order_quantity": SummedFeature("user_orders", "o_date", "o_sku_num"),
    "comment_count": SummedFeature("user_comments", "comment_create_tm", "1"),
}
