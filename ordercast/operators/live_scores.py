"""Maintain list membership scores incrementally by applying buyer deltas to running sums.

The sums are stored as decimals so that a buyer's contribution can be retracted exactly. This makes
the scores independent of the order in which buyer records arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_diff, greatest, lit, zeroifnull

from ordercast.functions.scoring import combined_score, date_credit, position_weight

_TERM, _SUM = "decimal(19, 18)", "decimal(30, 18)"
ENTRIES_SCHEMA = "submission_id bigint, user_id bigint, entry_no bigint, pred_date date, weight double"
STANDINGS_SCHEMA = (
    "submission_id bigint, n_hits bigint, user_score double, date_score double, score double,"
    f" weight double, hit_weight {_SUM}, credit {_SUM}, n_buyers bigint"
)


def _with_scores(sums: DataFrame) -> DataFrame:
    user_score = col("hit_weight").cast("double") / col("weight")
    date_score = col("credit").cast("double") / greatest("n_buyers", lit(1))
    score = combined_score(user_score, date_score)
    return sums.withColumns(
        {"user_score": user_score, "date_score": date_score, "score": score}
    )


def initialize_standings(entries: DataFrame) -> DataFrame:
    """Build the initial standings, with no buyers, from ``list_scores.first_entries`` output."""
    sum_types = {
        "n_hits": "bigint",
        "hit_weight": _SUM,
        "credit": _SUM,
        "n_buyers": "bigint",
    }
    list_weights = entries.groupBy("submission_id").agg(F.sum("weight").alias("weight"))
    return _with_scores(
        list_weights.withColumns(
            {name: lit(0).cast(dtype) for name, dtype in sum_types.items()}
        )
    )


def update_standings(
    standings: DataFrame, entries: DataFrame, added: DataFrame, replaced: DataFrame
) -> DataFrame:
    """Update the standings by applying added buyer rows and retracting the rows they replace.

    ``entries`` only needs to contain the first entries of the affected buyers.
    """
    buyer_changes = added.withColumn("sign", lit(1)).unionByName(
        replaced.withColumn("sign", lit(-1))
    )

    def signed_sum(term: Column) -> Column:
        return F.sum((col("sign") * term).cast(_TERM))

    deltas = (
        entries.join(buyer_changes, "user_id")
        .groupBy("submission_id")
        .agg(
            F.sum("sign").alias("n_hits_change"),
            signed_sum(position_weight(col("entry_no"))).alias("hit_weight_change"),
            signed_sum(date_credit(date_diff("pred_date", "true_date"))).alias(
                "credit_change"
            ),
        )
    )
    sums = standings.join(deltas, "submission_id", "left").withColumn(
        "n_buyers_change", buyer_changes.select(F.sum("sign")).scalar()
    )
    updated_cols = {
        name: (col(name) + zeroifnull(f"{name}_change")).cast(
            standings.schema[name].dataType
        )
        for name in ("n_hits", "hit_weight", "credit", "n_buyers")
    }
    return _with_scores(sums.withColumns(updated_cols))
