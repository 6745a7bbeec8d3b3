"""Classify URLs with rules, falling back to character language models when no rule matches.

One model is trained on the URLs that the rules allow and another on those they block. Unmatched
URLs are scored by their per-character log-likelihood ratio, which is calibrated to a probability on
a holdout set. Implemented entirely with the DataFrame API.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    md5,
    pmod,
    regexp_extract,
    size,
    split,
    startswith,
    struct,
    substring_index,
    tanh,
    unhex,
    var_pop,
    when,
    xxhash64,
)

from ordercast.llm import markov
from ordercast.llm.joins import join_side_table
from ordercast.llm.scratch import stored
from ordercast.llm.tables import deduplicate_by_id, typed
from ordercast.llm.text import ascii_lower, or_empty
from ordercast.operators.skew import join_with_salt
from ordercast.sources.folders import materialize

ALLOW, BLOCK = "allow", "block"
MAX_ORDER = 4
MIN_CONTEXT_COUNT = 3
# One in every N URLs is held out from training and used for calibration.
HOLD_OUT_EVERY = 5
# Keeps the calibration finite when the held-out scores of each class are all equal.
MIN_VARIANCE = 1e-4

log = logging.getLogger(__name__)


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, and the best-matching ``rule`` and its ``verdict`` (null if none)."""
    rules = (
        typed(rules, host="string", path="string", verdict="string")
        .filter(col("host").isNotNull() & col("verdict").isin(ALLOW, BLOCK))
        .select(
            ascii_lower("host").alias("domain"),
            or_empty("path").alias("prefix"),
            "verdict",
        )
    )
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = [
        substring_index("host", ".", -n_labels) for n_labels in range(1, max_labels + 1)
    ]
    url_pattern = r"://([^/?#]*)([^?#]*)"
    parsed = pages.withColumns(
        {
            "host": ascii_lower(regexp_extract(or_empty("url"), url_pattern, 1)),
            "path": regexp_extract(or_empty("url"), url_pattern, 2),
        }
    )
    rule = concat("domain", "prefix")
    rule_priority = struct(
        length(rule), length("domain"), "verdict", rule.alias("rule")
    )
    by_domain = parsed.withColumn("domain", explode(array_distinct(array(*domains))))
    return (
        join_side_table(by_domain, rules, "domain", "left")
        .groupBy(parsed.columns)
        .agg(F.max(when(startswith("path", "prefix"), rule_priority)).alias("best"))
        .select(*parsed.columns, "best.rule", "best.verdict")
    )


def _calibrated_probability(held_out: DataFrame) -> Column:
    """Calibrate ``log_ratio`` to a block probability using two Gaussians with pooled variance."""
    moments = held_out.groupBy("is_rejected").agg(
        count("*").alias("n"),
        avg("log_ratio").alias("mean"),
        var_pop("log_ratio").alias("var"),
    )
    class_stats = sorted(moments.collect())
    log_odds = col("log_ratio")
    if len(class_stats) == 2:
        accepted, rejected = class_stats
        pooled_variance = sum(c.n * c.var for c in class_stats) / (
            accepted.n + rejected.n
        )
        slope = max(rejected.mean - accepted.mean, 0) / max(
            pooled_variance, MIN_VARIANCE
        )
        intercept = (
            math.log(rejected.n / accepted.n)
            - slope * (rejected.mean + accepted.mean) / 2
        )
        log_odds = round(slope, 6) * log_odds + round(intercept, 6)
    return (1 + tanh(log_odds / 2)) / 2


@stored
def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    block_above: float = 0.5,
    max_order: int = MAX_ORDER,
    min_context_count: int = MIN_CONTEXT_COUNT,
) -> DataFrame:
    """Allow or block the ``url`` of each ``page_id``, given rules of ``host, path, verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path
    runs from there to ``?`` or ``#``. A rule matches its host and all subdomains by path prefix.
    The longest rule takes precedence; ties prefer the longer host, then block over allow.

    Returns one row per page: ``page_id``, ``host``, ``path``, the matched ``rule`` or null, the
    ``verdict``, and the models' ``log_ratio`` and ``p_block``. An unmatched page is blocked if
    ``p_block`` exceeds ``block_above``. URLs that differ only in case or digits are deduplicated
    into one example, so duplicates cannot dominate training. If the training set lacks either
    class, ``p_block`` is null and unmatched pages are allowed; if only the holdout set lacks a
    class, the uncalibrated log ratio is used as the log odds.

    Null URLs are treated as empty, and any URL without ``://`` has an empty host and path. URLs are
    never truncated. Pages with a null id are dropped; for duplicate ids, the maximum URL is kept.
    Rules with a null host or an unknown verdict are ignored, and a null rule path matches every
    path. Extra columns are ignored, and empty input gives empty output.
    """
    urls = deduplicate_by_id(
        typed(pages, page_id="bigint", url="string"), "page_id", "url"
    )
    rule_results = materialize(
        match_rules(urls, rules)
        .withColumn("symbols", markov.symbols("url"))
        .withColumn("symbols_id", unhex(md5("symbols")))
        .drop("url")
    )
    sequences = materialize(
        rule_results.groupBy("symbols_id", "symbols")
        .agg(bool_or(col("verdict") == BLOCK).alias("is_rejected"))
        .withColumn("held_out", pmod(xxhash64("symbols"), lit(HOLD_OUT_EVERY)) == 0)
    )
    training = sequences.filter("is_rejected IS NOT NULL AND NOT held_out")
    models = markov.fit_models(training, max_order, min_context_count)
    scores = materialize(
        sequences.drop("symbols").join(
            markov.compute_log_ratios(sequences, models, max_order), "symbols_id"
        )
    )
    if training.agg(F.min("is_rejected") < F.max("is_rejected")).first()[0]:
        p_block = _calibrated_probability(
            scores.filter("is_rejected IS NOT NULL AND held_out")
        )
    else:
        log.warning(
            "the rules do not both accept and reject URLs; all other URLs are allowed"
        )
        p_block = lit(None).cast("double")
    model_verdict = when(p_block > block_above, BLOCK).otherwise(ALLOW)
    return join_with_salt(
        rule_results.drop("symbols"), scores, "symbols_id", "inner"
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", model_verdict).alias("verdict"),
        "log_ratio",
        p_block.alias("p_block"),
    )
