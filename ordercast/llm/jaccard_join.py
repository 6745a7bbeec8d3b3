"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Documents with the same size and the same shared tokens are deduplicated into one *set*. This
   collapses exact duplicates, as well as templated pages that differ only in their unique words.
2. Sets whose most frequent tokens have the same minimum hashes are bucketed into a *family*.
   Families are split into *groups* of bounded size, and each group's token union is stored as one
   row of the matrix.
3. Each group's members are used as queries against other groups. A query's rarest tokens identify
   the candidate groups. Its overlap with a group's token union is an upper bound on its overlap
   with any member, so only groups that pass this bound are compared exactly.
4. Comparing two groups yields a link count for each member, plus a single edge that preserves the
   connected components. Matching pairs are never materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from ordercast.llm.components import connected_components
from ordercast.llm.scratch import stored
from ordercast.llm.shingle_sets import count_distinct_shingles, find_shared_tokens
from ordercast.llm.tables import document_texts
from ordercast.llm.token_groups import GROUP_TYPE, TokenGroup
from ordercast.llm.worker_memory import map_batches
from ordercast.operators.skew import join_lookup, join_with_salt
from ordercast.sources.folders import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 75
GROUP_SETS = 256
GROUP_TOKENS = 500_000
# With a single hash, all documents that contain a common line could end up in the same family.
FAMILY_HASHES = 2
FANNING_SLICE_ROWS = 1_000

_DIGEST = ["digest_1", "digest_2"]
_NO_SET = np.iinfo(np.int64).max


def _fanout_join(
    left_df: DataFrame, right_df: DataFrame, key: str | list[str]
) -> DataFrame:
    """Run an inner join that salts even moderately frequent keys, as each row has high fan-out."""
    return join_with_salt(left_df, right_df, key, "inner", FANNING_SLICE_ROWS)


def _min_overlap(size: Column, min_percent: int, is_smaller: bool = False) -> Column:
    """Return the token overlap needed to match any set, or one no smaller if ``is_smaller``."""
    numerator, denominator = (
        (2 * min_percent, 100 + min_percent) if is_smaller else (min_percent, 100)
    )
    return ceil(size * numerator / denominator).cast("int")


def _filter_candidate_sets(sets: DataFrame, min_percent: int) -> DataFrame:
    """Keep the sets that could match another, with their shared tokens, most frequent first."""
    set_cols = ["set_id", "size", "copies"]
    set_tokens = sets.select(*set_cols, explode("tokens").alias("token"))
    token_counts = materialize(set_tokens.groupBy("token").count().where("count > 1"))
    ranked_tokens = sort_array(collect_list(struct(-col("count"), "token")))
    min_overlap = _min_overlap(col("size"), min_percent)
    frequent_tokens = sort_array(F.slice("tokens", 1, min_overlap))
    return materialize(
        join_with_salt(set_tokens, token_counts, "token", "inner")
        .groupBy(set_cols)
        .agg(ranked_tokens["token"].alias("tokens"))
        .where(F.size("tokens") >= min_overlap)
        .withColumn("family", xxhash64(F.slice(frequent_tokens, 1, FAMILY_HASHES)))
        .withColumn("class_id", lit(None).cast("bigint"))
    )


def _find_oversized_families(sets: DataFrame, group_sets: int) -> DataFrame:
    """Return the families that need more than one group, with their group counts."""
    required_groups = greatest(
        count("*") / group_sets, F.sum(F.size("tokens")) / GROUP_TOKENS
    )
    families = sets.groupBy("family").agg(ceil(required_groups).alias("n_groups"))
    return materialize(families.where("n_groups > 1"))


def _build_token_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = [
            TokenGroup.of_members(row.values).to_stored() for row in batch["members"]
        ]
        yield batch.drop_columns("members").append_column(
            "group", pa.array(groups, GROUP_TYPE)
        )


def _matrix(sets: DataFrame, min_percent: int, group_sets: int) -> DataFrame:
    """Materialize the token-group matrix. Groups that share a ``class_id`` need no comparison.

    If two sets share k tokens, the rarest shared token is at position k or later in both. It
    therefore appears in the ``probes`` of the larger set's group and in the ``keys`` of the other's.
    """

    def collect_rarest_tokens(is_smaller: bool) -> Column:
        start = _min_overlap(col("size"), min_percent, is_smaller)
        suffixes = collect_list(F.slice("tokens", start, F.size("tokens")))
        return array_distinct(flatten(suffixes))

    bucket = pmod(xxhash64("set_id"), coalesce("n_groups", lit(1))).alias("part")
    groups = (
        join_lookup(sets, _find_oversized_families(sets, group_sets), "family", "left")
        .groupBy("family", "class_id", bucket)
        .agg(
            F.min("set_id").alias("group_id"),
            collect_rarest_tokens(is_smaller=False).alias("probes"),
            collect_rarest_tokens(is_smaller=True).alias("keys"),
            collect_list(struct("set_id", "size", "copies", "tokens")).alias("members"),
        )
        .withColumn("class_id", coalesce("class_id", "group_id"))
    )
    schema = groups.drop("members").schema.add("group", from_arrow_type(GROUP_TYPE))
    return materialize(map_batches(groups, _build_token_groups, schema))


def _find_candidate_pairs(matrix: DataFrame) -> DataFrame:
    """Return cross-class (``query_id``, ``group_id``) pairs where a probe token matches a key."""
    probes = matrix.selectExpr(
        "explode(probes) AS token", "class_id AS own", "group_id AS asking"
    )
    keys = matrix.selectExpr("explode(keys) AS token", "class_id", "group_id")
    token_classes = keys.select("token", "class_id").distinct()
    cross_class_probes = _fanout_join(probes, token_classes, "token").where(
        "own != class_id"
    )
    return (
        _fanout_join(cross_class_probes, keys, ["token", "class_id"])
        .selectExpr(
            "least(asking, group_id) AS query_id",
            "greatest(asking, group_id) AS group_id",
        )
        .distinct()
    )


def _min_component_ids(
    adjacency: np.ndarray, row_ids: np.ndarray, col_ids: np.ndarray
) -> np.ndarray:
    """Return the minimum reachable id for each row, then each column, of an adjacency matrix."""
    while True:
        col_ids = np.minimum(
            col_ids, np.where(adjacency, row_ids[:, None], _NO_SET).min(axis=0)
        )
        next_row_ids = np.minimum(
            row_ids, np.where(adjacency, col_ids, _NO_SET).min(axis=1)
        )
        if np.array_equal(next_row_ids, row_ids):
            return np.concatenate([row_ids, col_ids])
        row_ids = next_row_ids


def _compare_groups(
    batches: Iterator[pa.RecordBatch], min_percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [np.empty((3, 0), np.int64)]
        for pair in zip(batch["queries"], batch["group"], strict=True):
            queries, group = map(TokenGroup.of_stored, pair)
            adjacency = group.search(queries, min_percent)
            if queries.set_ids[0] == group.set_ids[0]:
                adjacency = np.triu(adjacency, 1)
            if not adjacency.any():
                continue
            result_cols = [
                np.concatenate([queries.set_ids, group.set_ids]),
                _min_component_ids(adjacency, queries.set_ids, group.set_ids),
                np.concatenate([adjacency @ group.copies, queries.copies @ adjacency]),
            ]
            has_link = np.concatenate([adjacency.any(axis=1), adjacency.any(axis=0)])
            results.append(np.stack(result_cols)[:, has_link])
        yield pa.record_batch(
            list(np.hstack(results)), names=["set_id", "reaches", "n_links"]
        )


def _links(matrix: DataFrame, candidates: DataFrame, min_percent: int) -> DataFrame:
    """Compare each candidate pair of groups, and each group with itself.

    Returns one row per comparison and linked set, with the id of a connected set (``reaches``) and
    the link count from that comparison (``n_links``).
    """
    groups = matrix.select("group_id", "group")
    with_queries = _fanout_join(
        materialize(candidates), groups.toDF("query_id", "queries"), "query_id"
    )
    pairs = _fanout_join(with_queries, groups, "group_id").select("queries", "group")
    return materialize(
        map_batches(
            pairs.union(groups.select("group", "group")),
            partial(_compare_groups, min_percent=min_percent),
            "set_id bigint, reaches bigint, n_links bigint",
        )
    )


def _precluster_sets(sets: DataFrame, min_percent: int, group_sets: int) -> DataFrame:
    """Cluster most sets in oversized families in linear time, and regroup them by ``class_id``.

    Each family's first group is its representative. Other groups are compared only with their own
    representative, and the representatives are compared with each other.
    """
    oversized = _find_oversized_families(sets, group_sets).select("family")
    if oversized.isEmpty():
        return sets
    matrix = _matrix(
        join_lookup(sets, oversized, "family", "inner"), min_percent, group_sets
    )
    representatives = materialize(
        matrix.groupBy("family").agg(F.min("group_id").alias("group_id"))
    )
    intra_family_pairs = (
        join_lookup(
            matrix.selectExpr("family", "group_id AS query_id"),
            representatives,
            "family",
            "inner",
        )
        .select("query_id", "group_id")
        .where("query_id != group_id")
    )
    cross_family_pairs = _find_candidate_pairs(
        matrix.join(representatives, "group_id", "left_semi")
    )
    links = _links(matrix, intra_family_pairs.union(cross_family_pairs), min_percent)
    components = connected_components(links.select("set_id", "reaches")).toDF(
        "set_id", "class_id"
    )
    return materialize(
        sets.drop("class_id")
        .join(components, "set_id", "left")
        .withColumn("family", coalesce("class_id", "family"))
    )


def _find_all_links(
    sets: DataFrame, min_percent: int, count_links: bool, group_sets: int
) -> DataFrame:
    """Return links between sets and among each set's documents, in the schema of ``_links``."""
    candidate_sets = _filter_candidate_sets(sets, min_percent)
    if not count_links:
        candidate_sets = _precluster_sets(candidate_sets, min_percent, group_sets)
    matrix = _matrix(candidate_sets, min_percent, group_sets)
    meets_threshold = F.size("tokens") >= _min_overlap(
        col("size"), min_percent, is_smaller=True
    )
    intra_set_links = (
        sets.where(meets_threshold)
        .where("copies > 1")
        .selectExpr("set_id", "set_id", "copies - 1")
    )
    precluster_links = candidate_sets.where("class_id IS NOT NULL").selectExpr(
        "set_id", "class_id", "0"
    )
    return (
        _links(matrix, _find_candidate_pairs(matrix), min_percent)
        .union(intra_set_links)
        .union(precluster_links)
    )


@stored
def similarity_classes(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    count_links: bool = True,
    group_sets: int = GROUP_SETS,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A document's set contains its
    distinct shingles of ``shingle_words`` words, compared by 64-bit hash. A shorter text forms a
    single shingle.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
    its connected component) and ``n_links`` (the number of other documents linked to it). Counting
    links requires comparing all groups in a near-duplicate cluster pairwise. If ``count_links`` is
    false, that column is omitted and groups already known to be connected are not compared.

    Text that is null or has no words yields an empty set and no links. Text is never truncated, and
    the threshold is inclusive. Rows with a null id are dropped, and duplicate ids keep the
    lexicographically greatest text. Other columns are ignored. Empty input yields an empty result.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingles need at least one word, and the percentage must be 1 to 100"
        )
    texts = document_texts(documents)
    shingle_counts = materialize(count_distinct_shingles(texts, shingle_words))
    candidate_docs = materialize(
        find_shared_tokens(texts, shingle_words)
        .join(shingle_counts.toDF("doc_id", "size"), "doc_id")
        .where(F.size("tokens") >= _min_overlap(col("size"), min_percent))
        .withColumns({name: xxhash64(lit(name), "size", "tokens") for name in _DIGEST})
    )
    sets = materialize(
        candidate_docs.groupBy(*_DIGEST, "size").agg(
            F.min("doc_id").alias("set_id"),
            count("*").alias("copies"),
            first("tokens").alias("tokens"),
        )
    )
    links = _find_all_links(sets, min_percent, count_links, group_sets)
    components = connected_components(links.select("set_id", "reaches"))
    linked_sets = materialize(
        links.groupBy("set_id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(sets.select("set_id", *_DIGEST), "set_id")
        .join(components.toDF("set_id", "reaches"), "set_id", "left")
    )
    linked_docs = join_with_salt(
        candidate_docs.select("doc_id", *_DIGEST), linked_sets, _DIGEST, "inner"
    )
    doc_components = shingle_counts.join(linked_docs, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("reaches", "set_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
    return doc_components if count_links else doc_components.drop("n_links")
