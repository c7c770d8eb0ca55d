"""Resolve candidate buckets into exact clusters without all-pairs comparison of large buckets.

In each round, a few leaders per bucket are compared with the members of other components and then
removed from the bucket. A bucket is resolved once its remaining members are connected. No edge that
affects the components is missed, and a large cluster needs only a few comparisons per member.

Two exact bounds keep comparisons cheap. Parity bitmaps, with one bit per shingle, prune most pairs
before their shingle sets are fetched. Between rounds, rare shingles are split into their own small
buckets; a set that narrowly misses a large cluster then has too few shingles left to match it.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import aggregate
from riskloom.llm import postings
from riskloom.llm.components import connected_components, with_root
from riskloom.llm.frames import filter_by_ids, join_aggregate, checkpoint_to_parquet
from riskloom.llm.ragged import Ragged
from riskloom.operators.sampling import uniform_draw

# The first round fully resolves a bucket with at most FIRST_OUTSIDERS members outside its largest
# component. Other buckets get INITIAL_LEADERS leaders. Both limits grow with every round.
FIRST_OUTSIDERS = 8
INITIAL_LEADERS = 1
GROWTH = 16

# Sentinel bucket for shingles that occur in only one set.
_UNSHARED = 0


def _meets_jaccard_threshold(overlap: str, size_sum: str, threshold_pct: int) -> str:
    """Return SQL for 100 * intersection >= threshold_pct * union, given the summed set sizes."""
    return f"{100 + threshold_pct}L * {overlap} >= {threshold_pct}L * ({size_sum})"


def _find_unresolved_buckets(
    members: DataFrame, max_outside_main: int, n_leaders: int
) -> DataFrame:
    """Return the members of multi-component buckets, flagging leaders and next-round members.

    If few enough members are outside the largest component, all of them become leaders, which
    resolves the bucket. Otherwise the leaders are a random sample plus the member with the fewest
    rare shingles, which is likely the original document.
    """
    central_expr = "min(struct(size - shareable AS n_rare, doc_id)) AS central"
    bucket_stats = aggregate(
        aggregate(
            members,
            ["bucket", "root"],
            "count(*) AS n",
            central_expr,
            "min(size) AS smallest",
        ),
        ["bucket"],
        "sum(n) AS total",
        "max(struct(n, root)) AS main",
        "min(central).doc_id AS central",
        "min(smallest) AS smallest",
    )
    is_last_round = f"total - main.n <= {max_outside_main}"
    random_expr = uniform_draw("doc_id", n_leaders, "leader")
    is_sampled = f"{random_expr} * total < {n_leaders - 1} OR doc_id = central"
    return join_aggregate(
        members, bucket_stats.where("total > main.n"), "bucket"
    ).selectExpr(
        *members.columns,
        "smallest",
        f"IF({is_last_round}, root != main.root, {is_sampled}) AS leads",
        f"NOT ({is_last_round} OR {is_sampled}) AS stays",
    )


def _count_rare_shingles(sets: DataFrame, max_doc_freq: int) -> DataFrame:
    """Count rare shingles as ``n`` per ``doc_id`` and ``bucket`` (the sets that contain them)."""
    n_shingles = sets.agg(F.sum(F.size("shingles"))).first()[0]
    n_shards = postings.choose_shard_count(sets.sparkSession, n_shingles)

    def shard_by_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_sets = Ragged.of_lists(batch["shingles"])
            order = np.argsort(batch_sets.values)
            sorted_shingles = batch_sets.values[order]
            occurrence = np.arange(len(order)) - np.searchsorted(
                sorted_shingles, sorted_shingles
            )
            # Cap postings to avoid hot keys: one over the limit already proves a shingle is common.
            keep = np.sort(order[occurrence <= max_doc_freq])
            shingle = batch_sets.values[keep]
            doc_id = batch["doc_id"].to_numpy()[batch_sets.owners[keep]]
            yield postings.group_by_shard(shingle % n_shards, shingle, doc_id)

    def shard_rare_by_document(shard: pa.Table) -> pa.Table:
        posting_lists = postings.build_posting_lists(*postings.flatten(shard))
        rare = posting_lists.take(np.flatnonzero(posting_lists.sizes <= max_doc_freq))
        bucket = np.where(rare.sizes > 1, postings.names(rare), _UNSHARED)[rare.owners]
        order = np.argsort(rare.values)
        doc_id = rare.values[order]
        return pa.table(
            postings.group_by_shard(
                postings.assign_shards(doc_id, n_shards), bucket[order], doc_id
            )
        )

    def count_postings(shard: pa.Table) -> pa.Table:
        table = pa.table(postings.flatten(shard), ["bucket", "doc_id"])
        counts = table.group_by(table.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        return counts.rename_columns({"count_all": "n"})

    shingle_shards = sets.mapInArrow(shard_by_shingle, postings.SCHEMA)
    doc_shards = shingle_shards.groupBy("shard").applyInArrow(
        shard_rare_by_document, postings.SCHEMA
    )
    return doc_shards.groupBy("shard").applyInArrow(
        count_postings, "bucket long, doc_id long, n long"
    )


def _split_by_rare_shingles(
    members: DataFrame,
    sets: DataFrame,
    roots: DataFrame,
    max_doc_freq: int,
    threshold_pct: int,
) -> DataFrame:
    """Add buckets for sets sharing a rare shingle, and prune old members that can no longer match.

    The old buckets only need to find pairs that share no rare shingle, so rare shingles do not
    count as ``shareable`` there. Nothing is subtracted for an id with multiple sets.
    """
    member_sets = filter_by_ids(sets, members.select("doc_id"), "left_semi")
    rare_counts = checkpoint_to_parquet(_count_rare_shingles(member_sets, max_doc_freq))
    sizes = member_sets.selectExpr("doc_id", "bigint(size(shingles)) AS size")
    doc_stats = aggregate(
        rare_counts.unionByName(sizes, allowMissingColumns=True),
        ["doc_id"],
        "IF(count(size) = 1, sum(n), 0) AS n_rare",
        f"IF(count(size) = 1, sum(IF(bucket = {_UNSHARED}, n, 0)), 0) AS n_unshared",
        "collect_set(size) AS sizes",
    )
    doc_stats = checkpoint_to_parquet(with_root(doc_stats, roots, "doc_id", "root"))
    columns = ("bucket", "doc_id", "size", "root")
    shareable_expr = "least(shareable, size - n_rare)"
    old_members = members.drop("root").join(doc_stats, "doc_id")
    old_members = old_members.where(
        _meets_jaccard_threshold(shareable_expr, "size + smallest", threshold_pct)
    )
    new_members = rare_counts.where(f"bucket != {_UNSHARED}").join(doc_stats, "doc_id")
    new_members = new_members.withColumn("size", F.explode("sizes"))
    return old_members.selectExpr(*columns, f"{shareable_expr} AS shareable").union(
        new_members.selectExpr(*columns, "size - n_unshared AS shareable")
    )


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    return pairs.join(values.toDF("a", "x"), "a").join(values.toDF("b", "y"), "b")


def _explode_pair_ids(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(a, b)) AS doc_id")


def _find_candidate_pairs(
    members: DataFrame, parities: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return cross-component leader-member pairs that pass the overlap and parity bounds."""
    leader_expr = "struct(doc_id, size, shareable, root) AS leader"
    leaders = members.where("leads").selectExpr("bucket", leader_expr)
    may_match = _meets_jaccard_threshold(
        "least(shareable, leader.shareable)", "size + leader.size", threshold_pct
    )
    pairs = (
        members.join(leaders, "bucket")
        .where(f"root != leader.root AND {may_match}")
        .selectExpr(
            "least(doc_id, leader.doc_id) AS a",
            "greatest(doc_id, leader.doc_id) AS b",
            f"(size + leader.size) * {100 - threshold_pct} DIV {100 + threshold_pct} AS most_differences",
        )
        .distinct()
    )
    # Once XOR-folded to the same length, the bitmaps' Hamming distance is a lower bound on the
    # size of the sets' symmetric difference.
    n_words = "least(size(x), size(y))"
    folded_xor = f"""aggregate(sequence(i, greatest(size(x), size(y)) - 1, {n_words}), 0L,
        (word, j) -> word ^ coalesce(get(x, j), 0L) ^ coalesce(get(y, j), 0L))"""
    hamming = f"aggregate(sequence(0, {n_words} - 1), 0L, (n, i) -> n + bit_count({folded_xor}))"
    candidates = _join_pair_values(pairs, parities).where(
        f"{hamming} <= most_differences"
    )
    return checkpoint_to_parquet(candidates.select("a", "b"))


def _filter_similar_pairs(
    pairs: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    pairs_with_sets = _join_pair_values(
        pairs, filter_by_ids(sets, _explode_pair_ids(pairs), "left_semi")
    )
    is_similar = _meets_jaccard_threshold(
        "size(array_intersect(x, y))", "size(x) + size(y)", threshold_pct
    )
    return pairs_with_sets.where(is_similar).select("a", "b")


def resolve_buckets(
    members: DataFrame,
    known_edges: DataFrame,
    parities: DataFrame,
    fetch_sets: Callable[[DataFrame], DataFrame],
    threshold_pct: int,
) -> DataFrame:
    """Return the :func:`connected_components` of known edges and all similar pairs in each bucket.

    ``members`` has ``bucket``, ``doc_id`` and ``size``. ``fetch_sets`` is called once, to load the
    ``shingles`` of the ids that ``parities`` and the first round cannot rule out.
    """
    members = members.selectExpr("*", "size AS shareable", "doc_id AS root")
    roots = known_edges
    sets = None
    max_outside_main = FIRST_OUTSIDERS
    n_leaders = INITIAL_LEADERS
    while True:
        members = checkpoint_to_parquet(
            _find_unresolved_buckets(
                checkpoint_to_parquet(members), max_outside_main, n_leaders
            )
        )
        candidates = _find_candidate_pairs(members, parities, threshold_pct)
        remaining = members.where("stays")
        if sets is None:
            sets = fetch_sets(
                checkpoint_to_parquet(
                    _explode_pair_ids(candidates)
                    .union(remaining.select("doc_id"))
                    .distinct()
                )
            )
        roots = connected_components(
            roots.union(_filter_similar_pairs(candidates, sets, threshold_pct))
        )
        if not remaining.count():
            return roots
        n_leaders *= GROWTH
        max_outside_main = max(max_outside_main, 3 * n_leaders)
        members = _split_by_rare_shingles(
            remaining, sets, roots, n_leaders, threshold_pct
        )
