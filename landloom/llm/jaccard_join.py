"""Exact Jaccard join on word shingles with grouped prefixes (Bouros, Ge and Mamoulis, 2012).

Similar sets must share one of their rarest shingles, known as the *prefix*. Documents with the same
size and prefix get the same filter results, so they are collapsed into one group. Groups are joined
on prefix shingles and pruned by the size and positional filters. The remaining candidate pairs are
expanded to their member documents and verified.

ASCII letters are lowercased. A text shorter than the shingle width becomes a single shingle.
Documents with no words or a null id match nothing. Rows that share an id are treated as one
document, which has the matches of all of its texts.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from landloom.llm.joins import join_group_stats, join_ids
from landloom.llm.shingles import (
    BITMAP_WORDS,
    OrderedSets,
    build_ordered_sets,
    prefix_length,
)
from landloom.operators.graph import connected_components
from landloom.operators.lineage import scratch_table_with_metrics, scratch_table
from landloom.operators.sizing import salt_join_sides

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# A shingle's bucket is hot if more than this many documents are outside its largest component.
HOT_BUCKET_THRESHOLD = 24
ROWS_PER_SALT = 500


def _members(ordered: OrderedSets) -> DataFrame:
    """Assign each set a ``group`` and a null ``component``, and drop its shared shingles."""
    return ordered.sets.drop("shared").withColumns(
        {
            "group": xxhash64("size", "prefix"),
            "private": prefix_length(col("size"), ordered.percent) - size("prefix"),
            "component": lit(None).cast("long"),
        }
    )


def _aggregate_groups(members: DataFrame, *extra_cols: str) -> DataFrame:
    aggs = count("*").alias("n"), F.min("doc_id").alias("leader")
    return members.groupBy("group", "component", *extra_cols).agg(*aggs)


def _build_postings(members: DataFrame, percent: int) -> DataFrame:
    """Build the inverted index: one row per group and prefix shingle that could yield a match.

    ``reach`` is the maximum size of a matching set if this is the first shingle they share.
    """
    groups = _aggregate_groups(members, "size", "private", "prefix")
    max_match_size = expr(
        f"(size - private - pos) * {100 + percent} DIV {percent} - size"
    )
    postings = groups.select("*", posexplode("prefix").alias("pos", "shingle"))
    postings = postings.withColumn("reach", max_match_size).drop(
        "prefix", "private", "pos"
    )
    # The smaller set of a matching pair always has reach >= size.
    min_size = expr("min(size) FILTER (WHERE reach >= size) AS least")
    shingle_stats = postings.groupBy("shingle").agg(min_size, F.sum("n").alias("total"))
    postings = postings.join(shingle_stats.filter("total > 1"), "shingle").filter(
        "reach >= least"
    )
    return scratch_table(postings.drop("least", "total"))


def _filter_unresolved_buckets(
    postings: DataFrame, crowded: int
) -> tuple[DataFrame, float]:
    """Return the postings of buckets not yet fully connected, and a bound on hot-bucket pairs.

    Adds ``total`` (the bucket's document count), ``is_crowded`` (the bucket is hot) and
    ``is_outside`` (the posting is not in the bucket's largest component).
    """
    largest = F.max(when(isnotnull("component"), struct("n", "component"))).alias(
        "main"
    )
    buckets = postings.groupBy("shingle", "component").agg(F.sum("n").alias("n"))
    buckets = buckets.groupBy("shingle").agg(F.sum("n").alias("total"), largest)
    n_outside = col("total") - coalesce("main.n", lit(0))
    flags = {
        "is_crowded": n_outside > crowded,
        "is_outside": expr("(component = main.component) IS NOT TRUE"),
    }
    postings = postings.join(buckets.filter(n_outside > 0), "shingle").withColumns(
        flags
    )
    max_pairs = F.sum(when(col("is_crowded"), col("n").cast("double") * n_outside))
    postings, metrics = scratch_table_with_metrics(postings, pairs=max_pairs)
    return postings.drop("main"), metrics["pairs"] or 0


def _not_connected() -> Column:
    return expr("(a.component = b.component) IS NOT TRUE")


def _candidate_pair_filter() -> Column:
    """Return the predicate for postings ``a`` and ``b`` of one shingle to be a candidate pair."""
    return _not_connected() & expr("a.size <= b.reach AND b.size <= a.reach")


def _as_join_side(rows: DataFrame, name: str, *keys: Column | str) -> DataFrame:
    return rows.select(*keys, struct("*").alias(name))


def _salted_join(
    a: DataFrame, b: DataFrame, key: str, rows: str, salt_by: str
) -> DataFrame:
    """Join on ``key``, salting ``b`` and replicating ``a`` to bound the work per task.

    ``rows`` names the column that holds the per-key row count. Both sides must have it.
    """
    n_salts = ceil(col(rows) / ROWS_PER_SALT)
    a = a.withColumn("salt", explode(sequence(lit(0), n_salts - 1))).drop(rows)
    return a.join(b.withColumn("salt", pmod(xxhash64(salt_by), n_salts)), [key, "salt"])


def _anchor_pairs(postings: DataFrame, members: DataFrame, turn: int) -> DataFrame:
    """Pair one anchor document per bucket with the other documents in that bucket.

    The first iteration picks the document with the fewest rarer shingles, which tends to be the
    original in a cluster of edited copies. Later iterations pick the anchor by hash.
    """
    rank = xxhash64("b.leader", lit(turn)) if turn else expr("b.reach / b.size")
    anchors = _as_join_side(postings.filter("is_outside"), "b", "shingle").groupBy(
        "shingle"
    )
    anchors = anchors.agg(max_by("b", struct(rank, "b.leader")).alias("b"))
    candidates = (
        _as_join_side(postings, "a", "shingle")
        .join(anchors, "shingle")
        .filter(_candidate_pair_filter())
    )
    candidates = candidates.selectExpr("a.group", "b.leader AS b").distinct()
    return (
        candidates.join(members, "group")
        .selectExpr("doc_id AS a", "b")
        .filter("a != b")
    )


def _remaining_pairs(
    postings: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Return all document pairs that pass the filters and are not yet connected."""
    outside_postings = _as_join_side(
        postings.filter("is_outside"), "a", "shingle", "total"
    )
    all_postings = _as_join_side(postings, "b", "shingle", "total")
    group_pairs = _salted_join(
        outside_postings, all_postings, "shingle", "total", "b.group"
    )
    is_canonical = expr(
        "NOT b.is_outside OR a.group < b.group OR (a.group = b.group AND a.n > 1)"
    )
    group_pairs = group_pairs.filter(is_canonical & _candidate_pair_filter())
    group_pairs = group_pairs.selectExpr("a.group AS own", "b.group", "b.n").distinct()

    left = group_pairs.join(
        _as_join_side(members, "a", col("group").alias("own")), "own"
    )
    right = _as_join_side(members, "b", "group").join(
        group_pairs.select("group", "n").distinct(), "group"
    )
    # Bitmap filter: each private shingle and each differing bit implies a shingle in only one set.
    xor_counts = (
        f"bit_count(a.bitmap[{i}] ^ b.bitmap[{i}])" for i in range(BITMAP_WORDS)
    )
    min_distance = expr(" + ".join(["a.private", "b.private", *xor_counts]))
    may_match = min_distance * (100 + percent) <= (100 - percent) * expr(
        "a.size + b.size"
    )
    pairs = _salted_join(left, right, "group", "n", "b.doc_id").filter(
        may_match & _not_connected()
    )
    sorted_ids = ["least(a.doc_id, b.doc_id) AS a", "greatest(a.doc_id, b.doc_id) AS b"]
    return pairs.filter("a.doc_id != b.doc_id").selectExpr(*sorted_ids).distinct()


def _verified(pairs: DataFrame, ordered: OrderedSets) -> DataFrame:
    """Materialize the pairs (a, b) that meet the Jaccard threshold, with their ``similarity``."""
    pairs = scratch_table(pairs)
    sets = ordered.sets.select("doc_id", "size", "shared")
    sets = join_ids(sets, pairs.selectExpr("explode(array(a, b))"), "left_semi")
    left = sets.toDF("a", "a_size", "a_shared")
    right = sets.toDF("b", "b_size", "b_shared")
    pairs, right = salt_join_sides(pairs, right, "b", xxhash64("a"), ROWS_PER_SALT)
    overlap_exprs = (
        "bigint(size(array_intersect(a_shared, b_shared))) common",
        "a_size + b_size sizes",
    )
    overlaps = (
        pairs.join(left, "a")
        .join(right, ["b", "salt"])
        .selectExpr("a", "b", *overlap_exprs)
    )
    is_similar = f"100 * common >= {ordered.percent} * (sizes - common)"
    edges = scratch_table(overlaps).filter(is_similar)
    return edges.selectExpr("a", "b", "common / (sizes - common) AS similarity")


def find_similar_pairs(ordered: OrderedSets) -> DataFrame:
    """Return all edges (a, b, similarity) between distinct sets, by ``original`` id with a < b.

    ``ordered.documents`` maps each document to its ``original``. A cluster of n near-duplicates
    has O(n^2) edges; ``assign_components`` finds its members without enumerating the edges.
    """
    members = _members(ordered)
    postings, _ = _filter_unresolved_buckets(
        _build_postings(members, ordered.percent), HOT_BUCKET_THRESHOLD
    )
    return _verified(_remaining_pairs(postings, members, ordered.percent), ordered)


def _find_spanning_edges(ordered: OrderedSets, crowded: int) -> DataFrame:
    """Return a subset of the edges that has the same connected components as the full graph.

    Pairs that are already connected need no verification. Hot buckets are therefore first compared
    against one anchor each, and their groups are split by the resulting components, for as long as
    that reduces the candidate count. All pairs still unconnected are then verified, with no cap.
    """
    members = labeled = _members(ordered)
    postings, n_pairs = _filter_unresolved_buckets(
        _build_postings(members, ordered.percent), crowded
    )
    cold = postings.filter("NOT is_crowded")
    hot = postings.filter("is_crowded")
    unsplit_postings = hot.selectExpr("group AS whole", "size", "shingle", "reach")
    edges, prev_n_pairs = [], math.inf
    while 0 < n_pairs < 0.9 * prev_n_pairs:
        pairs = _anchor_pairs(hot.filter("is_crowded"), labeled, turn=len(edges))
        edges.append(_verified(pairs, ordered))
        components = scratch_table(connected_components(reduce(DataFrame.union, edges)))
        labeled = members.drop("component").join(
            components.toDF("doc_id", "component"), "doc_id", "left"
        )
        labeled = labeled.withColumnRenamed("group", "whole")
        labeled = scratch_table(
            labeled.withColumn("group", xxhash64("whole", lit(0), "component"))
        )
        split_postings = unsplit_postings.join(
            _aggregate_groups(labeled, "whole"), "whole"
        ).drop("whole")
        prev_n_pairs, (hot, n_pairs) = n_pairs, _filter_unresolved_buckets(
            split_postings, crowded
        )
    if edges:
        labeled = labeled.withColumn("group", explode(array("whole", "group")))
    pairs = _remaining_pairs(cold.unionByName(hot), labeled, ordered.percent)
    return reduce(DataFrame.union, edges, _verified(pairs, ordered))


def assign_components(
    ordered: OrderedSets, crowded: int = HOT_BUCKET_THRESHOLD
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the lowest id connected to it."""
    documents = ordered.documents
    # Connect texts that share a doc_id so they end up in the same component.
    min_originals = documents.groupBy("doc_id").agg(F.min("original").alias("b"))
    same_id_edges = (
        documents.join(min_originals, "doc_id")
        .selectExpr("original AS a", "b")
        .filter("a != b")
    )
    edges = _find_spanning_edges(ordered, crowded).select("a", "b").union(same_id_edges)
    group_stats = documents.groupBy(col("original").alias("key")).agg(
        count("*").alias("n_rows")
    )
    group_stats = group_stats.join(
        connected_components(edges).toDF("key", "component"), "key"
    )
    return join_group_stats(documents, col("original"), group_stats, "link").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(link.component, original) AS component_id",
    )


def near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """Run ``assign_components`` on ``width``-word shingles with a ``percent`` Jaccard threshold."""
    return assign_components(build_ordered_sets(docs, width, percent))


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """Deduplicate ``docs``, keeping the rows with the lowest id in each component."""
    duplicates = near_duplicates(docs, width, percent).filter("doc_id != component_id")
    return join_ids(docs, duplicates.select("doc_id"), "left_anti")
