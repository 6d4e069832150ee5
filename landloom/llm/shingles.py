"""Build word shingle sets sorted by ascending document frequency across the corpus.

Prefix filtering needs a global ordering, and is most selective when rare shingles come first.
Shingles are 64-bit hashes. They are counted in two steps to avoid skew from hot keys:

1. Shingles that are frequent within a text block are aggregated, and the top ones are broadcast.
2. The rest are shuffled in batches to shards, which count them and return a one-byte frequency
   level for each.

A shingle that occurs in only one document is *private*. Private shingles sort first and never
match, so only their count is stored, and documents whose prefix is entirely private are pruned.
"""

import math
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, struct, when

from landloom.kernels.ragged import run_starts
from landloom.llm.blocks import (
    to_byte_buffer,
    from_bytes,
    map_blocks,
    splitmix64,
    split_words,
    start_offsets,
    sum_runs,
    iter_text_blocks,
    sanitized_text,
)
from landloom.llm.joins import join_group_stats, join_ids
from landloom.llm.parcels import ShuffleCodec, bundle, map_shards, run_length_encode
from landloom.operators.lineage import scratch_table_with_metrics, scratch_table

SHINGLES_PER_SHARD = 3_000_000
# Minimum document frequency within one block for a shingle to be a broadcast candidate.
COMMON_MIN_BLOCK_COUNT = 8
MAX_COMMON_SHINGLES = 500_000
BITMAP_WORDS = 4

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Level offset that makes broadcast shingles sort after all shingles counted in shards.
_COMMON_LEVEL = 128
# A request holds a document's shingles for one shard; the response holds their frequency levels.
_DOCUMENT_FIELDS = {"doc_ids": np.int64, "variants": np.int32, "counts": np.int64}
_REQUEST_FIELDS = _DOCUMENT_FIELDS | {"items": np.uint32}
_RESPONSE_FIELDS = _DOCUMENT_FIELDS | {"items": np.uint8, "senders": np.int64}


class OrderedSets(NamedTuple):
    """Input to a prefix-filter join with a similarity threshold of ``percent``.

    ``documents`` has (doc_id, size, original) for each input row, where ``original`` is the lowest
    id with an identical set. ``sets`` has one row per original that may have a match: doc_id, size,
    its sorted ``shared`` shingles, the subset of them in its ``prefix``, and their ``bitmap``.
    """

    documents: DataFrame
    sets: DataFrame
    percent: int


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles as one flat array, and the count per text."""
    vocabulary, codes, n_words = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    padded = np.insert(word_hashes[codes], np.repeat(np.cumsum(n_words), width - 1), 0)
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    starts = start_offsets(counts)
    index_shifts = np.repeat(start_offsets(n_words + width - 1) - starts, counts)
    shingles = rolling_hashes[np.arange(len(index_shifts)) + index_shifts]
    for start, count in zip(starts.tolist(), counts.tolist()):
        shingles[start : start + count].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[starts[counts > 0]] = True
    return shingles[is_first], sum_runs(is_first, counts)


def _hash_sets(
    shingles: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 96-bit fingerprint per set. The 32-bit ``variant`` separates rows sharing an id."""
    variant = sum_runs(splitmix64(shingles).view(np.int64), sizes).astype(np.int32)
    return sum_runs(shingles.view(np.int64), sizes), variant


def _frequency_level(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to one-byte log-scale levels. Only a count of 1 maps to level 0."""
    return np.ceil(2 * np.log2(counts, dtype=np.float32)).astype(np.uint8)


def _lookup_common_levels(shingles: np.ndarray, common_bc: Broadcast) -> np.ndarray:
    """Look up each shingle's level in the broadcast table, returning 0 if it is absent."""
    common_shingles, levels = common_bc.value
    if not len(common_shingles):
        return np.zeros(len(shingles), np.uint8)
    indices = np.minimum(
        np.searchsorted(common_shingles, shingles), len(common_shingles) - 1
    )
    return levels[indices] * (common_shingles[indices] == shingles)


def _top_shingles(
    counts_df: DataFrame, max_shingles: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``max_shingles`` most frequent shingles, sorted by hash, and their levels."""
    levels_df = scratch_table(
        counts_df.groupBy("shingle").agg(expr("ceil(2 * log2(sum(n))) AS level"))
    )
    level_sizes = sorted(levels_df.groupBy("level").count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in level_sizes)
    top_levels = [
        level
        for (level, _), total in zip(level_sizes, running_totals)
        if total <= max_shingles
    ]
    top_table = levels_df.filter(col("level").isin(top_levels)).toArrow()
    shingles = top_table["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], _COMMON_LEVEL + top_table["level"].to_numpy()[order].astype(
        np.uint8
    )


def _compute_set_stats(texts_df: DataFrame, width: int, max_common_shingles: int):
    """Return each set's size and digest, the total size, and a broadcast of common shingles."""
    column_names = ("doc_id", "size", "digest", "variant", "shingle", "n")

    def make_batch(n_rows, **columns):
        arrays = (columns.get(name, pa.nulls(n_rows)) for name in column_names)
        return pa.record_batch(
            [pa.array(array).cast(pa.int64()) for array in arrays], list(column_names)
        )

    def compute_block_stats(batches):
        for block in iter_text_blocks(batches):
            shingles, sizes = shingle_sets(block["text"], width)
            doc_ids, (digest, variant) = block["doc_id"], _hash_sets(shingles, sizes)
            yield make_batch(
                len(sizes), doc_id=doc_ids, size=sizes, digest=digest, variant=variant
            )
            distinct_shingles, counts = run_length_encode(
                np.sort(shingles).view(np.int64)
            )
            frequent_idx = np.flatnonzero(counts >= COMMON_MIN_BLOCK_COUNT)
            yield make_batch(
                len(frequent_idx),
                shingle=distinct_shingles[frequent_idx],
                n=counts[frequent_idx],
            )

    stats_df = map_blocks(
        texts_df,
        compute_block_stats,
        ", ".join(f"{name} long" for name in column_names),
    )
    stats_df, metrics = scratch_table_with_metrics(stats_df, total=F.sum("size"))
    common_lookup = _top_shingles(stats_df.filter("n IS NOT NULL"), max_common_shingles)
    doc_stats_df = stats_df.filter("size IS NOT NULL").drop("shingle", "n")
    return (
        doc_stats_df,
        metrics["total"] or 0,
        texts_df.sparkSession.sparkContext.broadcast(common_lookup),
    )


def _levels_to_binary(levels: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return from_bytes(levels, np.append(start_offsets(sizes), len(levels)))


def _compute_frequency_levels(
    texts_df: DataFrame, width: int, common_bc: Broadcast, n_shards: int
) -> DataFrame:
    """Return non-broadcast shingle ``levels`` and the ``private`` count per (doc_id, variant)."""
    request_codec = ShuffleCodec(n_shards, _REQUEST_FIELDS)
    response_codec = ShuffleCodec(n_shards, _RESPONSE_FIELDS)

    def build_requests(batches):
        for block in iter_text_blocks(batches):
            shingles, sizes = shingle_sets(block["text"], width)
            doc_ids, (_, variants) = block["doc_id"].to_numpy(), _hash_sets(
                shingles, sizes
            )
            is_rare = _lookup_common_levels(shingles, common_bc) == 0
            doc_idx = np.repeat(np.arange(len(sizes)), sizes)[is_rare]
            shingles = shingles[is_rare]
            # The high 32 bits of a hash select the shard, and the low 32 bits are its key there.
            # A key collision only overestimates the frequency of the colliding shingles.
            shard_ids = (shingles >> 32) * n_shards >> 32
            target_shards, row_idx, counts, keys = bundle(
                shard_ids, doc_idx, shingles.astype(np.uint32)
            )
            yield from request_codec.send(
                target_shards, doc_ids[row_idx], variants[row_idx], counts, keys
            )

    def build_responses(shard_id, messages):
        doc_ids, variants, counts, keys = request_codec.read_all(messages)
        order = np.argsort(keys)
        levels = np.empty(len(keys), np.uint8)
        _, frequencies = run_length_encode(keys[order])
        levels[order] = np.repeat(_frequency_level(frequencies), frequencies)
        target_shards = splitmix64(doc_ids + variants) % n_shards
        return response_codec.send(
            target_shards,
            doc_ids,
            variants,
            counts,
            levels,
            np.full(len(doc_ids), shard_id),
        )

    def merge_responses(_, messages):
        doc_ids, variants, counts, levels, source_shards = response_codec.read_all(
            messages
        )
        order = np.lexsort((source_shards, variants, doc_ids))
        # Deduplicate responses, since each shard responds once per copy of a duplicate row.
        order = order[run_starts(source_shards[order], variants[order], doc_ids[order])]
        levels, offsets = to_byte_buffer(_levels_to_binary(levels, counts).take(order))
        group_starts = np.flatnonzero(run_starts(variants[order], doc_ids[order]))
        sizes = np.diff(offsets[group_starts], append=len(levels))
        yield pa.record_batch(
            {
                "doc_id": doc_ids[order[group_starts]],
                "variant": variants[order[group_starts]].astype(np.int64),
                "levels": _levels_to_binary(levels, sizes),
                "private": sum_runs(levels == 0, sizes),
            }
        )

    requests_df = request_codec.delivered(
        map_blocks(texts_df, build_requests, request_codec.schema)
    )
    responses_df = response_codec.delivered(
        map_shards(requests_df, n_shards, build_responses, response_codec.schema)
    )
    schema = "doc_id long, variant long, levels binary, private long"
    return map_shards(responses_df, n_shards, merge_responses, schema)


def prefix_length(size: Column, percent: int) -> Column:
    """Return the prefix length that guarantees overlap with any set at least ``percent`` similar."""
    return floor(size * (100 - percent) / 100) + 1


def _order_shingles(
    candidates_df: DataFrame, width: int, common_bc: Broadcast
) -> DataFrame:
    """Recompute each candidate's shingles and sort the shared ones by (level, hash)."""

    def sort_shingles(batches):
        for block in iter_text_blocks(batches):
            shingles, sizes = shingle_sets(block["text"], width)
            matches_variant = (
                _hash_sets(shingles, sizes)[1] == block["variant"].to_numpy()
            )
            block = block.filter(matches_variant)
            shingles = shingles[np.repeat(matches_variant, sizes)]
            sizes = sizes[matches_variant]
            levels = _lookup_common_levels(shingles, common_bc)
            levels[levels == 0] = to_byte_buffer(block["levels"].fill_null(b""))[0]
            doc_idx = np.repeat(np.arange(len(sizes)), sizes)
            is_shared = levels > 0
            doc_idx = doc_idx[is_shared]
            shingles = shingles[is_shared]
            levels = levels[is_shared]
            shared = shingles[np.argsort(doc_idx << 8 | levels, kind="stable")].view(
                np.int64
            )
            offsets = np.searchsorted(doc_idx, np.arange(len(sizes) + 1)).astype(
                np.int32
            )
            n_bits = 64 * BITMAP_WORDS
            parity = (
                np.bincount(
                    doc_idx * n_bits + shared % n_bits, minlength=len(sizes) * n_bits
                )
                & 1
            )
            bitmap_offsets = np.arange(len(sizes) + 1, dtype=np.int32) * BITMAP_WORDS
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "size": sizes,
                    "shared": pa.ListArray.from_arrays(offsets, shared),
                    "bitmap": pa.ListArray.from_arrays(
                        bitmap_offsets, np.packbits(parity).view(np.int64)
                    ),
                }
            )

    schema = "doc_id long, size long, shared array<long>, bitmap array<long>"
    return map_blocks(
        candidates_df.select("doc_id", "variant", "levels", "text"),
        sort_shingles,
        schema,
    )


def build_ordered_sets(
    docs: DataFrame,
    width: int,
    percent: int,
    shingles_per_shard: int = SHINGLES_PER_SHARD,
    max_common_shingles: int = MAX_COMMON_SHINGLES,
) -> OrderedSets:
    """Build ``width``-word shingle sets for a prefix-filter join at ``percent`` similarity."""
    texts_df = docs.select(docs["doc_id"].cast("long"), sanitized_text())
    doc_stats_df, total_shingles, common_bc = _compute_set_stats(
        texts_df, width, max_common_shingles
    )
    texts_df = texts_df.dropna()
    is_matchable = col("doc_id").isNotNull() & (col("size") > 0)
    set_key = when(is_matchable, struct("size", "digest", "variant"))
    set_groups = doc_stats_df.filter(is_matchable).groupBy(set_key.alias("key"))
    set_groups = set_groups.agg(
        F.count("*").alias("n_rows"), F.min("doc_id").alias("doc_id")
    )
    doc_stats_df = join_group_stats(
        doc_stats_df, set_key, set_groups.filter("n_rows > 1"), "copy"
    )
    original_id = coalesce("copy.doc_id", "doc_id").alias("original")

    levels_df = _compute_frequency_levels(
        texts_df,
        width,
        common_bc,
        max(math.ceil(total_shingles / shingles_per_shard), 1),
    )
    candidates_df = set_groups.select("doc_id", "key.*").join(
        levels_df, ["doc_id", "variant"], "left"
    )
    prefix_size = prefix_length(col("size"), percent)
    candidates_df = scratch_table(
        candidates_df.filter(coalesce("private", lit(0)) < prefix_size)
    )
    candidates_df = join_ids(
        texts_df, candidates_df.select("doc_id"), "left_semi"
    ).join(candidates_df, "doc_id")
    sets_df = _order_shingles(candidates_df.distinct(), width, common_bc)
    n_private = col("size") - F.size("shared")
    sets_df = sets_df.withColumn(
        "prefix", F.slice("shared", 1, (prefix_size - n_private).cast("int"))
    )
    return OrderedSets(
        doc_stats_df.select("doc_id", "size", original_id),
        scratch_table(sets_df),
        percent,
    )
