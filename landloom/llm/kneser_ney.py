"""A sharded, interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998).

The count tables grow with the training text, so no single process holds them all. A trigram
(u, v, w) is sharded by its middle word v, so one shard has everything P(w | u, v) needs: the counts
for the context (u, v) and the continuation counts for the context v. Scoring joins the documents'
trigrams to those shards. Words and n-grams are identified by 64-bit hashes, and none are pruned.
The unigram level backs off to a byte-bigram spelling model, which scores out-of-vocabulary words.
Only that model, the discounts and the shard layout, all of fixed size, are broadcast.

A word's surprisal is the sum of three terms, each computed where its data is located: the spelling
surprisal, on the map side with the text; a unigram adjustment, on the shard where it is the middle
word; and a context adjustment. For the last term, each bigram stores its last word's surprisal.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby, pairwise, product, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    exp,
    explode,
    expr,
    lit,
    octet_length,
    percentile_approx,
    sequence,
    when,
)

from landloom.folders import temporary_folder
from landloom.kernels.ragged import run_starts
from landloom.llm.blocks import (
    map_blocks,
    splitmix64,
    split_words,
    start_offsets,
    sum_runs,
    iter_text_blocks,
    sanitized_text,
)
from landloom.llm.parcels import (
    ShuffleCodec,
    bundle,
    coalesce_batches,
    map_shards,
    run_length_encode,
)
from landloom.llm.vocabulary import (
    NUM_BYTE_BIGRAMS,
    ECHO,
    SURPRISAL_SCALE,
    START,
    extract_byte_bigrams,
    encode_texts,
    fit_byte_bigram_model,
    fit_vocabulary,
    hash_words,
    lag_within_texts,
    compute_spelling_surprisal,
    to_surprisal,
)
from landloom.operators.lineage import tidy_scratch_table

TRAINING_WORDS_PER_SHARD = 2_000_000
SCORED_BYTES_PER_TASK = 64 << 20
# Trigrams are several times larger than their source text. To limit shuffle size, documents are
# scored in separate doc_id ranges, and each range queries the shards in multiple passes.
NUM_SCORING_RANGES = 3
SCORING_PASSES = 4
# Each shard is aggregated, stored and queried in this many splits to keep working arrays small.
SPLITS_PER_SHARD = 4
# Trigrams a task buffers before flushing. Larger payloads repeat more words, so they pack better.
TRIGRAMS_PER_FLUSH = 400_000
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Number of hash buckets used to assign words to shards. Counts are still tracked per word.
_NUM_BUCKETS = 1 << 16
# An n-gram is a row (u, v, w) of token ids. Bigrams set u to START; unigrams set both u and w.
_NGRAM_DTYPE = np.dtype((np.int64, 3))
_COUNT_FIELDS = {"grams": _NGRAM_DTYPE, "counts": np.int64, "surprise": np.int64}
# A request holds one document's trigrams for one shard, plus the spelling surprisal of its words.
_REQUEST_FIELDS = dict.fromkeys(("doc_ids", "surprise", "counts"), np.int64) | {
    "items": _NGRAM_DTYPE
}
_RESPONSE_FIELDS = dict.fromkeys(("doc_ids", "n_words", "surprise"), np.int64)


def _bucket(token_ids: np.ndarray) -> np.ndarray:
    return token_ids & (_NUM_BUCKETS - 1)


@dataclass(frozen=True)
class Sharding:
    """Range-partitions the hash buckets into equal-sized shards by cumulative word count.

    A frequent middle word therefore spans several shards, selected by the preceding word's hash.
    """

    counts: np.ndarray
    words_per_shard: int

    @property
    def shards(self) -> int:
        return int(self.counts.sum()) // self.words_per_shard + 1

    @property
    def pieces(self) -> int:
        return int(self.counts.sum()) * SPLITS_PER_SHARD // self.words_per_shard + 1

    @property
    def post(self) -> ShuffleCodec:
        return ShuffleCodec(self.shards, _COUNT_FIELDS)

    def piece_at(
        self, middle_ids: np.ndarray, fraction: np.ndarray | float
    ) -> np.ndarray:
        """Return the split located ``fraction`` of the way through each middle word's range."""
        bucket = _bucket(middle_ids)
        offset = (self.counts[bucket] * fraction).astype(np.int64)
        return (
            (start_offsets(self.counts)[bucket] + offset)
            * SPLITS_PER_SHARD
            // self.words_per_shard
        )

    def at(self, middle_ids: np.ndarray, fraction: np.ndarray | float) -> np.ndarray:
        return self.piece_at(middle_ids, fraction) // SPLITS_PER_SHARD

    def piece_of_trigrams(self, grams: np.ndarray) -> np.ndarray:
        return self.piece_at(grams[:, 1], _bucket(grams[:, 0]) / _NUM_BUCKETS)

    def of_trigrams(self, grams: np.ndarray) -> np.ndarray:
        return self.piece_of_trigrams(grams) // SPLITS_PER_SHARD


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. ``trigrams`` holds raw counts; ``bigrams``, continuation counts and unigrams.

    ``left_over`` is the backoff weight from the unigram level to the ``spelling`` model.
    """

    spelling: np.ndarray
    sharding: Sharding
    trigrams: DataFrame
    bigrams: DataFrame
    discounts: dict[int, np.ndarray]
    left_over: float


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the counts-of-counts for 0 to 4."""
    n = counts_of_counts
    if n[1:5].all():
        y = n[1] / (n[1] + 2 * n[2])
        estimates = [
            count - (count + 1) * y * n[count + 1] / n[count] for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0.0, *estimates])
    return np.array([0.0, *FALLBACK_DISCOUNTS])


class _HashTable:
    """A sorted hash-to-value map. Hashes are uniform, so their top bits index where to probe."""

    def __init__(self, chunks: list[tuple[np.ndarray, np.ndarray]], default: float):
        """Build the table from (hashes, values) chunks. Clears ``chunks`` to free memory."""
        chunks.append(([np.iinfo(np.int64).max], [default]))
        self.keys, self.values = map(np.concatenate, zip(*chunks))
        chunks.clear()
        self.values = self.values[np.argsort(self.keys)]
        self.keys.sort()
        self.default, self.bits = default, len(self.keys).bit_length()
        slot_sizes = np.bincount(self._slots(self.keys))
        self.starts = start_offsets(slot_sizes).astype(
            np.min_scalar_type(len(self.keys))
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> (64 - self.bits)) + (1 << (self.bits - 1))

    def look_up(self, queries: np.ndarray) -> np.ndarray:
        positions = self.starts[self._slots(queries)].astype(np.int64)
        pending = np.flatnonzero(self.keys[positions] < queries)
        for _ in range(3):
            positions[pending] += 1
            pending = pending[self.keys[positions[pending]] < queries[pending]]
        positions[pending] = np.searchsorted(self.keys, queries[pending])
        return np.where(
            self.keys[positions] == queries, self.values[positions], self.default
        )


def _hash_ngrams(grams: np.ndarray) -> np.ndarray:
    """Return one hash per row of token ids."""
    keys = grams[:, 0]
    for token_ids in grams.T[1:]:
        keys = splitmix64(~keys).view(np.int64) + token_ids
    return keys


class _NgramTable:
    """Discounted probabilities and per-context backoff weights for the n-grams of one order.

    Each split is (n-grams, counts, scale) and must contain complete contexts. Probabilities are
    stored divided by ``scale``, which may vary per n-gram.
    """

    def __init__(self, splits: Iterable[Sequence[np.ndarray]], discounts: np.ndarray):
        backoff_weights, discounted = [], []

        def add_split(grams, counts, scale):
            discount = discounts[np.minimum(counts, 3)]
            contexts, context_idx = np.unique(
                _hash_ngrams(grams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_idx, counts)
            backoff_weights.append(
                (contexts, np.bincount(context_idx, discount) / totals)
            )
            discounted.append(
                (_hash_ngrams(grams), (counts - discount) / totals[context_idx] / scale)
            )

        for split in splits:
            add_split(*split)
        self.left_over = _HashTable(backoff_weights, 1.0)
        self.discounted = _HashTable(discounted, 0.0)

    def interpolate(self, grams: np.ndarray, lower_order: np.ndarray) -> np.ndarray:
        backoff_weight = self.left_over.look_up(_hash_ngrams(grams[:, :-1]))
        return (
            self.discounted.look_up(_hash_ngrams(grams)) + backoff_weight * lower_order
        )


def _stack_ngrams(u, v, w) -> np.ndarray:
    return np.stack(np.broadcast_arrays(u, v, w)).T


def _trigrams(token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    prev_ids = lag_within_texts(token_ids, lengths, START)
    return _stack_ngrams(
        lag_within_texts(prev_ids, lengths, START), prev_ids, token_ids
    )


class _SumAccumulator:
    """Sums (keys, values, ...) chunks by key, compacting periodically to limit memory use.

    A key is an integer or an n-gram.
    """

    def __init__(self, max_buffered_keys: int = 1_000_000):
        self.keys_at_once = max_buffered_keys
        self.held = []
        self.waiting = 0

    def add(self, part: Sequence[np.ndarray]) -> None:
        if self.waiting > self.keys_at_once:
            self.held = [self.take()]
        self.held.append(part)
        self.waiting += len(part[0])

    def take(self) -> list[np.ndarray]:
        """Return the accumulated sums and reset the accumulator."""
        if not self.held:
            return []
        keys, *values = map(np.concatenate, zip(*self.held))
        self.held, self.waiting = [], 0
        sort_keys = _hash_ngrams(keys) if keys.ndim > 1 else keys
        sort_idx = np.argsort(sort_keys)
        run_lengths = run_length_encode(sort_keys[sort_idx])[1]
        values = [sum_runs(arr[sort_idx], run_lengths) for arr in values]
        return [keys[sort_idx[start_offsets(run_lengths)]], *values]


def _sum_by_key(chunks: Iterable) -> list[np.ndarray]:
    accumulator = _SumAccumulator()
    for chunk in chunks:
        accumulator.add(chunk)
    return accumulator.take()


def _argsort_by_context(grams: np.ndarray) -> np.ndarray:
    return np.argsort(grams[:, 1] << 32 | grams[:, 0] & 0xFFFFFFFF)


def _argsort_by_last_word(grams: np.ndarray) -> np.ndarray:
    return np.argsort(grams[:, 2])


def _summed(
    partial_counts: DataFrame,
    sharding: Sharding,
    get_split: Callable,
    argsort: Callable,
    get_span: Callable | None = None,
) -> DataFrame:
    """Sum the partial counts in each shard and emit payloads of one split (``piece``) each.

    ``argsort(grams)`` groups equal words together to save space. ``get_span(grams)`` returns how
    many additional splits need each n-gram; each distinct span (``reach``) gets its own payload.
    """
    codec = sharding.post

    def encode_split(shard, grams, *values):
        sort_idx = argsort(grams)
        split_id = pa.array(get_split(grams[:1]))
        spans = get_span(grams)[sort_idx] if get_span else np.zeros_like(sort_idx)
        for span in np.flatnonzero(np.bincount(spans)):
            indices = sort_idx[spans == span]
            payload = codec.parcel(shard, *(arr[indices] for arr in (grams, *values)))
            yield payload.append_column("piece", split_id).append_column(
                "reach", pa.array([span])
            )

    def merge_counts(shard, payloads):
        accumulators = defaultdict(
            lambda: _SumAccumulator(sharding.words_per_shard // SPLITS_PER_SHARD)
        )
        for arrays in map(codec.read, payloads):
            split_ids = get_split(arrays[0]) % SPLITS_PER_SHARD
            for split_id in range(SPLITS_PER_SHARD):
                if len(indices := np.flatnonzero(split_ids == split_id)):
                    accumulators[split_id].add([arr[indices] for arr in arrays])
        for accumulator in accumulators.values():
            yield from encode_split(shard, *accumulator.take())

    schema = f"{codec.schema}, piece long, reach long"
    return map_shards(
        codec.delivered(partial_counts), codec.shards, merge_counts, schema
    )


def _histogram(rows: DataFrame, extract_values, size: int) -> np.ndarray:
    """Count each value below ``size`` in the arrays yielded by ``extract_values(batches)``."""

    def count_partition(batches):
        counts = np.zeros(size, np.int64)
        for values in extract_values(batches):
            counts += np.bincount(values[values < size], minlength=size)
        yield pa.record_batch(
            {"number": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    totals = (
        map_blocks(rows, count_partition, "number long, n long")
        .groupBy("number")
        .sum("n")
        .toArrow()
    )
    histogram = np.zeros(size, np.int64)
    histogram[totals[0].to_numpy()] = totals[1].to_numpy()
    return histogram


def _count_ngrams(
    texts: DataFrame, sharding: Sharding, temp_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return trigram counts sharded by middle word and continuation counts sharded by last word.

    The continuation counts are materialized in ``temp_dir``.
    """
    codec = sharding.post

    def count_occurrences(grams):
        grams, counts = _sum_by_key([(grams, np.ones(len(grams), np.int64))])
        return grams, counts, np.zeros_like(counts)

    def count_trigrams(batches):
        chunks = (
            [_trigrams(*encode_texts(block["text"]))]
            for block in iter_text_blocks(batches)
        )
        for grams, *values in starmap(
            count_occurrences, coalesce_batches(chunks, TRIGRAMS_PER_FLUSH)
        ):
            yield from codec.send(sharding.of_trigrams(grams), grams, *values)

    def count_continuations(batches):
        for grams, _, _ in _decode_shards(batches, codec):
            grams[:, 0] = START
            grams, counts, zeros = count_occurrences(grams)
            sort_idx = _argsort_by_last_word(grams)
            yield from codec.send(
                grams[sort_idx, 2] % codec.shards,
                grams[sort_idx],
                counts[sort_idx],
                zeros,
            )

    partial_counts = map_blocks(texts, count_trigrams, codec.schema)
    trigrams = tidy_scratch_table(
        _summed(
            partial_counts, sharding, sharding.piece_of_trigrams, _argsort_by_context
        )
    )
    partial_counts = map_blocks(trigrams, count_continuations, codec.schema)
    bigrams = _summed(
        partial_counts,
        sharding,
        lambda grams: grams[:, 2] // codec.shards,
        _argsort_by_last_word,
    )
    return trigrams, tidy_scratch_table(bigrams.drop("piece", "reach"), temp_dir)


def _decode_shards(
    batches: Iterable[pa.RecordBatch], codec: ShuffleCodec
) -> Iterator[list[np.ndarray]]:
    return (codec.read(payload) for batch in batches for payload in batch.to_pylist())


def train_model(
    docs: DataFrame, words_per_shard: int = TRAINING_WORDS_PER_SHARD
) -> KneserNeyModel:
    """Train on every word and trigram in ``text``. With no text, all bytes are equally likely.

    Only the model's two tables remain on disk. Intermediate tables are deleted after use.
    """
    spark = docs.sparkSession
    with temporary_folder(spark) as staging_dir:
        with temporary_folder(spark) as vocab_dir:
            model = _fit(docs.select(sanitized_text()), words_per_shard, vocab_dir)
            staged_bigrams = tidy_scratch_table(model.bigrams, staging_dir)
        sharding = model.sharding

        def get_split(grams):
            return sharding.piece_at(grams[:, 1], 0.0)

        def get_span(grams):
            return sharding.piece_at(grams[:, 1], 1.0) - get_split(grams)

        bigrams = tidy_scratch_table(
            _summed(
                staged_bigrams, sharding, get_split, _argsort_by_last_word, get_span
            )
        )
    return replace(model, bigrams=bigrams)


def _fit(texts: DataFrame, words_per_shard: int, temp_dir: str) -> KneserNeyModel:
    """Fit a model whose bigrams are not yet shuffled and still depend on tables in ``temp_dir``."""
    vocabulary = fit_vocabulary(texts, temp_dir)

    def iter_byte_bigrams(batches):
        return (extract_byte_bigrams(batch["word"])[0] for batch in batches)

    def iter_buckets(batches):
        for block in iter_text_blocks(batches):
            yield _bucket(lag_within_texts(*encode_texts(block["text"]), START))

    spelling_model = fit_byte_bigram_model(
        _histogram(vocabulary, iter_byte_bigrams, NUM_BYTE_BIGRAMS)
    )
    sharding = Sharding(_histogram(texts, iter_buckets, _NUM_BUCKETS), words_per_shard)
    codec = sharding.post
    trigrams, continuations = _count_ngrams(texts, sharding, temp_dir)

    def iter_ngram_counts(batches):
        return (
            np.minimum(counts, 5) for _, counts, _ in _decode_shards(batches, codec)
        )

    def iter_last_word_counts(batches):
        for grams, _, _ in _decode_shards(batches, codec):
            yield np.minimum(run_length_encode(np.sort(grams[:, 2]))[1], 5)

    counts_of_counts = {
        1: _histogram(continuations, iter_last_word_counts, 6),
        2: _histogram(continuations, iter_ngram_counts, 6),
        3: _histogram(trigrams, iter_ngram_counts, 6),
    }
    discounts = {order: estimate_discounts(n) for order, n in counts_of_counts.items()}
    unigram_discounts = discounts[1][np.minimum(np.arange(6), 3)]
    n_bigrams = counts_of_counts[2].sum()
    backoff_weight = (
        float(unigram_discounts @ counts_of_counts[1] / n_bigrams) if n_bigrams else 1.0
    )

    def score_spellings(batches):
        for batch in batches:
            token_ids = hash_words(batch["word"])
            spelling_cost = compute_spelling_surprisal(batch["word"], spelling_model)
            records = (
                _stack_ngrams(START, token_ids, START),
                np.zeros_like(spelling_cost),
                spelling_cost,
            )
            yield from codec.send(token_ids % codec.shards, *records)

    def score_unigrams(grams, counts, spelling_cost):
        is_unigram = grams[:, 2] == START
        word_idx = np.unique(
            np.where(is_unigram, grams[:, 1], grams[:, 2]), return_inverse=True
        )[1]
        n = np.bincount(word_idx, ~is_unigram).astype(np.int64)
        spelling_prob = np.exp(-np.bincount(word_idx, spelling_cost) / SURPRISAL_SCALE)
        surprisal = to_surprisal(
            (n - unigram_discounts[np.minimum(n, 3)]) / n_bigrams
            + backoff_weight * spelling_prob
        )
        return (
            sharding.at(grams[:, 1], 0.0),
            grams,
            counts,
            surprisal[word_idx] - spelling_cost,
        )

    def add_unigrams(_, payloads):
        scored = score_unigrams(*codec.read_all(payloads))
        for chunk_idx in range(SPLITS_PER_SHARD):
            indices = np.flatnonzero(scored[0] % SPLITS_PER_SHARD == chunk_idx)
            yield from codec.send(*(arr[indices] for arr in scored))

    combined = codec.delivered(
        map_blocks(vocabulary, score_spellings, codec.schema)
    ).union(continuations)
    bigrams = map_shards(combined, codec.shards, add_unigrams, codec.schema)
    return KneserNeyModel(
        spelling_model, sharding, trigrams, bigrams, discounts, backoff_weight
    )


def _counts_for_join(
    model: KneserNeyModel, turn: int, n_passes: int, n_salts: int
) -> DataFrame:
    """Return the counts for the splits in pass ``turn``, replicated once per salt.

    Bigrams are also replicated to every split that their middle word spans.
    """
    bigrams = model.bigrams.withColumn("order", lit(2))
    ngrams = bigrams.union(model.trigrams.withColumn("order", lit(3)))
    ngrams = ngrams.withColumn("piece", expr("explode(sequence(piece, piece + reach))"))
    pass_ngrams = ngrams.filter(col("piece") % n_passes == turn)
    first_shard = expr(f"piece div {n_passes}") * n_salts
    salted = pass_ngrams.withColumn(
        "shard", explode(sequence(first_shard, first_shard + (n_salts - 1)))
    )
    return salted.drop("piece", "reach")


class _ShardModel:
    """The in-memory model for a subset of middle words. Bigrams must be added before trigrams."""

    def __init__(self, discounts: dict, backoff_weight: float):
        self.discounts = discounts
        self.unseen = to_surprisal(backoff_weight)
        self.orders = {}
        self.middle_words = _HashTable([], self.unseen)
        self.last_words = _HashTable([], 0)

    def add(self, order: int, splits: Iterable[Sequence[np.ndarray]]) -> None:
        add_unigram_probs = self._bigrams if order == 2 else self._trigrams
        self.orders[order] = _NgramTable(
            add_unigram_probs(splits), self.discounts[order]
        )

    def _bigrams(self, splits: Iterable) -> Iterator[tuple]:
        """Yield the bigrams of each split, building the unigram lookup tables as a side effect."""
        middle_words, last_words = [], []
        for grams, counts, surprisal in splits:
            is_unigram = grams[:, 2] == START
            middle_words.append((grams[is_unigram, 1], surprisal[is_unigram]))
            grams = grams[~is_unigram, 1:]
            counts = counts[~is_unigram]
            surprisal = surprisal[~is_unigram]
            starts = run_starts(grams[:, 1])
            last_words.append((grams[starts, 1], surprisal[starts]))
            yield grams, counts, np.exp(-surprisal / SURPRISAL_SCALE)
        self.middle_words = _HashTable(middle_words, self.unseen)
        self.last_words = _HashTable(last_words, 0)

    def _trigrams(self, splits: Iterable) -> Iterator[tuple]:
        for grams, counts, _ in splits:
            yield grams, counts, np.exp(
                -self.last_words.look_up(grams[:, 2]) / SURPRISAL_SCALE
            )

    def changes(self, grams: np.ndarray) -> np.ndarray:
        """Return each trigram's surprisal adjustment: v's unigram term plus w's context term."""
        ratio = np.ones(len(grams))
        for order, table in self.orders.items():
            ratio = table.interpolate(grams[:, -order:], ratio)
        unigram_delta = self.middle_words.look_up(grams[:, 1])
        return unigram_delta * (grams[:, 1] != START) + to_surprisal(ratio) * (
            grams[:, 2] != START
        )


def _compute_surprisals(
    payloads: Iterator[dict],
    counts: ShuffleCodec,
    request_codec: ShuffleCodec,
    shard: _ShardModel,
) -> Iterator[tuple]:
    """Load a shard's counts, then yield (doc_ids, n_words, surprisal) for each request payload."""
    for order, group in groupby(payloads, itemgetter("order")):
        if order:
            shard.add(order, map(counts.read, group))
            continue
        for doc_ids, spelling_cost, lengths, grams in map(request_codec.read, group):
            n_words = sum_runs(grams[:, 2] != START, lengths)
            yield doc_ids, n_words, spelling_cost + sum_runs(
                shard.changes(grams), lengths
            )


def _select_trigrams(
    block: pa.RecordBatch, spelling_model: np.ndarray, predicate: Callable
) -> tuple:
    """Return (doc_ids, trigrams, spelling costs) for the block's trigrams matching ``predicate``.

    Each text is padded with a final trigram so that its last word also appears as a middle word.
    A text's first trigram carries the spelling cost of the whole text, so that cost is computed
    only in the pass that selects it.
    """
    token_ids, word_counts = encode_texts(block["text"])
    has_words = word_counts > 0
    ends = np.cumsum(word_counts)[has_words]
    lengths = word_counts + has_words
    grams = _trigrams(np.insert(token_ids, ends, START), lengths)
    selected = np.flatnonzero(predicate(grams))
    starts = start_offsets(lengths)[has_words]
    costs = np.zeros(len(grams), np.int64)
    if predicate(grams[starts]).any():
        words = split_words(block["text"])
        word_costs = compute_spelling_surprisal(words.distinct, spelling_model)[
            words.codes
        ]
        word_costs[token_ids == ECHO] += compute_spelling_surprisal(
            pa.array([""]), spelling_model
        )
        costs[starts] = sum_runs(word_costs, word_counts)[has_words]
    return (
        np.repeat(block["doc_id"].to_numpy(), lengths)[selected],
        grams[selected],
        costs[selected],
    )


def _split_doc_id_ranges(docs: DataFrame) -> tuple[int, list[Column]]:
    """Return the total text size in bytes and filters for ``doc_id`` ranges of about equal size.

    Unlike a filter on the id's hash, a range filter lets the scan skip row groups.
    """
    sizes = docs.select(docs["doc_id"].cast("long"), octet_length("text").alias("size"))
    kilobytes = sizes.withColumn(
        "kilobyte", expr("explode(sequence(0, size div 1024))")
    )
    quantiles = [i / NUM_SCORING_RANGES for i in range(1, NUM_SCORING_RANGES)]
    size_sum = F.sum(when(col("kilobyte") == 0, col("size")))
    stats = kilobytes.agg(
        size_sum.alias("size"), percentile_approx("doc_id", quantiles).alias("cuts")
    )
    total_bytes, bounds = tidy_scratch_table(stats).first()
    bound_filters = [
        lit(False),
        *(col("doc_id") <= bound for bound in bounds or []),
        lit(True),
    ]
    return total_bytes or 1, [
        ~previous & current for previous, current in pairwise(bound_filters)
    ]


def compute_perplexities(
    docs: DataFrame, model: KneserNeyModel, bytes_per_task: int = SCORED_BYTES_PER_TASK
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``perplexity`` for each document with an id and words.

    ``log_perplexity`` stays finite when very long out-of-vocabulary words make the perplexity
    overflow. Rows that share an id are scored as one document. If the corpus is much larger than
    the model, it is salted across replicas of each shard. If it needs more than one task, it is
    read in multiple passes, each covering one ``doc_id`` range and a subset of the shards, so only
    one pass's shuffle data is on disk at a time. A task holds one shard split in memory at a time.
    """
    texts = docs.select(docs["doc_id"].cast("long"), sanitized_text()).dropna()
    total_bytes, id_ranges = _split_doc_id_ranges(docs)
    spelling_bc = docs.sparkSession.sparkContext.broadcast(model.spelling)
    sharding = model.sharding
    discounts = model.discounts
    backoff_weight = model.left_over
    n_tasks = math.ceil(total_bytes / bytes_per_task)
    n_passes = min(SCORING_PASSES, n_tasks, sharding.pieces)
    id_ranges = id_ranges if n_tasks > 1 else [lit(True)]
    n_salts = math.ceil(n_tasks / len(id_ranges) / sharding.pieces)
    response_codec = ShuffleCodec(n_tasks, _RESPONSE_FIELDS)

    def score_pass(id_range, turn):
        request_codec = ShuffleCodec(
            len(range(turn, sharding.pieces, n_passes)) * n_salts, _REQUEST_FIELDS
        )
        split_mask = np.arange(sharding.pieces) % n_passes == turn

        def is_in_pass(grams):
            return split_mask[sharding.piece_of_trigrams(grams)]

        def build_requests(batches):
            selected = (
                _select_trigrams(block, spelling_bc.value, is_in_pass)
                for block in iter_text_blocks(batches)
            )
            for doc_ids, grams, spelling_cost in coalesce_batches(
                selected, TRIGRAMS_PER_FLUSH
            ):
                # Nearby ids tend to be stored together; giving them one salt keeps payloads large.
                salt = (doc_ids // 1021) % n_salts
                shard_ids = (
                    sharding.piece_of_trigrams(grams) // n_passes * n_salts + salt
                )
                shard_ids, doc_ids, counts, sort_idx = bundle(
                    shard_ids, doc_ids, np.arange(len(grams))
                )
                spelling_cost = sum_runs(spelling_cost[sort_idx], counts)
                yield from request_codec.send(
                    shard_ids, doc_ids, spelling_cost, counts, grams[sort_idx]
                )

        def score_requests(_, payloads):
            shard = _ShardModel(discounts, backoff_weight)
            if sums := _sum_by_key(
                _compute_surprisals(payloads, sharding.post, request_codec, shard)
            ):
                yield from response_codec.send(splitmix64(sums[0]) % n_tasks, *sums)

        requests = request_codec.delivered(
            map_blocks(texts.filter(id_range), build_requests, request_codec.schema)
        )
        counts = _counts_for_join(model, turn, n_passes, n_salts)
        combined = requests.unionByName(counts, allowMissingColumns=True)
        counts_first = [asc_nulls_last("order")]
        responses = map_shards(
            combined,
            request_codec.shards,
            score_requests,
            response_codec.schema,
            counts_first,
        )
        return tidy_scratch_table(responses) if n_tasks > 1 else responses

    def aggregate_scores(_, payloads):
        doc_ids, n_words, surprisal = _sum_by_key(map(response_codec.read, payloads))
        log_perplexity = surprisal / n_words / SURPRISAL_SCALE
        yield pa.record_batch(
            {"doc_id": doc_ids, "n_words": n_words, "log_perplexity": log_perplexity}
        )

    responses = reduce(
        DataFrame.union, starmap(score_pass, product(id_ranges, range(n_passes)))
    )
    schema = "doc_id long, n_words long, log_perplexity double"
    scores = map_shards(
        response_codec.delivered(responses), n_tasks, aggregate_scores, schema
    )
    return scores.withColumn("perplexity", exp("log_perplexity"))
