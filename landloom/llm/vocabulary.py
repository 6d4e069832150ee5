"""N-gram vocabulary: 64-bit word hashes as token ids, and a byte-level spelling model."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from landloom.kernels.ragged import expand_ranges
from landloom.llm.blocks import (
    EncodedWords,
    to_byte_buffer,
    map_blocks,
    splitmix64,
    split_words,
    start_offsets,
    sum_runs,
    iter_text_blocks,
)
from landloom.operators.lineage import tidy_scratch_table

# Special token ids: ECHO replaces a word equal to the previous two, START marks text boundaries.
# An n-gram model cannot detect a loop of common words, so such a repeat is encoded as the empty
# word and scored by its spelling.
ECHO, START = 0, 1
NUM_BYTE_BIGRAMS = 1 << 16
# Log-probabilities are summed as fixed-point integers (millionths), so sums are order-independent.
SURPRISAL_SCALE = 1e6

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def to_surprisal(probability: np.ndarray) -> np.ndarray:
    return np.rint(-SURPRISAL_SCALE * np.log(probability)).astype(np.int64)


def lag_within_texts(
    values: np.ndarray, text_lengths: np.ndarray, fill_value: int
) -> np.ndarray:
    """Lag values by one position within each text, using ``fill_value`` at the start of a text."""
    lagged = np.roll(values, 1)
    lagged[start_offsets(text_lengths)[text_lengths > 0]] = fill_value
    return lagged


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash all bytes of each span, reading them in 8-byte chunks."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read_chunk(offset, remaining):
        return uint64_view[offset] & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]

    hashes = splitmix64(read_chunk(starts, sizes)).view(np.int64) + sizes
    long_spans = np.flatnonzero(sizes > 8)
    n_tail_chunks = (sizes[long_spans] - 1) // 8
    span_idx, chunk_idx = expand_ranges(np.ones_like(n_tail_chunks), n_tail_chunks + 1)
    tail_chunks = read_chunk(
        starts[long_spans][span_idx] + 8 * chunk_idx,
        sizes[long_spans][span_idx] - 8 * chunk_idx,
    )
    hashes[long_spans] += sum_runs(
        splitmix64(tail_chunks + splitmix64(chunk_idx)).view(np.int64), n_tail_chunks
    )
    return splitmix64(hashes).view(np.int64)


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash words to token ids, preserving case and punctuation. The empty word maps to ``ECHO``."""
    data, offsets = to_byte_buffer(words)
    return _hash_spans(data, offsets[:-1], np.diff(offsets))


def _mark_repeats(token_ids: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    is_repeat = token_ids == lag_within_texts(token_ids, word_counts, START)
    token_ids[is_repeat & lag_within_texts(is_repeat, word_counts, False)] = ECHO
    return token_ids


def encode(words: EncodedWords) -> np.ndarray:
    """Return the token id of every word in a batch of texts."""
    return _mark_repeats(hash_words(words.distinct)[words.codes], words.per_text)


def _to_space_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return to_byte_buffer(pc.binary_join_element_wise(texts.cast(pa.string()), " ", ""))


def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and per-text word counts from raw bytes, far cheaper than ``encode``."""
    data, offsets = _to_space_terminated_bytes(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    word_counts = np.diff(np.searchsorted(starts, offsets))
    return (
        _mark_repeats(_hash_spans(data, starts, ends - starts), word_counts),
        word_counts,
    )


def extract_byte_bigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte bigrams of each space-padded word, and the number of bigrams per word."""
    data, offsets = _to_space_terminated_bytes(words)
    return np.roll(data, 1).astype(np.int32) << 8 | data, np.diff(offsets)


def fit_byte_bigram_model(bigram_counts: np.ndarray) -> np.ndarray:
    """Return the surprisal of each byte given the previous one, with Witten-Bell smoothing."""
    counts = bigram_counts.reshape(256, 256)
    unigram_probs = (counts.sum(axis=0) + 1) / (counts.sum() + 256)
    n_successors = np.maximum(np.count_nonzero(counts, axis=1, keepdims=True), 1)
    totals = counts.sum(axis=1, keepdims=True)
    return to_surprisal(
        (counts + n_successors * unigram_probs) / (totals + n_successors)
    ).ravel()


def compute_spelling_surprisal(words: pa.Array, bigram_model: np.ndarray) -> np.ndarray:
    """Return the surprisal of each word under the byte bigram model."""
    bigrams, sizes = extract_byte_bigrams(words)
    return sum_runs(bigram_model[bigrams], sizes)


def fit_vocabulary(texts: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Materialize every distinct ``word``, plus the empty word if any text has an ``ECHO``."""

    def extract_distinct_words(batches):
        for block in iter_text_blocks(batches):
            words = split_words(block["text"])
            yield pa.record_batch({"word": words.distinct})
            if (encode(words) == ECHO).any():
                yield pa.record_batch({"word": pa.array([""], words.distinct.type)})

    return tidy_scratch_table(
        map_blocks(texts, extract_distinct_words, "word string").distinct(), scratch_dir
    )
