"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from landloom.llm.blocks import (
    to_byte_buffer,
    from_bytes,
    map_blocks,
    start_offsets,
    sum_runs,
    iter_text_blocks,
    sanitized_text,
)

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024
# Size limit for each worker's cache of encoded chunks. Half is evicted whenever it is exceeded.
MEMO_BYTES = 12 << 20


def _byte_mask(*byte_ranges: range | bytes) -> np.ndarray:
    return np.isin(
        np.arange(256), [value for byte_range in byte_ranges for value in byte_range]
    )


_SPACE = _byte_mask(b" \n")
_STOP = _byte_mask(b".,")
_LETTER = _byte_mask(range(ord("A"), ord("Z") + 1), range(ord("a"), ord("z") + 1))
# Lead bytes of the two-byte UTF-8 ranges that contain no whitespace characters.
_NON_SPACE_LEAD_BYTES = _byte_mask(range(0xC3, 0xE0))
# Bytes that can end a whitespace character in UTF-8.
_SPACE_END_BYTES = _byte_mask(range(0x21), range(0x80, 0x8B), b"\x9f\xa0\xa8\xa9\xaf")
# Byte-to-character mapping of a byte-level vocabulary. Printable bytes map to themselves.
_PRINTABLE = _byte_mask(range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100))
_BYTE_TO_UNICODE = np.where(
    _PRINTABLE, np.arange(256), 255 + np.cumsum(~_PRINTABLE)
).astype("<u2")
# Matches chunks that the pre-tokenizer would pass to the model without splitting.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"


def _respects_word_boundaries(definition: dict) -> bool:
    """Return True if no token can span a word and the following space, comma or full stop."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]

    def crosses_word_boundary(token):
        content = token["content"]
        strips_whitespace = token["lstrip"] or token["rstrip"]
        return strips_whitespace or content.isalpha() or set(content) & set(" \n.,")

    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and not any(map(crosses_word_boundary, definition.get("added_tokens", ())))
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return UTF-8 byte offsets that no token spans, if the tokenizer respects word boundaries.

    Boundaries fall before the first space or newline after a word, after that newline if a letter
    follows, and between a letter and a comma or full stop.
    """
    positions = np.flatnonzero((_SPACE | _STOP)[data[2:-1]]) + 2
    prev_bytes = data[positions - 1]
    curr_bytes = data[positions]
    ends_word = _SPACE[curr_bytes] & (
        ~_SPACE_END_BYTES[prev_bytes] | _NON_SPACE_LEAD_BYTES[data[positions - 2]]
    )
    starts_line = ends_word & (curr_bytes == ord("\n")) & _LETTER[data[positions + 1]]
    return np.append(
        positions[ends_word | (_STOP[curr_bytes] & _LETTER[prev_bytes])],
        positions[starts_line] + 1,
    )


class ChunkEncoder:
    """Encoder that returns the same ids as ``Tokenizer.encode`` but caches each distinct chunk.

    Chunks are roughly single words if the tokenizer respects word boundaries, otherwise whole texts.
    """

    def __init__(self, definition: str):
        self.by_word = _respects_word_boundaries(json.loads(definition))
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model_only = Tokenizer(self.tokenizer.model)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        )
        self.chunks = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.uint32()))

    def _encode_any(self, chunks: pa.Array) -> pa.Array:
        encodings = self.tokenizer.encode_batch_fast(
            chunks.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], self.ids.type)

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Encode plain words like ``_encode_any``, skipping the expensive pre-tokenization."""
        data, offsets = to_byte_buffer(words)
        byte_level = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        byte_level = [
            byte_level[start:end] for start, end in pairwise(offsets.tolist())
        ]
        (encoding,) = self.model_only.encode_batch_fast(
            [byte_level], is_pretokenized=True
        )
        ids = np.array(encoding.ids, np.uint32)
        token_offsets = np.searchsorted(
            np.cumsum(self.token_bytes[ids]), offsets, "right"
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _recall(self, distinct_chunks: pa.Array) -> pa.Array:
        """Return each chunk's cache index, encoding and caching any misses first."""
        while self.chunks.nbytes + self.ids.nbytes > MEMO_BYTES:
            # Evict the newer half, since frequent chunks tend to be cached early.
            self.chunks, self.ids = (
                array[: len(array) // 2] for array in (self.chunks, self.ids)
            )
        cache_idx = (
            pc.index_in(distinct_chunks, value_set=self.chunks)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        miss_idx = np.flatnonzero(cache_idx < 0)
        is_plain = np.array(
            pc.match_substring_regex(
                distinct_chunks.take(miss_idx), _PLAIN_WORD_PATTERN
            ),
            bool,
        )
        is_plain &= self.by_word
        plain_idx = miss_idx[is_plain]
        other_idx = miss_idx[~is_plain]
        id_arrays = [self.ids]
        for indices, encode_fn in (
            (plain_idx, self._encode_plain),
            (other_idx, self._encode_any),
        ):
            id_arrays += (
                encode_fn(distinct_chunks.take(indices[i : i + 512]))
                for i in range(0, len(indices), 512)
            )
        miss_idx = np.append(plain_idx, other_idx)
        cache_idx[miss_idx] = len(self.chunks) + np.arange(len(miss_idx))
        self.chunks = pa.concat_arrays([self.chunks, distinct_chunks.take(miss_idx)])
        self.ids = pa.concat_arrays(id_arrays)
        return pa.array(cache_idx)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and the token count per text."""
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.by_word:
            is_boundary[_find_word_boundaries(data)] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = from_bytes(data, boundaries, pa.string()).dictionary_encode()
        cache_idx = self._recall(chunks.dictionary).take(chunks.indices)
        ids = self.ids.take(cache_idx)
        chunks_per_text = np.diff(np.searchsorted(boundaries, offsets))
        return ids.flatten().to_numpy(), sum_runs(
            ids.value_lengths().to_numpy(), chunks_per_text
        )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, limit: int
) -> pa.RecordBatch:
    piece_counts = -(-sizes // limit)
    doc_idx = np.repeat(np.arange(len(sizes)), piece_counts)
    piece_idx = np.arange(len(doc_idx)) - start_offsets(piece_counts)[doc_idx]
    end = sizes[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * limit
    length = np.minimum(end, limit)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": from_bytes(
                ids.astype("<u4", copy=False), np.append(0, np.cumsum(length))
            ),
        }
    )


def split_token_sequences(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    limit: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize documents and return one (doc_id, piece, start, length, ids) row per piece.

    ``end_id`` is appended to each document's token ids; null or empty text yields only that id.
    Documents longer than ``limit`` ids are split so that the first piece holds the remainder and
    the rest are full. ``ids`` holds little-endian 32-bit integers. Rows are split independently,
    even if they share a ``doc_id``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, by default the one in the ``TOKENIZER_DIR``
    directory. It is read once on the driver and broadcast, so executors need no local copy.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text("utf-8")}
    )

    def tokenize_and_split(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Workers reuse broadcast values across tasks, so storing the encoder here keeps its cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = ChunkEncoder(
                tokenizer_bc.value["definition"]
            )
        for block in iter_text_blocks(batches):
            ids, sizes = tokenizer_bc.value["encoder"].encode(block["text"])
            terminated_ids = np.insert(ids, np.cumsum(sizes), end_id)
            yield _split_into_pieces(block["doc_id"], terminated_ids, sizes + 1, limit)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_blocks(
        docs.select(docs["doc_id"].cast("long"), sanitized_text()),
        tokenize_and_split,
        schema,
    )
