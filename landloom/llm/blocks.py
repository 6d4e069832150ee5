"""Helpers for processing a partition's text as arrays, in blocks of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType

from landloom.operators.batches import map_in_arrow

# Intermediate arrays are tens of times larger than the input text.
BLOCK_BYTES = 2 << 20


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def map_blocks(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Stream each partition through ``func(batches)``, about one block at a time."""
    return map_in_arrow(df, func, schema)


def broadcast_model(spark: SparkSession, model) -> Callable:
    """Broadcast a dataclass instance and return a function that rebuilds it on an executor.

    Only the fields are broadcast. The class is pickled in the closure, since executors may lack it.
    """
    model_cls, fields = type(model), spark.sparkContext.broadcast(vars(model))
    return lambda: model_cls(**fields.value)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into blocks of about ``block_bytes`` of ``text``, keeping documents whole."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        _, starts = np.unique(start_offsets(lengths) // block_bytes, return_index=True)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, given the run sizes."""
    return np.cumsum(sizes, dtype=np.int64) - sizes


def sum_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each consecutive run of integers. An empty run sums to 0."""
    prefix_sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(prefix_sums[np.cumsum(sizes, dtype=np.int64)], prepend=0)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets plus the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.binary()
) -> pa.Array:
    """Invert ``to_byte_buffer``, with offsets counted in elements of ``data``."""
    offsets = pa.py_buffer((offsets * data.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        dtype, offsets.size // 4 - 1, [None, offsets, pa.py_buffer(data)]
    )


class EncodedWords(NamedTuple):
    """A block's words in order, dictionary-encoded as ``codes`` that index into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    word_counts = sum_runs(is_word, token_lists.value_lengths().to_numpy())
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), word_counts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is well mixed and bijective."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values
