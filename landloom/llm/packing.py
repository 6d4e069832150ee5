"""Pack pieces into training sequences by bounded-space best fit (Csirik and Johnson, 2001).

Each piece goes into the open bin (sequence) with the least free space that can hold it. If none
can and the open-bin limit has been reached, the fullest bin is closed and a new one is opened.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    collect_list,
    concat,
    desc,
    floor,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from landloom.llm.blocks import map_blocks
from landloom.llm.columns import unique_column_name
from landloom.llm.parcels import repartition_by_shard
from landloom.llm.tokens import END_OF_DOCUMENT, SEQUENCE_TOKENS, split_token_sequences

MAX_OPEN_BINS = 1024
# Approximate pieces per window. Each window is packed longest first, so short pieces fill the gaps.
WINDOW_PIECES = 2048
WINDOWS_PER_STREAM = 8


class BestFitPacker:
    """Online bin packer. Bit ``n`` of ``spaces`` is set if an open bin has ``n`` tokens free."""

    def __init__(self, capacity: int, max_open_bins: int):
        self.capacity = capacity
        self.open_bins = max_open_bins
        self.spaces = 0
        self.bins_by_space: dict[int, list[int]] = {}
        self.n_open = self.n_opened = 0

    def _take_tightest(self, length: int) -> tuple[int, int]:
        """Pop the fullest bin that can hold ``length``, and return its ID and free space."""
        fit_mask = self.spaces >> length
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        bins = self.bins_by_space[free_space]
        if len(bins) == 1:
            self.spaces ^= 1 << free_space
        self.n_open -= 1
        return bins.pop(), free_space

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a bin, and return the zero-based bin ID and the offset within it."""
        if not 0 <= length <= self.capacity:
            raise ValueError(
                f"A piece of {length} tokens fits no sequence of {self.capacity}."
            )
        if self.spaces >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            bin_id, free_space = self.n_opened, self.capacity
            self.n_opened += 1
        if free_space > length:
            if self.n_open == self.open_bins:
                self._take_tightest(0)
            self.bins_by_space.setdefault(free_space - length, []).append(bin_id)
            self.spaces |= 1 << (free_space - length)
            self.n_open += 1
        return bin_id, self.capacity - free_space


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    max_open_bins: int = MAX_OPEN_BINS,
    n_pieces: int | None = None,
) -> DataFrame:
    """Add or overwrite ``sequence_id`` and ``offset`` for each (doc_id, piece, length) row.

    Pieces are hash-partitioned into streams of several thousand, regardless of source or document
    length, and each stream is packed independently. Pass ``n_pieces``, which may be an estimate, to
    avoid a count. Other columns are passed through, and duplicate rows are packed separately.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    n_windows = max(
        math.ceil(
            (pieces_df.count() if n_pieces is None else n_pieces) / WINDOW_PIECES
        ),
        1,
    )
    n_streams = math.ceil(n_windows / WINDOWS_PER_STREAM)
    stream_col = unique_column_name(pieces_df, "stream")
    window_id = pmod(xxhash64("doc_id", "piece"), lit(n_windows))
    sort_cols = [window_id, desc("length"), "doc_id", "piece"]
    partitioned_df = repartition_by_shard(
        pieces_df.withColumn(stream_col, window_id % n_streams),
        stream_col,
        n_streams,
        sort_cols,
    )

    def pack_partition(batches):
        current_stream = packer = None
        for batch in batches:
            placements = []
            for stream_id, length in zip(
                batch[stream_col].to_pylist(), batch["length"].to_pylist()
            ):
                if stream_id != current_stream:
                    current_stream = stream_id
                    packer = BestFitPacker(capacity, max_open_bins)
                placements.append(packer.place(length or 0))
            bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            sequence_ids = pa.array(bin_ids * n_streams + batch[stream_col].to_numpy())
            packed = batch.drop_columns(stream_col).append_column(
                "sequence_id", sequence_ids
            )
            yield packed.append_column("offset", pa.array(offsets))

    schema = (
        StructType([*pieces_df.schema]).add("sequence_id", "long").add("offset", "long")
    )
    return map_blocks(partitioned_df, pack_partition, schema)


def estimate_piece_count(docs: DataFrame, capacity: int = SEQUENCE_TOKENS) -> int:
    """Estimate the number of pieces the documents split into, assuming four bytes per token."""
    full_pieces = floor(coalesce(octet_length("text"), lit(0)) / (4 * capacity))
    return docs.agg(F.sum(full_pieces + 1)).first()[0] or 0


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Pack the pieces from ``split_token_sequences``, adding each one's sequence ID and offset."""
    pieces_df = split_token_sequences(docs, tokenizer_file, capacity, end_id)
    return pack_pieces(
        pieces_df, capacity, n_pieces=estimate_piece_count(docs, capacity)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``offsets`` and ``doc_ids``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", ids, "parts.offset", "parts.doc_id")
        .toDF("sequence_id", "ids", "offsets", "doc_ids")
    )
