"""Shuffle n-grams as compressed arrays, with many n-grams per row.

A corpus has about as many n-grams as words, so one row per n-gram would be several times larger
than the text. Each task therefore batches its records for a shard into one compressed row, called a
*parcel*. With very many shards these would be tiny, so a task writes to a bounded number of shard
ranges, and further shuffle stages re-batch the records into narrower ranges, as in a radix sort.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from landloom.kernels.ragged import counts_to_offsets, expand_ranges, run_starts
from landloom.llm.blocks import map_blocks
from landloom.operators.sizing import task_count

FAN_OUT = 512
# An intermediate shuffle stage flushes its buffer once it holds this many records.
RELAYED_RECORDS = 1_000_000


def _compress(values: np.ndarray) -> bytes:
    """Compress numbers one byte plane at a time, since each plane has its own distribution."""
    if values.ndim > 1:
        return _compress_rows(values)
    planes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T.copy()
    )
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7)
    compressor = zstandard.ZstdCompressor(compression_params=params).compressobj(
        values.nbytes
    )
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    chunks = [
        compressor.compress(plane.tobytes()) + compressor.flush(flush_mode)
        for plane in planes
    ]
    return b"".join([*chunks, compressor.flush()])


def _compress_rows(rows: np.ndarray) -> bytes:
    """Dictionary-encode rows of hashes, which are incompressible apart from duplicates.

    A hash equal to the one in the previous row needs no code, so sorted rows compress better.
    """
    hashes = rows.T.ravel()
    is_run_start = run_starts(hashes)
    codes, dictionary = pd.factorize(hashes[is_run_start])
    is_new = run_starts(np.maximum.accumulate(codes))
    flags = _compress(np.packbits(np.append(is_run_start, is_new)))
    header = np.append([len(hashes), len(dictionary), len(flags)], dictionary)
    return b"".join(
        [header.tobytes(), flags, _compress(codes.astype(np.int32).compress(~is_new))]
    )


def _decompress_rows(compressed: bytes, width: int) -> np.ndarray:
    n_hashes, n_unique, flag_bytes = sizes = np.frombuffer(compressed, np.int64, 3)
    dictionary = np.frombuffer(compressed, np.int64, n_unique, sizes.nbytes)
    payload = compressed[sizes.nbytes + dictionary.nbytes :]
    flags = np.unpackbits(_decompress(payload[:flag_bytes], np.uint8)).view(bool)
    is_run_start = flags[:n_hashes]
    is_new = flags[n_hashes:][: np.count_nonzero(is_run_start)]
    codes = np.cumsum(is_new, dtype=np.int32) - 1
    codes[np.flatnonzero(~is_new)] = _decompress(payload[flag_bytes:], np.int32)
    return dictionary.take(codes.take(np.cumsum(is_run_start) - 1)).reshape(width, -1).T


def _decompress(compressed: bytes, kind: type) -> np.ndarray:
    if shape := np.dtype(kind).shape:
        return _decompress_rows(compressed, *shape)
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    return planes.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and length of each run of consecutive equal values."""
    starts = np.flatnonzero(run_starts(values))
    return values[starts], np.diff(starts, append=len(values))


def _argsort_by_shard(shard_ids: np.ndarray) -> np.ndarray:
    return np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )


def bundle(
    shard_ids: np.ndarray, owners: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group items into (shard, owner, count) records; return those and the reordered items."""
    order = _argsort_by_shard(shard_ids)
    shard_ids = shard_ids[order]
    owners = owners[order]
    starts = np.flatnonzero(run_starts(shard_ids, owners))
    return (
        shard_ids[starts],
        owners[starts],
        np.diff(starts, append=len(order)),
        items[order],
    )


def coalesce_batches(
    batches: Iterable[Sequence[np.ndarray]], min_records: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive batches until the first array has at least ``min_records`` rows."""

    def flush():
        merged = list(map(np.concatenate, zip(*buffer)))
        buffer.clear()
        return merged

    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch[0])
        if n_buffered >= min_records:
            yield flush()
            n_buffered = 0
    if n_buffered:
        yield flush()


def repartition_by_shard(
    rows: DataFrame, shard: str, n_shards: int, sort_cols: Sequence = ()
) -> DataFrame:
    """Spread zero-based shards evenly over partitions, each sorted by shard and ``sort_cols``."""
    n_partitions = task_count(rows.sparkSession, n_shards, 1)
    partitioned_df = rows.repartitionById(
        n_partitions, pmod(shard, lit(n_partitions)).cast("int")
    )
    return partitioned_df.sortWithinPartitions(shard, *sort_cols)


def map_shards(
    parcels_df: DataFrame,
    n_shards: int,
    handler: Callable[[int, Iterator[dict]], Iterator[pa.RecordBatch]],
    schema: str,
    sort_cols: Sequence = (),
) -> DataFrame:
    """Stream the parcels of each ``shard`` through ``handler(shard, parcels)``."""

    def process_partition(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            yield from handler(shard, shard_rows)

    return map_blocks(
        repartition_by_shard(parcels_df, "shard", n_shards, sort_cols),
        process_partition,
        schema,
    )


@dataclass(frozen=True)
class ShuffleCodec:
    """Encodes and routes records to ``shards`` shards. ``kinds`` maps array names to dtypes.

    An array named ``items`` holds ``counts`` entries per record. An array named ``keys`` should be
    ascending and is delta-encoded. A dtype with a shape denotes fixed-width rows of 64-bit hashes.
    """

    shards: int
    kinds: dict[str, type]

    @property
    def schema(self) -> str:
        return ", ".join(
            ["shard long", *(f"{name} binary" for name in ("to", *self.kinds))]
        )

    def send(self, to: np.ndarray, *arrays: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Encode records as parcels for the shards in ``to``. Call ``delivered`` on the output."""
        return self._hop(TaskContext.get().partitionId(), self._spans()[0], to, arrays)

    def delivered(self, parcels_df: DataFrame) -> DataFrame:
        """Run intermediate shuffles until each parcel holds only records for its ``shard``."""

        def make_forwarder(span):
            def forward(shard, parcels):
                for to, *arrays in self._in_loads(parcels):
                    yield from self._hop(shard, span, to, arrays)

            return forward

        for span in self._spans()[1:]:
            parcels_df = map_shards(
                parcels_df, self.shards, make_forwarder(span), self.schema
            )
        return parcels_df

    def parcel(self, shard: int, *arrays: np.ndarray, to=None) -> pa.RecordBatch:
        """Encode one parcel for ``shard``. Omit ``to`` if that is its records' final shard."""
        columns = {"shard": [shard], "to": [b"" if to is None else _compress(to)]}
        for (name, dtype), values in zip(self.kinds.items(), arrays):
            values = np.asarray(values, np.dtype(dtype).base)
            columns[name] = [
                _compress(
                    np.diff(values, prepend=dtype(0)) if name == "keys" else values
                )
            ]
        return pa.record_batch(columns)

    def read(self, parcel: dict) -> list[np.ndarray]:
        arrays = {
            name: _decompress(parcel[name], dtype) for name, dtype in self.kinds.items()
        }
        return [
            np.cumsum(values) if name == "keys" else values
            for name, values in arrays.items()
        ]

    def read_all(self, parcels: Iterable[dict]) -> list[np.ndarray]:
        return [np.concatenate(chunks) for chunks in zip(*map(self.read, parcels))]

    def _spans(self) -> list[int]:
        """Return the number of shards per destination range at each shuffle stage."""
        spans = [1]
        while spans[0] * FAN_OUT < self.shards:
            spans.insert(0, spans[0] * FAN_OUT)
        return spans

    def _in_loads(self, parcels: Iterator[dict]) -> Iterator[list[np.ndarray]]:
        batches = (
            [_decompress(parcel["to"], np.int64), *self.read(parcel)]
            for parcel in parcels
        )
        return coalesce_batches(batches, RELAYED_RECORDS)

    def _hop(
        self, sender_id: int, span: int, to: np.ndarray, arrays: Sequence[np.ndarray]
    ):
        """Yield one parcel per range of ``span`` shards, balancing senders across each range."""
        order = _argsort_by_shard(to)
        arrays_by_name = dict(zip(self.kinds, arrays))
        to, items = to[order].astype(np.int64), arrays_by_name.pop("items", None)
        records = {name: values[order] for name, values in arrays_by_name.items()}
        if items is not None:
            starts = counts_to_offsets(arrays_by_name["counts"])[order]
            offsets = counts_to_offsets(records["counts"])
            items = items[expand_ranges(starts, starts + records["counts"])[1]]
        for start, stop in pairwise([*np.flatnonzero(run_starts(to // span)), len(to)]):
            base_shard = int(to[start]) // span * span
            next_shard = base_shard + sender_id % min(span, self.shards - base_shard)
            slices = (
                (
                    items[offsets[start] : offsets[stop]]
                    if name == "items"
                    else records[name][start:stop]
                )
                for name in self.kinds
            )
            yield self.parcel(
                next_shard, *slices, to=to[start:stop] if span > 1 else None
            )
