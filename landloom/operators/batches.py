"""Apply vectorized functions to a DataFrame, one Arrow batch at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landloom.kernels.ragged import pack_lists, run_starts
from landloom.kernels.wkb import read_shapes

# Intermediate arrays are tens of times larger than their input, so cap the batch size.
MAX_BATCH_BYTES = 2 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size, unless the session already configures one."""
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, MAX_BATCH_BYTES)


def _split_oversized_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > MAX_BATCH_BYTES:
        yield from _split_oversized_batch(batch.slice(0, batch.num_rows // 2))
        yield from _split_oversized_batch(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch


def _to_arrow_array(values, field: pa.Field) -> pa.Array:
    return (values if isinstance(values, pa.Array) else pa.array(values)).cast(
        field.type
    )


def map_in_arrow(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Wrap ``mapInArrow`` to support arbitrary column names and low-memory workers.

    Plain ``mapInArrow`` parses a dot in a column name as a nested field, and each worker retains
    the memory of its largest task. This wrapper uses small batches, makes Arrow share NumPy's
    allocator, and releases unused memory at the end of each task.
    """
    configure_arrow_batch_size(df.sparkSession)
    column_names = df.columns
    renamed_df = df.toDF(*(f"_{position}" for position in range(len(column_names))))

    def run_and_release_memory(batches):
        pa.set_memory_pool(pa.system_memory_pool())
        yield from func(batch.rename_columns(column_names) for batch in batches)
        pa.system_memory_pool().release_unused()

    return renamed_df.mapInArrow(run_and_release_memory, schema)


def flat_map_batches(
    df: DataFrame, func: Callable, added_ddl: str, keep_columns: list[str]
) -> DataFrame:
    """Map each input row to zero or more output rows, without a shuffle.

    ``func(batch)`` returns the input row index of each output row, followed by one array for
    each column declared in ``added_ddl``. The ``keep_columns`` are passed through.
    """
    added_schema = StructType.fromDDL(f"struct<{added_ddl}>")
    arrow_schema = to_arrow_schema(added_schema)

    def process_batches(batches):
        for batch in (
            chunk
            for input_batch in batches
            for chunk in _split_oversized_batch(input_batch)
        ):
            source_indices, *values = func(batch)
            if len(source_indices):
                columns = [batch[name].take(source_indices) for name in keep_columns]
                columns += map(_to_arrow_array, values, arrow_schema)
                yield pa.record_batch(columns, keep_columns + arrow_schema.names)

    schema = StructType([*(df.schema[name] for name in keep_columns), *added_schema])
    return map_in_arrow(df, process_batches, schema)


def flat_map_geometries(
    layer: DataFrame, func: Callable, added_ddl: str, keep_geometry=False
) -> DataFrame:
    """Apply ``flat_map_batches`` to a layer's ``geometry`` column, which may be WKB or decoded.

    An output ``geometry`` column inherits the CRS metadata of the input column.
    """
    keep_columns = [
        name for name in layer.columns if keep_geometry or name != "geometry"
    ]
    result = flat_map_batches(
        layer,
        lambda batch: func(read_shapes(batch["geometry"])),
        added_ddl,
        keep_columns,
    )
    crs_metadata = layer.schema["geometry"].metadata
    if crs_metadata and "geometry" in result.columns:
        return result.withMetadata("geometry", crs_metadata)
    return result


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine a task's batches into tables of about ``target_rows`` rows for bulk processing."""
    buffered, n_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        n_rows += len(batch)
        if n_rows >= target_rows:
            yield pa.Table.from_batches(buffered)
            buffered, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffered)


def table_to_matrix(
    table: pa.Table | pa.RecordBatch, columns: Sequence[str]
) -> np.ndarray:
    """Stack the given columns as the rows of a matrix. They must not contain nulls."""
    return np.array([table[name].to_numpy() for name in columns])


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Cluster rows by key, letting Spark split a skewed key across tasks.

    The remaining columns break ties, so a retried task produces the same batches.
    """
    return df.hint("rebalance", key).sortWithinPartitions(key, *df.drop(key).columns)


def bundle_by_key(df: DataFrame, key: str) -> DataFrame:
    """Collect the non-key columns into ``bundle`` arrays per key, each at most one Arrow batch."""
    nested_df = cluster_by_key(df, key).select(
        key, struct(*df.drop(key).columns).alias("row")
    )

    def bundle_rows(batch):
        starts = np.flatnonzero(run_starts(batch[key].to_numpy(zero_copy_only=False)))
        return starts, pack_lists(np.diff(starts, append=len(batch)), batch["row"])

    row_type = nested_df.schema["row"].dataType.simpleString()
    return flat_map_batches(nested_df, bundle_rows, f"bundle array<{row_type}>", [key])
