"""GeoParquet writes pass a few megabytes at a time to a Python worker, regardless of task size."""

import pyarrow.parquet as pq

from landloom.functions import geometry as G
from landloom.operators import validity
from landloom.operators.batches import MAX_BATCH_BYTES
from landloom.sources.geoparquet import read_geoparquet, write_geoparquet
from tests.support.large import generate_circles
from tests.support.plans import get_plan_metrics


def test_large_geometries_are_written_in_small_batches(spark, largest_batch, tmp_path):
    assert (
        write_geoparquet(generate_circles(spark, 100, 5000), str(tmp_path / "layer"))
        == 100
    )
    assert 0 < largest_batch.value < 1.5 * MAX_BATCH_BYTES
    stored_df = G.decode_geometry(read_geoparquet(spark, str(tmp_path / "layer")))
    assert stored_df.filter(G.position_count() == 5001).count() == 100


def test_writer_buffers_few_batches_per_row_group(spark, tmp_path):
    assert (
        write_geoparquet(generate_circles(spark, 200, 5000), str(tmp_path / "layer"))
        == 200
    )
    (footer,) = map(pq.read_metadata, (tmp_path / "layer").glob("*.parquet"))
    row_groups = [footer.row_group(i) for i in range(footer.num_row_groups)]
    assert sum(group.num_rows for group in row_groups) == 200
    assert max(group.total_byte_size for group in row_groups) < 4 * MAX_BATCH_BYTES


def test_reading_repaired_geometries_uses_no_python_worker(spark):
    repaired_df = validity.make_valid(generate_circles(spark, 3, 2))
    assert [row.repaired for row in repaired_df.collect()] == [True] * 3
    assert get_plan_metrics(repaired_df, "MapInArrow", "pythonNumRowsReceived") == []
