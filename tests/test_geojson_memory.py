"""Test that GeoJSON export sends bounded batches to Python workers, regardless of partition size."""

from landloom.operators.batches import MAX_BATCH_BYTES
from landloom.sources.geojson import write_geojson
from tests.support.large import generate_circles


def test_write_geojson_limits_batch_size_for_large_features(
    spark, largest_batch, tmp_path
):
    assert write_geojson(generate_circles(spark, 40, 5000), str(tmp_path / "web")) == 40
    assert 0 < largest_batch.value < 1.5 * MAX_BATCH_BYTES
