"""Test that point blocks reach Python workers in bounded batches, regardless of partition size."""

from landloom.operators.batches import MAX_BATCH_BYTES
from landloom.operators.totals import aggregate_within_radius


def test_radius_aggregation_limits_batch_size(spark, largest_batch):
    grid_exprs = "id % 600 / 10 AS lon", "id div 600 / 10 AS lat"
    result_df = aggregate_within_radius(
        spark.range(300_000).selectExpr("id", *grid_exprs, "id AS weight"), 100.0
    )
    assert result_df.filter("near_count = 1 AND near_total = id").count() == 300_000
    assert 0 < largest_batch.value < 2 * MAX_BATCH_BYTES
