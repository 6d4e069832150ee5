"""Check that Python workers reproject WKB in batches of a few megabytes, regardless of task size."""

import pyarrow as pa
from pyspark.sql.functions import lit

from landloom.functions import geometry as G
from landloom.functions.projection import MERCATOR
from landloom.operators.batches import MAX_BATCH_BYTES
from landloom.operators.crs import to_crs
from tests.support import shapes as S


def test_large_shapes_are_decoded_in_small_batches(spark, largest_batch, monkeypatch):
    original_decode = G._decode

    def decode_spy(column: pa.Array) -> pa.Array:
        largest_batch.add(column.nbytes)
        return original_decode(column)

    monkeypatch.setattr(G, "_decode", decode_spy)
    line_wkb = S.to_wkb(
        {"type": "LineString", "coordinates": [[n / 100, 1.0] for n in range(5000)]}
    )
    layer = spark.range(0, 100, 1, 1).withColumn("geometry", lit(line_wkb))
    assert to_crs(layer, MERCATOR).filter(G.position_count() == 5000).count() == 100
    assert 0 < largest_batch.value < 1.5 * MAX_BATCH_BYTES
