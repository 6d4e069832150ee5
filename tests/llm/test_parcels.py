import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from landloom.llm import parcels
from landloom.llm.parcels import ShuffleCodec, bundle, map_shards


@pytest.mark.parametrize(("fan_out", "parcels_per_sender"), [(512, 50), (4, 4)])
def test_shuffle_delivers_items_exactly_once_despite_task_failures(
    spark, monkeypatch, fan_out, parcels_per_sender
):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    monkeypatch.setattr(parcels, "RELAYED_RECORDS", 100)
    codec = ShuffleCodec(50, {"keys": np.int64, "counts": np.int64, "items": np.uint32})

    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise OSError("lost")

    def send(batches):
        ids = pa.Table.from_batches(batches)["id"].to_numpy()
        return fail_first_attempt(
            codec.send(*bundle(ids * 7 % 50, ids // 300 - 4, ids))
        )

    def receive(shard, shard_records):
        keys, counts, items = codec.read_all(shard_records)
        columns = [
            np.full(len(items), shard),
            np.repeat(keys, counts),
            items.astype(np.int64),
        ]
        return fail_first_attempt(
            [pa.record_batch(columns, ["shard", "owner", "item"])]
        )

    sent_df = spark.range(0, 6000, 1, 3).mapInArrow(send, codec.schema)
    received_df = map_shards(
        codec.delivered(sent_df), 50, receive, "shard long, owner long, item long"
    )
    assert sorted(received_df.collect()) == sorted(
        (n * 7 % 50, n // 300 - 4, n) for n in range(6000)
    )
    assert sent_df.count() == 3 * parcels_per_sender
