"""Check that stored results are independent of batching, duplicates, arrival order and restarts."""

import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from landloom.jobs import JOBS
from landloom.plain_sql import load_job_sql
from landloom.plans.inputs import read_regions
from landloom.sources.stored import KeyedTable
from landloom.sources.tables import read_table
from landloom.streaming.cities import CityChangeHandler
from landloom.streaming.feeds import backfill
from landloom.streaming.fixes import (
    BorderCrossingHandler,
    DailyCountsHandler,
    FeedQualityHandler,
)
from tests.support.compare import assert_same_rows, collect


@pytest.fixture(scope="module")
def half_fed(data_dir, tmp_path_factory) -> str:
    """Return the path to a copy of the input tables with only half of each change feed."""
    tables_dir = shutil.copytree(data_dir, tmp_path_factory.mktemp("half") / "tables")
    for feed in ("city_changes", "admin1_changes"):
        changes = pq.read_table(f"{data_dir}/{feed}.parquet")
        has_arrived = pc.equal(pc.bit_wise_and(changes["change_id"], 2), 0)
        pq.write_table(changes.filter(has_arrived), tables_dir / f"{feed}.parquet")
    return str(tables_dir)


@pytest.mark.parametrize(
    "job",
    [
        "merge_city_changes",
        "boundary_history",
        "refresh_region_totals",
        "reassigned_cities",
    ],
)
def test_late_and_duplicate_changes_merge_into_stored_table(
    spark, half_fed, run, sql, tmp_path, job
):
    JOBS[job](spark, half_fed, out_dir=str(tmp_path))
    assert_same_rows(run(JOBS[job], out_dir=str(tmp_path)), sql(load_job_sql(job)))


def test_unknown_ops_are_quarantined(spark, run, table, tmp_path):
    run(JOBS["merge_city_changes"], out_dir=str(tmp_path))
    quarantined_df = KeyedTable(
        spark, f"{tmp_path}/city_changes_unknown", ["change_id"]
    ).rows()
    unknown_op_ids = {
        c["change_id"]
        for c in table("city_changes")
        if c["op"] not in ("upsert", "delete")
    }
    assert sorted(row.change_id for row in quarantined_df.collect()) == sorted(
        unknown_op_ids
    )


def _fail_and_restart(feed_df, make_handler, out_dir):
    """Fail just after the second batch is written, then restart so that the batch is replayed."""
    initial_handler = make_handler()
    restarted_handler = make_handler()
    resumed_batch_ids = []

    def process_and_fail(batch_df, batch_id):
        initial_handler(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped")

    def process_after_restart(batch_df, batch_id):
        resumed_batch_ids.append(batch_id)
        restarted_handler(batch_df, batch_id)

    with pytest.raises(StreamingQueryException, match="stopped"):
        backfill(feed_df, "received_at", process_and_fail, out_dir, 3)
    backfill(feed_df, "received_at", process_after_restart, out_dir, 3)
    assert resumed_batch_ids == [1, 2]
    return restarted_handler


def test_city_states_after_restart(spark, data_dir, sql, tmp_path):
    feed_df = read_table(spark, data_dir, "city_changes")
    out_dir = str(tmp_path)
    handler = _fail_and_restart(
        feed_df, lambda: CityChangeHandler(spark, out_dir), out_dir
    )
    expected = {
        row["city_id"]: row["change_id"]
        for row in sql(load_job_sql("stream_city_upserts"))
    }
    assert (
        dict(handler.table.rows().select("city_id", "change_id").collect()) == expected
    )


def test_daily_counts_after_restart(spark, data_dir, sql, tmp_path):
    feed_df = read_table(spark, data_dir, "survey_points")
    out_dir = str(tmp_path)
    handler = _fail_and_restart(
        feed_df,
        lambda: DailyCountsHandler(read_regions(spark, data_dir), out_dir),
        out_dir,
    )
    assert_same_rows(
        collect(handler.counts()), sql(load_job_sql("stream_region_daily_counts"))
    )
    late_points_sql = "SELECT DISTINCT point_id FROM survey_points WHERE received_at - observed_at > '1 hour'"
    assert_same_rows(
        collect(handler.late.rows().select("point_id")), sql(late_points_sql)
    )


def test_feed_quality_with_duplicates_across_batches(spark, data_dir, sql, tmp_path):
    feed_df = read_table(spark, data_dir, "survey_points")
    handler = FeedQualityHandler(spark, str(tmp_path))
    deduped_df = feed_df.dropDuplicates(["point_id"])
    for batch_id, batch_df in (
        (0, feed_df.exceptAll(deduped_df)),
        (1, deduped_df),
        (1, deduped_df),
        (2, feed_df.limit(0)),
    ):
        handler(batch_df, batch_id)
    assert_same_rows(
        collect(handler.report()), sql(load_job_sql("stream_feed_quality"))
    )


def test_crossings_with_out_of_order_batches(spark, data_dir, sql, tmp_path):
    feed_df = read_table(spark, data_dir, "survey_points")
    handler = BorderCrossingHandler(read_regions(spark, data_dir), str(tmp_path))
    for batch_id, day_range in (
        (0, "1 AND 9"),
        (1, "14 AND 31"),
        (2, "10 AND 13"),
        (2, "10 AND 13"),
    ):
        handler(feed_df.filter(f"day(observed_at) BETWEEN {day_range}"), batch_id)
    assert_same_rows(
        collect(handler.crossings()), sql(load_job_sql("stream_border_crossings"))
    )
