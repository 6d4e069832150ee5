"""Test that every job handles empty input tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from landloom.jobs import JOBS

# Expected row counts for reports that return rows even when the input is empty.
FIXED_ROW_COUNTS = {
    "admin_rollup": 1,
    "balanced_map_shards": 64,
    "checks_before_and_after_repair": 18,
    "city_bounds": 1,
    "count_stored_regions_within": 1,
    "duplicate_key_audit": 5,
    "duplicates_on_best_key": 1,
    "geometry_profiles": 3,
    "layer_extent": 1,
    "point_round_trip": 1,
    "population_breaks": 5,
    "publish_layers": 2,
    "qa_report": 7,
    "region_nulls": 1,
    "resume_full_refresh": 10,
    "row_counts": 3,
}


@pytest.fixture(scope="module")
def started(start_jobs, data_dir, tmp_path_factory):
    empty_data_dir = tmp_path_factory.mktemp("empty")
    for path in Path(data_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), empty_data_dir / path.name)
    return start_jobs(str(empty_data_dir))


@pytest.mark.parametrize("job", JOBS)
def test_job_runs_on_empty_tables(started, job):
    assert len(started[job].result()) == FIXED_ROW_COUNTS.get(job, 0)
