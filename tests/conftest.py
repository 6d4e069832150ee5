"""Shared fixtures: a Spark session and small input tables with edge-case rows appended."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import AccumulatorParam

from landloom.jobs import JOBS
from landloom.session import build_session
from tests.support.compare import collect
from tests.support.jts import Jts
from tests.support.odd_rows import FIRST_ID, build_edge_case_rows
from tests.support.shapes import from_wkb, is_usable

SMALLEST_SCALE_FACTOR = "sf0.001"
FEED_TABLES = ("survey_points", "city_changes", "admin1_changes")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=SMALLEST_SCALE_FACTOR,
        help="the folder of TEST_DATA_DIR to test on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for a single test."""
    overridden_keys = []

    def apply_settings(settings: dict):
        for key, value in settings.items():
            overridden_keys.append(key)
            spark.conf.set(key, value)

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable partition coalescing and broadcasts so small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.landloom.broadcastBytes": "-1",
        }
    )


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    source_dir = Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption(
        "--tables", SMALLEST_SCALE_FACTOR
    )
    tables_dir = tmp_path_factory.mktemp("tables")
    for name, rows in build_edge_case_rows().items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = [
            {**row, table.column_names[0]: FIRST_ID + i} for i, row in enumerate(rows)
        ]
        rows += rows[::7] if name in FEED_TABLES else []
        edge_cases = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


@pytest.fixture(scope="session")
def table(data_dir):
    """Read the rows of an input table, decoding any geometry into ``shape``."""

    @cache
    def read_rows(name: str) -> list[dict]:
        rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        return [{**row, "shape": from_wkb(row.get("geometry"))} for row in rows]

    return read_rows


@pytest.fixture(scope="session")
def usable_regions(table) -> dict[int, dict]:
    return {row["region_id"]: row for row in table("admin1") if is_usable(row["shape"])}


@pytest.fixture(scope="session")
def located_cities(table) -> list[dict]:
    """Return the cities with valid coordinates, sorted by ID, with (lon, lat) in ``at``."""
    usable = (row for row in table("cities") if is_usable(row["shape"]))
    points = (row for row in usable if row["shape"]["type"] == "Point")
    with_coords = ({**row, "at": tuple(row["shape"]["coordinates"])} for row in points)
    in_bounds = (
        row
        for row in with_coords
        if abs(row["at"][0]) <= 180 and abs(row["at"][1]) <= 90
    )
    return sorted(in_bounds, key=lambda row: row["city_id"])


@pytest.fixture(scope="session")
def run(spark, data_dir):
    """Run a job on the input tables and collect its rows."""
    return lambda job, **options: collect(job(spark, data_dir, **options))


@pytest.fixture(scope="module")
def start_jobs(request, spark):
    """Submit the jobs for a module's selected tests to a thread pool, given an input directory.

    Query planning dominates on small tables, so running jobs concurrently saves a lot of time.
    """
    pool = ThreadPoolExecutor(6)

    def submit_jobs(folder: str) -> dict[str, Future]:
        def run_job(job):
            return collect(JOBS[job](spark, folder))

        selected_tests = (
            item for item in request.session.items if item.module is request.module
        )
        jobs = [item.callspec.params["job"] for item in selected_tests]
        return {job: pool.submit(run_job, job) for job in jobs}

    yield submit_jobs
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sql(data_dir):
    """Run a DuckDB query on the input tables and collect its rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return lambda query: connection.sql(query).to_arrow_table().to_pylist()


@pytest.fixture(scope="session")
def jts(spark) -> Jts:
    return Jts(spark)


@pytest.fixture
def largest_batch(spark, monkeypatch):
    """Track the largest ``mapInArrow`` input or output batch in bytes, starting from Spark's default limit."""

    class MaxAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return 0

        def addInPlace(self, first, second):
            return max(first, second)

    max_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def record_sizes(batches):
        for batch in batches:
            max_bytes.add(batch.nbytes)
            yield batch

    def instrumented_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: record_sizes(func(record_sizes(batches))), schema
        )

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    monkeypatch.setattr(df_class, "mapInArrow", instrumented_map_in_arrow)
    return max_bytes
