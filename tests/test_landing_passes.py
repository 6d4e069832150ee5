"""Ingestion reads each input file once, writes few output files, and shuffles only skewed data."""

import pytest
from pyspark.sql.functions import from_json

from landloom.operators.features import PROPERTY_MAP_TYPE, profile_properties
from landloom.plans import upkeep
from landloom.sources.geojson import read_deliveries
from landloom.sources.landing import LandingZone
from tests.support import shapes as S
from tests.support.deliveries import write_delivery
from tests.support.plans import stage_totals

DELIVERY_SCHEMA = "file_id long, path string, landed_at timestamp, content string"


def _populate_inbox(inbox, counts):
    """Write one GeoJSON file per count, containing that many synthetic point features."""
    for file_index, count in enumerate(counts):
        features = (
            ({"name": f"{file_index}-{n}"}, S.point(file_index, n / 997))
            for n in range(count)
        )
        write_delivery(inbox, f"{file_index}.geojson", *features)


def test_mirror_reads_each_file_once(spark, tmp_path):
    zone = LandingZone(spark, f"{tmp_path}/raw")
    inbox = tmp_path / "in"
    for counts, expected_changes in (
        ([1, 1], ["added", "added"]),
        ([1, 2], ["unchanged", "corrected"]),
    ):
        _populate_inbox(inbox, counts)
        for file in inbox.iterdir():
            file.write_text(file.read_text().ljust(1_000_000))
        with stage_totals(spark) as metrics:
            actual = sorted(zone.mirror(read_deliveries(spark, str(inbox))).collect())
        assert [row.change for row in actual] == expected_changes
        assert zone.features().count() == sum(counts)
        assert 2_000_000 <= metrics["inputBytes"] < 2_500_000


def test_reload_coalesces_small_files(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    write_delivery(
        tmp_path / "admin1_files", "a.geojson", ({"name": "Only"}, S.box(0, 0, 1, 1))
    )
    _populate_inbox(tmp_path / "city_files", [2] * 30)
    files_df = upkeep.reload_inboxes(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted(row.n_rows for row in files_df.collect()) == [1] + [2] * 30
    assert 0 < len(list(tmp_path.glob("out/cities_raw/*/part=features/*.parquet"))) < 10
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "4m"
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


@pytest.mark.parametrize(
    "counts, shuffled", [([50] * 40, False), ([5000] + [1] * 39, True)]
)
def test_features_are_shuffled_only_when_skewed(spark, tmp_path, counts, shuffled):
    _populate_inbox(tmp_path / "in", counts)
    rows = [
        (n, file.name, None, file.read_text())
        for n, file in enumerate(tmp_path.glob("in/*"))
    ]
    zone = LandingZone(spark, f"{tmp_path}/raw 100% é+")
    zone.land(spark.createDataFrame(rows, DELIVERY_SCHEMA))
    with stage_totals(spark) as metrics:
        assert len(zone.features().collect()) == sum(counts)
    assert bool(metrics["shuffleWriteBytes"]) == shuffled


def test_mirror_handles_duplicate_empty_and_null_files(spark, tmp_path):
    duplicate_row = (1, "a", None, '{"type":"FeatureCollection","features":[{}]}')
    rows = [duplicate_row, duplicate_row, (2, "b", None, ""), (3, "c", None, None)]
    files_df = spark.createDataFrame(rows, DELIVERY_SCHEMA)
    zone = LandingZone(spark, str(tmp_path))
    assert sorted(zone.mirror(files_df).collect()) == [("a", "added")] * 2 + [
        ("b", "added")
    ]
    assert sorted(zone.mirror(files_df).collect()) == [("a", "unchanged")] * 4 + [
        ("b", "unchanged")
    ]
    assert [row.path for row in zone.quarantine().collect()] == ["b"]
    assert {row.change for row in zone.mirror(files_df.limit(0)).collect()} == {
        "removed"
    }
    assert zone.features().isEmpty()


def test_profile_properties_parses_json_once(spark):
    json_strings = ['{"a":1}', '{"a":null}', "{}", "[", None]
    features_df = spark.createDataFrame(
        [(1, text) for text in json_strings], "file_id long, text string"
    )
    profile_df = profile_properties(
        features_df.withColumn("properties", from_json("text", PROPERTY_MAP_TYPE))
    )
    assert profile_df.collect() == [("a", "a", 1, 2, 1, "number")]
    assert (
        profile_df._jdf.queryExecution().optimizedPlan().toString().count("from_json")
        == 1
    )
