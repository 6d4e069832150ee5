"""End-to-end job tests on a small synthetic dataset with hand-computed expected results."""

import math
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows
from tests.support.shapes import box, point, to_wkb, from_wkt


def at(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2025, 3, day, hour, minute, tzinfo=UTC)


HOLE_RINGS = box(10.5, 20.5, 11.5, 21.5)["coordinates"]
POLYGON_WITH_HOLE = {
    "type": "Polygon",
    "coordinates": box(10, 20, 12, 22)["coordinates"] + HOLE_RINGS,
}

# Table name -> (column names, *rows). Edge cases: region East is duplicated, Border is on the
# boundary between West and East, Dune is on the edge of a polygon hole and Eyot is inside it,
# Flip has lon/lat swapped, and Guest is located outside its declared country.
INPUT_TABLES = {
    "admin1": (
        "region_id adm1_code name admin adm0_a3 region geometry",
        (1, "A-1", "West", "Canada", "CAN", "North", box(0, 0, 2, 2)),
        (2, "A-2", "East", "Canada", "CAN", "North", box(2, 0, 4, 2)),
        (3, "A-2", "East", "Canada", "CAN", "North", box(2, 0, 4, 2)),
        (4, " B-1", "", "Brava", "BRA", None, POLYGON_WITH_HOLE),
        (5, "C-1", None, "Canada", "CAN", None, None),
        (6, None, "Void", None, None, None, from_wkt("POLYGON EMPTY")),
        (7, "A-0", "Tie", "Brava", "BRA", None, box(20, 0, 21, 1)),
    ),
    "cities": (
        "city_id name adm0name adm0_a3 featurecla pop_max geometry",
        (1, "Alder", "Canada", "CAN", "town", 100, point(1, 1)),
        (2, "Border", "Canada", "CAN", "town", 50, point(2, 1)),
        (3, "Cedar", "Canada", "CAN", "village", None, point(3.5, 1)),
        (4, "Dune", "Brava", "BRA", "town", 7, point(10.5, 21)),
        (5, "Eyot", "Brava", "BRA", "village", -99, point(11, 21)),
        (6, "Flip", "Brava", "BRA", "town", 1000, point(21.75, 10.25)),
        (7, None, None, None, None, 20, None),
        (8, "Guest", "Canada", "CAN", "village", 7, point(20.5, 0.5)),
    ),
    "urban_areas": (
        "urban_id geometry",
        (1, box(0.5, 0.5, 1, 1)),
        (2, box(0.75, 0.75, 1.5, 1.5)),
    ),
    "region_metrics": (
        "line_id adm1_code city_count sum_pop_max",
        (1, "A-1", "5", "10"),
        (2, "\tA-1 ", "1.20e+01", "1234.5"),
        (3, "A-2", " 4 ", "+7."),
        (4, "B-1", "n/a", "Infinity"),
        (5, None, "2", "1,024"),
        (6, "c-1", "9", None),
    ),
    "survey_points": (
        "point_id lon lat device_id observed_at received_at",
        (1, 1.5, 1, 1, at(1, 10), at(1, 10, 1)),
        (2, 3, 1, 1, at(1, 10, 10), at(1, 10, 11)),
        (2, 3, 1, 1, at(1, 10, 10), at(1, 10, 11)),
        (3, 1.5, 1, 1, at(2), at(2, 2)),
        (4, 20.5, 0.5, 2, at(2, 10), at(2, 10)),
        (5, math.nan, 1, None, at(2, 10, 30), at(2, 10, 30)),
        (6, 0, 0, 2, at(3, 10), at(3, 10)),
        (7, -0.25, 0, 2, at(3, 10, 30), at(3, 10, 30)),
    ),
    "city_changes": (
        "change_id city_id op changed_at received_at name pop_max geometry",
        (1, 1, "upsert", at(5), at(5), "Alder", 110, point(3, 1)),
        (2, 1, "upsert", at(4), at(6), "Stale", 999, point(1, 1)),
        (3, 8, "delete", at(4), at(7), None, None, None),
        (4, 9, "upsert", at(4), at(8), "New", 5, point(0.5, 0.5)),
    ),
    "admin1_changes": (
        "change_id region_id op changed_at received_at adm1_code name admin geometry",
        (1, 1, "upsert", at(2), at(2), "A-1", "Narrow", "Canada", box(0, 0, 1, 2)),
        (2, 7, "delete", at(3), at(3), None, None, None, None),
    ),
    "map_views": (
        "view_id xmin ymin xmax ymax",
        (1, 0, 0, 3.5, 2),
        (2, 20, 0, 1.5, 30),
        (3, 0, 2, 5, 0),
    ),
}

# Job name -> (column names, *rows). Covers every output row, but only the listed columns.
EXPECTED_RESULTS = {
    "top_regions_by_points": (
        "rank admin_country admin1_name adm1_code city_count sum_pop_max",
        (1, "Canada", "East", "A-2", 4, 100.0),
        (2, "Canada", "West", "A-1", 2, 150.0),
        (3, "Brava", "", " B-1", 1, 7.0),
        (4, "Brava", "Tie", "A-0", 1, 7.0),
    ),
    "country_breakdown": (
        "rank province adm1_code city_count sum_pop_max",
        *[(1, "East", "A-2", 4, 100.0), (2, "West", "A-1", 2, 150.0)],
    ),
    "spatial_join": (
        "city_id region_id",
        *[(1, 1), (2, 1), (2, 2), (2, 3), (3, 2), (3, 3), (4, 4), (8, 7)],
    ),
    "assign_city_to_region": (
        "city_id status n_regions region_id",
        *[
            (1, "single", 1, 1),
            (2, "shared", 3, 1),
            (3, "shared", 2, 2),
            (4, "single", 1, 4),
        ],
        *[(5, "outside", 0, None), (6, "outside", 0, None), (7, "unlocated", 0, None)],
        (8, "single", 1, 7),
    ),
    "admin_rollup": (
        "level admin region n_pairs city_count sum_pop_max",
        *[("group", "Canada", "North", 6, 3, 150), ("group", "Brava", None, 2, 2, 14)],
        *[("country", "Canada", None, 6, 3, 150), ("country", "Brava", None, 2, 2, 14)],
        ("world", None, None, 8, 5, 164),
    ),
    "top_cities_per_region": (
        "region_id rank city_id pop_share",
        *[(1, 1, 1, 2 / 3), (1, 2, 2, 1 / 3), (2, 1, 2, 1.0), (3, 1, 2, 1.0)],
        *[(4, 1, 4, 1.0), (7, 1, 8, 1.0)],
    ),
    "urban_share_by_region": (
        "region_id city_count urban_cities population urban_share",
        *[(1, 2, 1, 150, 2 / 3), (2, 2, 0, 50, 0.0), (3, 2, 0, 50, 0.0)],
        *[(4, 1, 0, 7, 0.0), (7, 1, 0, 7, 0.0)],
    ),
    "country_mismatch_report": (
        "city_id declared_a3 found_a3 region_id",
        (8, "CAN", "BRA", 7),
    ),
    "fix_swapped_axes": ("city_id lon lat region_id", (6, 10.25, 21.75, 4)),
    "cleaned_figures": (
        "line_id code city_count sum_pop_max",
        *[(1, "A-1", 5.0, 10.0), (2, "A-1", 12.0, 1234.5), (3, "A-2", 4.0, 7.0)],
        *[(4, "B-1", 0.0, 0.0), (5, "", 2.0, 0.0), (6, "c-1", 9.0, 0.0)],
    ),
    "attach_metrics": (
        "region_id code line_id city_count",
        *[
            (1, "A-1", 2, 12.0),
            (2, "A-2", 3, 4.0),
            (3, "A-2", 3, 4.0),
            (4, "B-1", 4, 0.0),
        ],
        *[(5, "C-1", None, 0.0), (6, "", 5, 2.0), (7, "A-0", None, 0.0)],
    ),
    # Canada's counts 0, 4, 4, 12 give the breaks 0, 4, 4, 4, 4.
    "choropleth_table": (
        "region_id display_name city_count class_index color legend pop_label",
        (1, "West", 12.0, 5, "#084081", "≥ 4", "1,235"),
        (2, "East", 4.0, 5, "#084081", "≥ 4", "7"),
        (3, "East", 4.0, 5, "#084081", "≥ 4", "7"),
        (5, "Unknown", 0.0, 1, "#7bccc4", "0–4", "0"),
    ),
    # The global counts 0, 0, 0, 2, 4, 4, 12 give the breaks 0, 0, 2, 4, 4.
    "world_classes": (
        "region_id class_index",
        *[(1, 5), (2, 5), (3, 5), (4, 2), (5, 2), (6, 3), (7, 2)],
    ),
    "world_labels": (
        "region_id display_name legend",
        *[
            (1, "West", "≥ 4"),
            (2, "East", "≥ 4"),
            (3, "East", "≥ 4"),
            (4, "Unknown", "0–2"),
        ],
        *[(5, "Unknown", "0–2"), (6, "Void", "2–4"), (7, "Tie", "0–2")],
    ),
    "choropleth_by_country": (
        "region_id city_count breaks class_index",
        *[(1, 2, "0,2,2,2,2", 5), (2, 2, "0,2,2,2,2", 5), (3, 2, "0,2,2,2,2", 5)],
        *[(4, 1, "1,1,1,1,1", 5), (5, 0, "0,2,2,2,2", 1), (6, 0, "0,0,0,0,0", 5)],
        (7, 1, "1,1,1,1,1", 5),
    ),
    # The populations -99, 0, 7, 7, 20, 50, 100, 1000 give the breaks 0, 7, 20, 50, 100.
    "classify_cities": (
        "display_name pop_label class_index",
        *[
            ("Alder", "100", 5),
            ("Border", "50", 4),
            ("Cedar", "0", 1),
            ("Dune", "7", 2),
        ],
        *[
            ("Eyot", "-99", 0),
            ("Flip", "1,000", 5),
            ("City", "20", 3),
            ("Guest", "7", 2),
        ],
    ),
    "population_breaks": (
        "break_index pop_max",
        (0, 7),
        (1, 7),
        (2, 20),
        (3, 50),
        (4, 100),
    ),
    "country_totals": (
        "adm0_a3 city_count sum_pop_max",
        *[("CAN", 4, 157), ("BRA", 3, 908), (None, 1, 20)],
    ),
    "ranked_countries": ("rank adm0name", (1, "Canada"), (2, "Brava"), (3, None)),
    "largest_cities": ("rank city_id", *enumerate([6, 1, 2, 7, 4, 8, 5, 3], 1)),
    "first_cities": ("city_id", *zip(range(1, 9))),
    "city_sample": ("city_id", (1,), (2,), (3,), (8,)),
    "city_bounds": ("xmin ymin xmax ymax", (1.0, 0.5, 21.75, 21.0)),
    "city_classes_through_sql": (
        "featurecla n_rows n_points",
        *[("town", 4, 4), ("village", 3, 3), (None, 1, 0)],
    ),
    "row_counts": ("layer n_rows", ("admin1", 7), ("cities", 8), ("pairs", 8)),
    "regions_of_country": ("region_id", (1,), (2,), (3,), (5,)),
    "non_empty_regions": (
        "region_id n_positions",
        *[(1, 5), (2, 5), (3, 5), (4, 10), (5, None), (7, 5)],
    ),
    "region_nulls": ("nulls_admin nulls_name nulls_region nulls_gn_id", (1, 1, 4, 7)),
    "duplicates_on_best_key": ("key_name duplicate_rows", ("adm1_code", 2)),
    "duplicate_key_audit": (
        "key_name n_values duplicate_rows null_rows",
        *[("adm1_code", 6, 2, 1), ("iso_3166_2", 1, 7, 7), ("gn_id", 1, 7, 7)],
        *[("adm0_a3 / name", 6, 2, 2), ("admin / name", 6, 2, 2)],
    ),
    "layer_extent": (
        "level admin n_shapes xmin ymin xmax ymax",
        ("country", "Canada", 3, 0.0, 0.0, 4.0, 2.0),
        ("country", "Brava", 2, 10.0, 0.0, 21.0, 22.0),
        ("layer", None, 5, 0.0, 0.0, 21.0, 22.0),
    ),
    "geoparquet_by_country": (
        "adm0_a3 n_rows n_points sum_pop_max xmax crs",
        ("CAN", 4, 4, 157, 20.5, "EPSG:4326"),
        ("BRA", 3, 3, 908, 21.75, "EPSG:4326"),
        (None, 1, 0, 20, None, "EPSG:4326"),
    ),
    "point_round_trip": (
        "n_rows n_points min_lon max_lon max_lat",
        (8, 7, -0.25, 20.5, 1.0),
    ),
    "region_overlaps": (
        "region_a region_b overlap_deg2 share_of_smaller",
        (2, 3, 4.0, 1.0),
    ),
    "dissolve_countries": (
        "admin n_regions area_deg2 outline_deg",
        *[("Canada", 3, 8.0, 12.0), ("Brava", 2, 4.0, 16.0)],
    ),
    "viewport_city_counts": (
        "view_id city_count sum_pop_max top_city_id",
        *[(1, 2, 150, 1), (2, 3, 1107, 6), (3, None, None, None)],
    ),
    "merge_city_changes": (
        "city_id pop_max last_change_id",
        *[(1, 110, 1), (2, 50, None), (3, None, None), (4, 7, None), (5, -99, None)],
        *[(6, 1000, None), (7, 20, None), (9, 5, 4)],
    ),
    "stream_city_upserts": (
        "city_id change_id deleted name lon",
        *[
            (1, 1, False, "Alder", 3.0),
            (8, 3, True, None, None),
            (9, 4, False, "New", 0.5),
        ],
    ),
    "refresh_region_totals": (
        "region_id old_count old_pop new_count new_pop",
        *[(1, 2, 150, 2, 55), (2, 2, 50, 3, 160), (3, 2, 50, 3, 160), (4, 1, 7, 1, 7)],
        *[(5, 0, 0, 0, 0), (6, 0, 0, 0, 0), (7, 1, 7, 0, 0)],
    ),
    "boundary_history": (
        "region_id version valid_from valid_to",
        *[(1, 1, None, at(2)), (1, 2, at(2), None), (7, 1, None, at(3))],
        *[(region_id, 1, None, None) for region_id in (2, 3, 4, 5, 6)],
    ),
    "reassigned_cities": (
        "city_id old_region_id new_region_id",
        (2, 1, 2),
        (8, 7, None),
    ),
    "points_in_region_as_of": (
        "point_id region_id name change_id",
        *[(1, 1, "West", None), (2, 2, "East", None), (3, None, None, None)],
        *[(4, 7, "Tie", None), (6, 1, "Narrow", 1), (7, None, None, None)],
    ),
    "stream_region_daily_counts": (
        "region_id day n_points n_devices",
        *[(region_id, date(2025, 3, 1), 1, 1) for region_id in (1, 2, 3)],
        *[(7, date(2025, 3, 2), 1, 1), (1, date(2025, 3, 3), 1, 1)],
    ),
    "stream_border_crossings": (
        "point_id device_id from_region_id to_region_id",
        *[(2, 1, 1, 2), (6, 2, 7, 1), (7, 2, 1, None)],
    ),
    "stream_feed_quality": (
        "hour_start n_rows n_repeats n_invalid n_zero n_late",
        *[(at(1, 10), 3, 1, 0, 0, 0), (at(2, 2), 1, 0, 0, 0, 1)],
        *[(at(2, 10), 2, 0, 1, 0, 0), (at(3, 10), 2, 0, 0, 1, 0)],
    ),
    "device_trips": (
        "trip_id n_points length_m from_region_id to_region_id geometry",
        *[(1, 1, 0.0, 1, 1, None), (2, 1, 0.0, 2, 2, None), (3, 1, 0.0, 1, 1, None)],
        (4, 1, 0.0, 7, 7, None),
        (
            6,
            2,
            6371008.8 * math.pi / 720,
            1,
            None,
            to_wkb(from_wkt("LINESTRING(0 0,-0.25 0)")),
        ),
    ),
}


def _rows_to_dicts(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.fixture(scope="module")
def started(start_jobs, data_dir, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("world")
    for name, table in INPUT_TABLES.items():
        rows = [
            row | {"geometry": row.get("geometry") and to_wkb(row["geometry"])}
            for row in _rows_to_dicts(*table)
        ]
        schema = pq.read_schema(f"{data_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), input_dir / f"{name}.parquet"
        )
    return start_jobs(str(input_dir))


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_output_matches_expected_rows(started, job):
    expected = _rows_to_dicts(*EXPECTED_RESULTS[job])
    actual = [
        {name: row[name] for name in expected[0]} for row in started[job].result()
    ]
    assert_same_rows(actual, expected)
