"""Read and write GeoJSON source files using the standard library."""

import json
import re
from pathlib import Path

from tests.support import shapes as S
from tests.support.earth import from_mercator


def column_name(name: str) -> str:
    return re.sub("[ /-]", "_", name.strip().lower())


def to_int_or_none(value) -> int | None:
    return int(value) if type(value) in (int, float) and value % 1 == 0 else None


def document(file: dict) -> dict | None:
    try:
        parsed = json.loads(file["content"].removeprefix("\ufeff"))
        is_valid = parsed["type"] == "FeatureCollection" and isinstance(
            parsed["features"], list
        )
    except (ValueError, TypeError, KeyError):
        return None
    return parsed if is_valid else None


def crs_name(collection: dict) -> str | None:
    return (collection.get("crs") or {}).get("properties", {}).get("name")


def epsg_code(collection: dict) -> int | None:
    if collection.get("crs") is None or str(crs_name(collection)).endswith(
        ("CRS84", ":4326")
    ):
        return 4326
    return 3857 if str(crs_name(collection)).endswith(":3857") else None


def _parse_shape(geometry, epsg: int) -> dict | None:
    try:
        shape = S.map_positions(
            geometry, from_mercator if epsg == 3857 else lambda x, y: (x + 0, y + 0)
        )
        return S.from_wkb(S.to_wkb(shape))
    except (ValueError, TypeError, KeyError, S.struct.error):
        return None


def features(files: list[dict]) -> list[dict]:
    """Return the features of all valid files in source order, with geometries in EPSG:4326."""
    records = []
    for file in sorted(files, key=lambda file: file["file_id"]):
        collection = document(file)
        epsg = collection and epsg_code(collection)
        for pos, feature in enumerate(collection["features"] if epsg else []):
            properties = (feature or {}).get("properties") or {}
            records.append(
                {
                    "file_id": file["file_id"],
                    "landed_at": file["landed_at"],
                    "pos": pos,
                    "epsg": epsg,
                    "raw": properties,
                    "tidy": {
                        column_name(name): value for name, value in properties.items()
                    },
                    "shape": _parse_shape((feature or {}).get("geometry"), epsg),
                }
            )
    return records


def expected_regions(files: list[dict]) -> list[dict]:
    return [feature for feature in features(files) if not S.is_empty(feature["shape"])]


def expected_cities(files: list[dict]) -> list[dict]:
    usable_features = (
        feature for feature in features(files) if S.is_usable(feature["shape"])
    )
    return [
        feature for feature in usable_features if feature["shape"]["type"] == "Point"
    ]


def write_delivery(
    directory: Path, filename: str, *features: tuple[dict, dict]
) -> None:
    geojson_features = [
        {"type": "Feature", "properties": p, "geometry": shape} for p, shape in features
    ]
    directory.mkdir(parents=True, exist_ok=True)
    text = json.dumps(
        {"type": "FeatureCollection", "features": geojson_features}, indent=2
    )
    (directory / filename).write_text(text, "utf-8-sig")
