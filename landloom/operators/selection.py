"""Filter the rows of a layer by attribute, geometry quality or location."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    exists,
    flatten,
    get,
    lit,
    size,
)

from landloom.functions.geometry import (
    bounds,
    decode_geometry,
    is_empty,
    parts_of_dimension,
    get_paths,
)
from landloom.functions.text import named
from landloom.operators.batches import flat_map_geometries
from landloom.operators.columns import existing_columns
from landloom.operators.ordering import SortOrder, top_n_rows
from landloom.operators.validity import with_quality_flags


def filter_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows where ``column`` equals ``value``. Case and whitespace matter; null never matches."""
    return df.filter(named(column) == value)


def drop_empty_shapes(layer: DataFrame) -> DataFrame:
    """Drop empty shapes but keep null ones, whose attributes may still be needed."""
    return decode_geometry(layer).filter(~is_empty())


def filter_usable_shapes(layer: DataFrame) -> DataFrame:
    """Keep shapes that are parseable, non-empty and finite, preserving their input encoding."""
    return flat_map_geometries(
        layer, lambda shapes: [np.flatnonzero(shapes.usable)], "", keep_geometry=True
    )


def filter_valid_shapes(layer: DataFrame, mostly_points: bool = False) -> DataFrame:
    """Drop null, empty and invalid shapes, and return the rest decoded."""
    flagged_df = with_quality_flags(layer, mostly_points)
    valid_df = flagged_df.filter(~col("is_empty") & ~col("is_invalid"))
    return valid_df.select(*map(named, layer.columns))


@dataclass(frozen=True)
class SampleRule:
    """Rule for selecting a small regional sample from a layer whose schema is not known in advance.

    Filters on the first column of ``candidates`` that exists, even if no row matches. If none
    exists, the sample is the first ``fallback_rows`` rows. ``cap`` limits a filtered sample.
    """

    candidates: Mapping[str, str]
    fallback_rows: int
    cap: int | None = None

    def matches(self, layer: DataFrame) -> Column:
        """Return the sample's filter predicate, before any row limit is applied."""
        for column in existing_columns(layer, list(self.candidates)):
            return named(column) == self.candidates[column]
        return lit(True)

    def apply(self, layer: DataFrame, order: SortOrder) -> DataFrame:
        limit = (
            self.cap
            if existing_columns(layer, list(self.candidates))
            else self.fallback_rows
        )
        matched_df = layer.filter(self.matches(layer))
        return matched_df if limit is None else top_n_rows(matched_df, order, limit)


def _count_matching_edges(path: Column, predicate) -> Column:
    """Count the path's edges that satisfy ``predicate(a, b)``. A point counts as a zero-length edge."""
    return size(
        F.filter(path, lambda a, i: predicate(a, coalesce(get(path, i + 1), a)))
    )


def filter_within_envelope(layer: DataFrame, envelope: tuple[float, ...]) -> DataFrame:
    """Keep usable shapes that lie within (xmin, ymin, xmax, ymax) and intersect its interior.

    A stored ``bbox`` column is filtered first, so Parquet statistics can prune without decoding.
    A shape that lies entirely on the envelope's boundary intersects the interior if it encloses it.
    """
    xmin, ymin, xmax, ymax = map(float, envelope)

    def is_within_envelope(box):
        within_x = (box["xmin"] >= xmin) & (box["xmax"] <= xmax)
        return within_x & (box["ymin"] >= ymin) & (box["ymax"] <= ymax)

    def is_off_boundary(a, b):
        on_vertical_side = (a["x"] == b["x"]) & a["x"].isin(xmin, xmax)
        return ~on_vertical_side & ~((a["y"] == b["y"]) & a["y"].isin(ymin, ymax))

    def crosses_centre_ray(a, b):
        centre_y = (ymin + ymax) / 2
        return (a["x"] == xmax) & ((a["y"] > centre_y) != (b["y"] > centre_y))

    rings = flatten(parts_of_dimension(2)["rings"])
    crossings = aggregate(
        rings,
        lit(0),
        lambda acc, ring: acc + _count_matching_edges(ring, crosses_centre_ray),
    )
    encloses = crossings % 2 == 1
    in_interior = (
        exists(
            get_paths(), lambda path: _count_matching_edges(path, is_off_boundary) > 0
        )
        | encloses
    )
    if "bbox" in layer.columns:
        layer = layer.filter(is_within_envelope(col("bbox")))
    return decode_geometry(layer).filter(
        exists(array(bounds()), is_within_envelope) & in_interior
    )
