"""Cluster points into compact zones with spherical k-means.

Initial centres are fitted on a bounded-size summary aggregated by Spark, then refined by Lloyd
iterations over all points, with one aggregation per iteration. If the resulting cost exceeds that
of centres chosen by farthest-first traversal of all points, those centres are refined instead.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    col,
    count,
    desc,
    expr,
    lit,
    xxhash64,
)

from landloom.functions.sphere import VECTOR, vector_to_lonlat, with_unit_vector
from landloom.kernels.nearness import squared_distances
from landloom.operators.batches import table_to_matrix
from landloom.operators.lineage import checkpoint_with_metrics

MAX_SUMMARY_CELLS = 20_000
FARTHEST_PER_PASS = 20_000

# Candidate summary grids, in cells per unit. The coarsest always fits within MAX_SUMMARY_CELLS.
_GRID_RESOLUTIONS = {
    f"cells_{bits}": 2.0**bits for bits in (4, 7, 10, 13, 16, 20, 28, 60)
}


def _normalize_vectors(vectors, fallback):
    """Scale column vectors to unit length, using ``fallback`` where the norm is near zero."""
    norm = np.linalg.norm(vectors, axis=0)
    return np.where(norm > 1e-9, vectors / np.maximum(norm, 1e-9), fallback)


def _init_centres(points, weights, k, rng):
    """Select up to k initial centres by k-means++, or farthest-first if ``rng`` is None."""
    selected = []
    min_sq_dist = np.full(len(weights), 4.0)
    while len(selected) < k and min_sq_dist.any():
        probabilities = min_sq_dist * weights / (min_sq_dist * weights).sum()
        selected.append(
            min_sq_dist.argmax()
            if rng is None
            else rng.choice(len(min_sq_dist), p=probabilities)
        )
        min_sq_dist = np.minimum(
            min_sq_dist, squared_distances(points[:, selected[-1:]], points)[0]
        )
    return points[:, selected]


def _fit_on_summary(points, weights, centres):
    """Run weighted k-means on the summary until the cost converges. Return (cost, centres)."""
    cost = np.inf
    while True:
        sq_dists = squared_distances(centres, points)
        labels, previous_cost, cost = (
            sq_dists.argmin(axis=0),
            cost,
            (sq_dists.min(axis=0) * weights).sum(),
        )
        if cost >= previous_cost * 0.999:
            return cost, centres
        sums = np.array(
            [np.bincount(labels, weights * values, len(sq_dists)) for values in points]
        )
        centres = _normalize_vectors(sums, centres)


def _cell(scale: float) -> Column:
    return xxhash64(*(expr(f"floor({axis} * {scale!r}d)") for axis in VECTOR))


def _starting_centres(vectors: DataFrame, cell_counts: dict, k: int, restarts: int):
    """Return the lowest-cost centres fitted to the cell means of the finest grid within the limit."""
    finest_scale = max(
        scale
        for name, scale in _GRID_RESOLUTIONS.items()
        if cell_counts[name] <= MAX_SUMMARY_CELLS
    )
    means = (avg(axis).alias(axis) for axis in VECTOR)
    aggs = F.min("id").alias("id"), count("*").alias("n"), *means
    summary = vectors.groupBy(_cell(finest_scale)).agg(*aggs).toArrow().sort_by("id")
    points, weights = table_to_matrix(summary, VECTOR), summary["n"].to_numpy()
    points = _normalize_vectors(points, points)
    trials = (
        _fit_on_summary(points, weights, _init_centres(points, weights, k, rng))
        for rng in (None, *map(np.random.default_rng, range(restarts)))
    )
    return min(trials, key=lambda trial: trial[0])[1]


def _assign_nearest_centre(vectors: DataFrame, centres) -> DataFrame:
    """Add the index of the nearest centre as ``zone``, and the squared distance as ``cost``."""

    def cost_sql(centre):
        deltas = (f"({axis} - ({coord!r}d))" for axis, coord in zip(VECTOR, centre))
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    costs_df = vectors.selectExpr(
        "*", f"array({', '.join(map(cost_sql, centres.T.tolist()))}) costs"
    )
    nearest_exprs = (
        "array_min(costs) AS cost",
        "int(array_position(costs, cost) - 1) AS zone",
    )
    return costs_df.selectExpr("*", *nearest_exprs)


def _farthest_first_traversal(vectors: DataFrame, k: int):
    """Select up to k centres by farthest-first traversal, starting from the lowest id.

    Each pass collects the vectors farthest from the current centres. Adding a centre can only
    reduce distances, so selection continues on the driver as long as some collected vector is
    farther than every uncollected one.
    """
    centres = table_to_matrix(vectors.orderBy("id").limit(1).toArrow(), VECTOR)
    while centres.shape[1] < k:
        assigned_df = _assign_nearest_centre(vectors, centres).select(
            "id", *VECTOR, "cost"
        )
        candidates = assigned_df.orderBy(desc("cost"), "id").limit(FARTHEST_PER_PASS)
        candidates = candidates.toArrow().sort_by("id")
        points = table_to_matrix(candidates, VECTOR)
        min_sq_dist = candidates["cost"].to_numpy()
        uncollected_bound = (
            min_sq_dist.min() if len(min_sq_dist) == FARTHEST_PER_PASS else 0.0
        )
        if not min_sq_dist.any():
            break
        for _ in range(centres.shape[1], k):
            centres = np.column_stack([centres, points[:, min_sq_dist.argmax()]])
            min_sq_dist = np.minimum(
                min_sq_dist, ((points - centres[:, -1:]) ** 2).sum(axis=0)
            )
            if min_sq_dist.max() <= uncollected_bound:
                break
    return centres


def _run_lloyd_iterations(vectors: DataFrame, centres, k: int, tolerance: float):
    """Run Lloyd iterations over all vectors. Return (cost, centres ordered by lowest member id)."""
    while True:
        zones = (
            _assign_nearest_centre(vectors, centres)
            .groupBy("zone")
            .agg(
                F.min("id").alias("id"),
                F.sum("cost").alias("cost"),
                array(*map(F.sum, VECTOR)).alias("sum"),
            )
            .orderBy("id")
            .head(k)
        )
        centres = centres[:, [z.zone for z in zones]]
        sums = np.array([z.sum for z in zones]).T
        new_centres = _normalize_vectors(sums, centres)
        cost = sum(z.cost for z in zones)
        cost_reduction = np.linalg.norm(sums, axis=0) @ (
            (new_centres - centres) ** 2
        ).sum(axis=0)
        if len(zones) < k:
            farthest = (
                _assign_nearest_centre(vectors, centres)
                .orderBy(desc("cost"), "id")
                .first()
            )
            new_centres = np.column_stack(
                [new_centres, [farthest[axis] for axis in VECTOR]]
            )
            if farthest.cost < 1e-24:
                return cost, centres
        elif cost_reduction <= max(tolerance * cost, 1e-18):
            return cost, centres
        centres = new_centres


def kmeans_zones(
    points: DataFrame, k: int, tolerance: float = 0.005, restarts: int = 6
) -> DataFrame:
    """Cluster rows of (id, lon, lat) and return ``id``, ``zone``, ``centre_lon`` and ``centre_lat``.

    Iteration stops once updating the centres would reduce the cost by less than the fraction
    ``tolerance``. An empty zone is reseeded at the point farthest from its nearest centre. Zones
    are numbered in order of their lowest id.
    """
    cell_count_aggs = {
        name: approx_count_distinct(_cell(scale), 0.1)
        for name, scale in _GRID_RESOLUTIONS.items()
    }
    vectors, cell_counts = checkpoint_with_metrics(
        with_unit_vector(points).select("id", *VECTOR), **cell_count_aggs
    )
    centres = np.array([[1.0], [0.0], [0.0]])
    if any(cell_counts.values()):
        initial_centres = _starting_centres(vectors, cell_counts, k, restarts)
        cost, centres = _run_lloyd_iterations(vectors, initial_centres, k, tolerance)
        farthest_first_centres = _farthest_first_traversal(vectors, k)
        if (
            cost
            > _assign_nearest_centre(vectors, farthest_first_centres)
            .agg(F.sum("cost"))
            .first()[0]
        ):
            _, centres = _run_lloyd_iterations(
                vectors, farthest_first_centres, k, tolerance
            )
    lon, lat = vector_to_lonlat(
        *(lit(values)[col("zone")] for values in centres.tolist())
    )
    centre_cols = lon.alias("centre_lon"), lat.alias("centre_lat")
    return _assign_nearest_centre(vectors, centres).select("id", "zone", *centre_cols)
