"""Reference formulas for the sphere, Web Mercator and the WGS84 ellipsoid."""

import math

import numpy as np

from tests.support import shapes as S

A, FLATTENING = 6378137.0, 1 / 298.257223563
E = math.sqrt(FLATTENING * (2 - FLATTENING))


def to_mercator(lon, lat):
    lat = max(min(lat, 85.0511287798), -85.0511287798)
    return A * math.radians(lon), A * math.asinh(math.tan(math.radians(lat)))


def from_mercator(x, y):
    return math.degrees(x / A), (
        math.degrees(math.atan(math.sinh(y / A))) if math.isfinite(y) else y
    )


def unit_vectors(positions) -> np.ndarray:
    lon, lat = np.radians(np.reshape(positions, (-1, 2))).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def haversine_distances(origin, targets) -> np.ndarray:
    """Return the haversine distance in metres from ``origin`` to each target."""
    (lon, lat), (lons, lats) = np.radians(origin), np.radians(targets).T
    h = (
        np.sin((lats - lat) / 2) ** 2
        + np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
    )
    return 2 * 6371008.8 * np.arcsin(np.sqrt(np.minimum(h, 1)))


def _to_cartesian(positions):
    directions = unit_vectors(positions)
    return directions * [1, 1, 1 - E * E] / np.sqrt(1 - (E * directions[:, 2:]) ** 2)


def _geodesic_derivative(state):
    """Evaluate the geodesic ODE, in which acceleration is purely along the surface normal.

    The last state component accumulates the area between the geodesic and the equator.
    """
    position = state[:, :3]
    velocity = state[:, 3:6]
    axis_weights = np.array([1, 1, 1 / (1 - E * E)])
    normal = position * axis_weights
    magnitude = np.linalg.norm(normal, axis=1)
    acceleration = (
        -normal * ((velocity * velocity) @ axis_weights / magnitude**2)[:, None]
    )
    sin_lat = normal[:, 2] / magnitude
    area_per_radian = (
        (1 - E * E)
        / 2
        * (sin_lat / (1 - (E * sin_lat) ** 2) + np.arctanh(E * sin_lat) / E)
    )
    lon_rate = np.cross(position, velocity)[:, 2] / np.maximum(
        position[:, 0] ** 2 + position[:, 1] ** 2, 1e-6
    )
    return np.column_stack([velocity, acceleration, area_per_radian * lon_rate])


def _solve_geodesics(starts, ends, steps):
    """Return the edges' total (length, area to the equator), using the shooting method with RK4."""
    start_normal = unit_vectors(starts)
    start = _to_cartesian(starts)
    end = _to_cartesian(ends)
    velocity = np.zeros_like(start)
    residual = end - start
    while np.abs(residual).max(initial=0) > 1e-14:
        velocity += residual - start_normal * (residual * start_normal).sum(
            axis=1, keepdims=True
        )
        state = np.column_stack([start, velocity, np.zeros(len(start))])
        for _ in range(steps):
            k1 = _geodesic_derivative(state) / steps
            k2 = _geodesic_derivative(state + k1 / 2) / steps
            k3 = _geodesic_derivative(state + k2 / 2) / steps
            state = (
                state
                + (k1 + 2 * k2 + 2 * k3 + _geodesic_derivative(state + k3) / steps) / 6
            )
        residual = end - state[:, :3]
        end_normal = unit_vectors(ends)
        residual -= end_normal * (residual * end_normal).sum(axis=1, keepdims=True)
    area = state[:, 6].sum() if velocity.any() else 0.0
    return np.array([A * np.linalg.norm(velocity, axis=1).sum(), A * A * area])


def geodesic_measures(shape: dict | None) -> dict:
    """Compute ``area_km2`` and ``perimeter_km`` on the ellipsoid by numerical integration."""
    if not S.is_finite(shape) or any(abs(lat) > 90 for _, lat in S.positions(shape)):
        return {"area_km2": None, "perimeter_km": None}
    polar_area_per_radian = A * A * (1 + (1 - E * E) * math.atanh(E) / E) / 2
    area = perimeter = 0.0
    for polygon in S.polygons(shape):
        for ring_index, ring in enumerate(map(np.array, polygon)):
            starts, ends = ring[:-1], ring[1:]
            is_long = np.abs(ends - starts).max(axis=1) > 0.5
            totals = _solve_geodesics(starts[is_long], ends[is_long], steps=40)
            totals += _solve_geodesics(starts[~is_long], ends[~is_long], steps=2)
            # An edge along a pole has zero length but still contributes the area of its sector.
            is_polar = (np.abs(starts[:, 1]) == 90) & (starts[:, 1] == ends[:, 1])
            sweep_angle = np.radians((ends - starts)[is_polar, 0]) @ np.sign(
                starts[is_polar, 1]
            )
            area += abs(totals[1] + polar_area_per_radian * sweep_angle) * (
                -1 if ring_index else 1
            )
            perimeter += totals[0]
    area *= abs(area) >= 1
    return {"area_km2": float(area / 1e6), "perimeter_km": float(perimeter / 1e3)}
