"""Area and perimeter on the WGS84 ellipsoid, treating every edge as a shortest geodesic.

Each edge is mapped to a great circle on the auxiliary sphere. The longitude, length and area
integrals from Karney (2013), "Algorithms for geodesics", are evaluated by Gauss quadrature.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from landloom.kernels.shapes import MISSING
from landloom.operators.batches import flat_map_geometries

# The WGS84 ellipsoid.
SEMI_MAJOR_M = 6378137.0
FLATTENING = 1 / 298.257223563

_SEMI_MINOR = SEMI_MAJOR_M * (1 - FLATTENING)
_E2 = FLATTENING * (2 - FLATTENING)
_SECOND_E2 = _E2 / (1 - _E2)
_AUTHALIC_RADIUS_SQ = (
    SEMI_MAJOR_M**2 + _SEMI_MINOR**2 * math.atanh(_E2**0.5) / _E2**0.5
) / 2
_EARTH_AREA_M2 = 4 * math.pi * _AUTHALIC_RADIUS_SQ


def _area_polynomial(n_terms=9):
    """Expand (t(x) - t(e'^2)) / (x - e'^2) as a series; t(x) = x + sqrt(1 + 1/x) asinh(sqrt x)."""
    series = [1.0, 1 / 3]
    for n in range(2, n_terms):
        series.append(-series[-1] * (2 * n - 2) / (2 * n + 1))
    series[1] += 1
    return np.polydiv(series[::-1], [1, -_SECOND_E2])[0]


class _GreatCircleArcs:
    """Great-circle arcs between reduced latitudes ``beta1`` and ``beta2``.

    ``omega`` is the longitude difference on the auxiliary sphere. ``height`` holds the sine of the
    arc length from the equator at each quadrature point.
    """

    def __init__(self, beta1, beta2, nodes):
        self.points, self.weights = np.polynomial.legendre.leggauss(nodes)
        self.sin1 = np.sin(beta1)
        self.cos1 = np.cos(beta1)
        self.sin2 = np.sin(beta2)
        self.cos2 = np.cos(beta2)
        self.rise = np.sin(beta2 - beta1)

    def aim(self, omega):
        """Update the arcs for ``omega`` and return its excess over the ellipsoidal longitude."""
        versine = 2 * np.sin(omega / 2) ** 2
        east = self.cos2 * np.sin(omega)
        north = self.rise + self.sin1 * self.cos2 * versine
        sin_arc = np.maximum(np.sqrt(east * east + north * north), 1e-300)
        cos_arc = self.sin1 * self.sin2 + self.cos1 * self.cos2 * (1 - versine)
        east, north = east / sin_arc, north / sin_arc
        # Sine and squared cosine of the azimuth at which the great circle crosses the equator.
        sin_alpha0 = self.cos1 * east
        cos_alpha0_sq = north**2 + (self.sin1 * east) ** 2
        sigma1 = np.arctan2(self.sin1, self.cos1 * north)

        self.omega, self.tilt = omega, sin_alpha0 * cos_alpha0_sq**0.5
        self.half = np.arctan2(sin_arc, cos_arc) / 2
        self.height = np.sin(sigma1 + np.outer(self.points + 1, self.half))
        self.stretch = _SECOND_E2 * cos_alpha0_sq * self.height**2
        integrand = (2 - FLATTENING) / (
            1 + (1 - FLATTENING) * np.sqrt(1 + self.stretch)
        )
        return FLATTENING * sin_alpha0 * self._integral(integrand)

    def lengths(self):
        return _SEMI_MINOR * self._integral(np.sqrt(1 + self.stretch))

    def areas(self):
        """Return the area between each edge and the equator: spherical area minus a correction."""
        tan1 = self.sin1 / (1 + self.cos1)
        tan2 = self.sin2 / (1 + self.cos2)
        sin_half_omega = np.sin(self.omega / 2)
        cos_half_omega = np.cos(self.omega / 2)
        excess = 2 * np.arctan2(
            sin_half_omega * (tan1 + tan2), cos_half_omega * (1 + tan1 * tan2)
        )
        correction = (
            self._integral(np.polyval(_area_polynomial(), self.stretch) * self.height)
            / 2
        )
        return (
            _AUTHALIC_RADIUS_SQ * excess
            - _E2 * SEMI_MAJOR_M**2 * self.tilt * correction
        )

    def _integral(self, values):
        return self.half * np.einsum("i,ij->j", self.weights, values)


def _solve_short_arcs(beta1, beta2, lon_step):
    """Solve short edges by fixed-point iteration. The initial guess needs only two corrections."""
    arcs = _GreatCircleArcs(beta1, beta2, nodes=2)
    omega = lon_step / np.sqrt(1 - _E2 * ((arcs.cos1 + arcs.cos2) / 2) ** 2)
    for _ in range(3):
        omega = lon_step + arcs.aim(omega)
    return arcs


def _solve_long_arcs(beta1, beta2, lon_step):
    """Solve by bisection, which unlike fixed-point iteration handles nearly antipodal endpoints."""
    arcs = _GreatCircleArcs(beta1, beta2, nodes=12)
    low, high = lon_step, np.pi * np.sign(lon_step)
    for _ in range(58):
        omega = (low + high) / 2
        undershoots = np.abs(omega - arcs.aim(omega)) < np.abs(lon_step)
        low = np.where(undershoots, omega, low)
        high = np.where(undershoots, high, omega)
    return arcs


def _edge_measures(edges):
    """Return (length, area to the equator, longitude difference in turns) for each edge."""
    lon_step = edges[:, 2] - edges[:, 0]
    lon_step = np.radians(lon_step - 360 * np.round(lon_step / 360))
    lat = np.radians(edges[:, 1::2].T)
    beta1, beta2 = np.arctan2((1 - FLATTENING) * np.sin(lat), np.cos(lat))
    # Nearly antipodal points at opposite latitudes have two shortest paths; perturb to pick one.
    is_ambiguous = (np.abs(beta1 + beta2) < 1e-10) & (
        np.abs(lon_step) > (1 - FLATTENING) * np.pi
    )
    beta2 = np.where(is_ambiguous, -beta1 + np.copysign(1e-10, beta1), beta2)
    length, area = np.zeros((2, len(edges)))
    is_short = np.abs(lon_step) + np.abs(beta2 - beta1) < 0.01
    for mask, solve in ((is_short, _solve_short_arcs), (~is_short, _solve_long_arcs)):
        if mask.any():
            arcs = solve(beta1[mask], beta2[mask], lon_step[mask])
            length[mask], area[mask] = arcs.lengths(), arcs.areas()
    return length, area, lon_step / (2 * np.pi)


def _sum_ring_measures(shapes):
    has_invalid_lat = (
        np.bincount(shapes.position_shape, np.abs(shapes.xy[:, 1]) > 90, len(shapes))
        > 0
    )
    measurable = (shapes.kind != MISSING) & shapes.finite & ~has_invalid_lat
    ring, edges = shapes.edges()
    edge_mask = (shapes.ring_dim[ring] == 2) & measurable[shapes.ring_shape[ring]]
    length, area, turns = (
        np.bincount(ring[edge_mask], values, len(shapes.ring_part))
        for values in _edge_measures(edges[edge_mask])
    )
    # A ring enclosing a pole was measured from the equator. Use the smaller of its two sides.
    area = area + np.round(turns) % 2 * _EARTH_AREA_M2 / 2
    area = np.abs(area - _EARTH_AREA_M2 * np.round(area / _EARTH_AREA_M2)) * np.where(
        shapes.is_shell, 1, -1
    )
    totals = (
        np.bincount(shapes.ring_shape, values, len(shapes)) for values in (area, length)
    )
    return np.arange(len(shapes)), measurable, *totals


def with_geodesic_measures(layer: DataFrame, keep_geometry: bool = False) -> DataFrame:
    """Add ``area_km2`` and ``perimeter_km`` of the shapes as stored, treating x as longitude.

    Polygon areas are summed and holes subtracted, regardless of winding order. Lines, points and
    empty shapes measure 0, as does an area under one square metre. Both columns are null if a
    shape is missing, is not finite or has a latitude outside [-90, 90]. No shuffle is required.
    """
    schema = "_measurable boolean, area_km2 double, perimeter_km double"
    measured = flat_map_geometries(layer, _sum_ring_measures, schema, keep_geometry)
    area = when(F.abs("area_km2") < 1, 0.0).otherwise(col("area_km2") / 1e6)
    km_columns = {
        "area_km2": when(col("_measurable"), area),
        "perimeter_km": when(col("_measurable"), col("perimeter_km") / 1e3),
    }
    return measured.withColumns(km_columns).drop("_measurable")
